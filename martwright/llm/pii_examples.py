"""Generate synthetic annotated sentences from templates to train the PII model.

The sentences contain no real PII: all placeholder digits and letters are derived from a hash. If you
have your own annotated documents, train on those instead, or on both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    ltrim,
    pmod,
    regexp_replace,
    replace,
    rtrim,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from martwright.llm.pii_candidates import luhn_checksum

# Placeholders: # is a digit, ~ a letter, ^ a hex digit and ! the Luhn check digit of the preceding digits.
# Each entry is (kind, cue words, unambiguous formats, ambiguous formats that require a cue word).
PII_TEMPLATES = (
    (
        "email",
        ("email:", "write to", "contact"),
        (
            "~~~~.~~~@~~~~.com",
            "~~~~ [at] ~~~~~ [dot] org",
            "~~~.~~(at)~~~~.net",
            "~~~ at ~~~~ dot com",
        ),
        (),
    ),
    (
        "ip",
        ("client", "login from", "ip:"),
        (
            "1##.##.#.1##",
            "2001:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
            "2a0^:^^^^::^^^^:^^",
        ),
        (),
    ),
    (
        "card",
        ("card", "visa no.", "credit card:"),
        (
            "4##############!",
            "5### #### #### ###!",
            "4###.####.####.###!",
            "37## ###### ####!",
        ),
        ("37############!", "4###########!", "4### #### #### ####"),
    ),
    (
        "phone",
        ("call", "tel.", "phone:", "reach me on", "fax"),
        (
            "+1 (###) ###-####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
        ),
        (
            "0### #######",
            "0##########",
            "##########",
            "###-####",
            "0## #### ####",
            "0##/#######",
        ),
    ),
    ("national_id", ("ssn", "social security no."), ("###-##-####",), ("### ## ####",)),
    (
        "iban",
        ("iban", "account"),
        ("DE## #### #### #### #### ##", "FR#########################"),
        (),
    ),
)

# Hard negatives: formats that resemble PII, and the cue words that precede such values.
NON_PII_FORMATS = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/1#/20##",
    "19##-20##",
    "19## 19## 20##",
    "#.##.3###.#",
    "9##.#.##.#",
    "978-#-###-#####-#",
    "# ### ###",
    "## ### ### ###",
    "#.###.###",
    "###.######",
    "## ## ## ##",
    "# # # # # # # #",
    "##",
    "####",
    "######",
    "########",
    "16########",
    "#############",
    "9###############",
    "######################",
    "##-###",
    "1#:2#:3#",
    "^^:^^:^^:^^",
    "^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^",
    "~###########~",
    "~~~~ at ~~~~.~~~",
)
NON_PII_CUES = (
    "version",
    "order",
    "invoice no.",
    "serial",
    "isbn",
    "total",
    "tracking",
    "part",
    "id=",
)
FILLERS = (
    "",
    "and",
    "then we saw",
    "as of now,",
    "here:",
    "der",
    "de la",
    "that is it.",
    "see\n",
)
UNITS = ("USD", "bytes", "km", "people")


def _build_templates() -> list[tuple[str, str, str, str]]:
    """Return all (kind or empty, prefix, format, suffix) templates, balancing positives and negatives."""
    positives, negatives = [], []
    for kind, cues, unambiguous, ambiguous in PII_TEMPLATES:
        positives += [
            (kind, cue, fmt, "") for fmt in (*unambiguous, *ambiguous) for cue in cues
        ]
        positives += [(kind, "", fmt, "") for fmt in unambiguous] * 2
        negatives += [
            ("", cue, fmt, "")
            for fmt in ambiguous
            for cue in ("", "", *NON_PII_CUES[:3])
        ]
    for i, fmt in enumerate(NON_PII_FORMATS):
        cue, unit = NON_PII_CUES[i % len(NON_PII_CUES)], UNITS[i % len(UNITS)]
        negatives += [("", "", fmt, ""), ("", cue, fmt, ""), ("", "", fmt, unit)]
    negatives += [
        ("", cue, fmt, "")
        for fmt in ("###-###-####", "###-##-####")
        for cue in NON_PII_CUES[:4]
    ]
    negatives += [("", "call", fmt, "") for fmt in NON_PII_FORMATS[:4]]
    return positives + negatives


def _sample_option(options: Sequence, *salts: Column) -> Column:
    index = pmod(xxhash64("id", *salts), lit(len(options))).cast("int")
    return get(split(lit("\t".join(options)), "\t"), index)


def _fill_template(fmt: Column) -> Column:
    def fill_placeholder(char: Column, i: Column) -> Column:
        return (
            when(char == "#", _sample_option("0123456789", i))
            .when(char == "~", _sample_option("abcdefghijklmnopqrstuvwxyz", i))
            .when(char == "^", _sample_option("0123456789abcdef", i))
            .otherwise(char)
        )

    value = array_join(transform(split(fmt, ""), fill_placeholder), "")
    padded_digits = concat(regexp_replace(value, "[^0-9]", ""), lit("0"))
    return replace(
        value, lit("!"), pmod(-luhn_checksum(padded_digits), lit(10)).cast("string")
    )


def generate_synthetic_sentences(
    spark: SparkSession, size: int = 6000, first_id: int = 0
) -> DataFrame:
    """Generate ``size`` rows of ``text`` with ground-truth ``spans``. Vary ``first_id`` for different sentences."""
    template = split(
        _sample_option(
            ["|".join(parts) for parts in _build_templates()], lit("template")
        ),
        r"\|",
    )
    df = spark.range(first_id, first_id + size, numPartitions=4).withColumn(
        "template", template
    )
    kind, cue, fmt, unit = (col("template")[i] for i in range(4))
    prefix = trim(concat_ws(" ", _sample_option(FILLERS, lit("before")), cue))
    df = df.select(
        kind.alias("kind"),
        regexp_replace(prefix, r"(?<=[^=\n])\z", " ").alias("before"),
        _fill_template(fmt).alias("value"),
        rtrim(
            concat(lit(" "), ltrim(concat_ws(" ", unit, _sample_option(FILLERS))))
        ).alias("after"),
    )
    start = length("before")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = array_repeat(span, (col("kind") != "").cast("int"))
    return df.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )
