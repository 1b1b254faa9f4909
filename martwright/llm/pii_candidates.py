"""Detect candidate PII spans and extract format and context features for each.

Each candidate pattern is a regular expression that favours recall over precision, and spans from
different patterns may overlap. All logic uses row-level Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    flatten,
    forall,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from martwright.llm.spans import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban")

# Keywords before a span that suggest PII, and keywords that suggest a non-PII number.
PERSONAL_CUES = (
    "call|phone|tel|telephone|mobile|cell|fax|contact|reach|whatsapp|mail|email|write|card|visa|"
    "mastercard|amex|credit|debit|ssn|social|iban|account|ip|host|client|login"
)
TECHNICAL_CUES = (
    "version|release|build|section|chapter|order|invoice|isbn|serial|sku|part|tracking|ticket|"
    "total|price|sum|population|date|timestamp|doi|commit|page|pages|score"
)
# Units that follow a quantity.
UNITS = "%|€|usd|eur|dollars|euros|km|kg|mb|gb|bytes|ms|people|items|units"

_CONTEXT_CHARS = 32
_SEPARATOR_PATTERNS = (" ", "-", r"\.", "::", ":", r"[\[(]", "(?i)dot")
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_AT, _DOT = (rf" ?[\[(] ?(?i:{word}) ?[\])] ?| (?i:{word}) " for word in ("at", "dot"))


@dataclass(frozen=True)
class CandidatePattern:
    """A regex ``pattern`` for one PII kind, run only on texts matching the cheaper ``needs`` prefilter.

    Patterns match only at the start of a run of their characters and use possessive quantifiers, to
    avoid quadratic searches and deep recursion on long texts. A match of a ``strict`` pattern that
    passes validation for its kind is treated as PII regardless of the model's prediction.
    """

    kind: str
    needs: str
    pattern: str
    strict: bool = False


CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidatePattern(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", True
    ),
    CandidatePattern("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", True),
    CandidatePattern("phone", "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", True),
    CandidatePattern(
        "email",
        r"[\[(]|[dD][oO][tT] ",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?:{_AT})[A-Za-z0-9-]++(?:(?:{_DOT}|\.)[A-Za-z0-9-]++)++",
    ),
    CandidatePattern(
        "ip", ":", r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidatePattern(
        "card",
        "[0-9]",
        r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    ),
    CandidatePattern(
        "phone", "[0-9]", r"(?<![0-9+])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}+"
    ),
    CandidatePattern(
        "national_id", "[0-9]", r"(?<![0-9-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9-])"
    ),
    CandidatePattern(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
)


def luhn_checksum(digits: Column) -> Column:
    """Return the Luhn checksum of a non-empty digit string; it is a multiple of 10 for valid numbers."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return when(position % 2 == 0, digit).otherwise(
            translate(digit, "0123456789", "0246813579")
        )

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term.cast("int"))


def _find_matches(text: Column, pattern_index: int) -> Column:
    """Return the leftmost non-overlapping matches of one pattern, with their surrounding context.

    Spark SQL has no function that returns all match offsets, so they are computed as prefix sums of
    the lengths of the matches and the gaps between them.
    """
    pattern = CANDIDATE_PATTERNS[pattern_index].pattern

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            value = get(values, i)
            return struct(
                lit(pattern_index).alias("generator"),
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                regexp_replace(value, "[^0-9]+", "").alias("digits"),
                F.right(get(gaps, i), lit(_CONTEXT_CHARS)).alias("before"),
                F.left(get(gaps, i + 1), lit(_CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, lambda left, right: left + right), build_match
        )

    def locate_if_matched(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_matched)


def _is_valid(match: Column, kind: Column) -> Column:
    n_digits = length(match["digits"])
    has_valid_octets = forall(
        split(match["value"], r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    is_valid = (
        when(kind == "ip", has_valid_octets)
        .when(
            kind == "card",
            when(n_digits.between(13, 19), luhn_checksum(match["digits"]) % 10 == 0),
        )
        .when(kind == "phone", n_digits.between(8, 15))
        .otherwise(True)
    )
    return is_valid.eqNullSafe(True)


def _extract_features(match: Column, is_valid: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]
    features = (
        *(
            match["generator"] == pattern_index
            for pattern_index in range(len(CANDIDATE_PATTERNS))
        ),
        is_valid,
        length(value),
        length(match["digits"]),
        F.left(match["digits"], lit(1)).try_cast("int"),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        *(regexp_count(value, lit(separator)) for separator in _SEPARATOR_PATTERNS),
        value.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"),
        value.rlike(r"^(19|20)[0-9]{2}[ ./-]|[ ./-](19|20)[0-9]{2}$"),
        before.rlike(rf"(?i)\b({PERSONAL_CUES})\b"),
        before.rlike(rf"(?i)\b({TECHNICAL_CUES})\b"),
        before.rlike(r"[\p{L}0-9_/#$=.+-]\z"),
        after.rlike(r"^([\p{L}0-9_]|[)./-]+ ?[0-9])"),
        after.rlike(rf"(?i)^ ?({UNITS})(?!\p{{L}})"),
    )
    return array(*(coalesce(feature.cast("double"), lit(-1.0)) for feature in features))


def find_pii_candidates(text: Column) -> Column:
    """Return an array of candidate structs: ``kind``, ``start``, ``end``, ``is_base`` and numeric ``features``."""
    prefilters = sorted({pattern.needs for pattern in CANDIDATE_PATTERNS})

    def find_all_matches(prefilter_hits: Column) -> Column:
        matches = (
            when(
                prefilter_hits[prefilters.index(pattern.needs)],
                _find_matches(text, pattern_index),
            )
            for pattern_index, pattern in enumerate(CANDIDATE_PATTERNS)
        )
        return flatten(array_compact(array(*matches)))

    def build_candidate(match: Column) -> Column:
        kind = lit([pattern.kind for pattern in CANDIDATE_PATTERNS])[match["generator"]]
        is_strict = lit([pattern.strict for pattern in CANDIDATE_PATTERNS])[
            match["generator"]
        ]
        # Shorter card numbers exist, but too many non-card numbers pass the Luhn check by chance.
        has_min_length = (kind != "card") | (length(match["digits"]) >= 16)
        return let(
            _is_valid(match, kind),
            lambda is_valid: struct(
                kind.alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                (is_strict & is_valid & has_min_length).alias("is_base"),
                _extract_features(match, is_valid).alias("features"),
            ),
        )

    return transform(
        let(array(*(text.rlike(regex) for regex in prefilters)), find_all_matches),
        build_candidate,
    )
