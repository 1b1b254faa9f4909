"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

Each rule is a ratio between 0 and 1 that is high for low-quality text. A training split of the
labelled documents is used to propose a cutoff for each rule. On the remaining holdout, those cutoffs
and progressively relaxed versions of them are tested jointly per stratum with an exact binomial test.
The strictest version that passes is used. This is "learn then test" (Angelopoulos et al., 2021).

All logic uses Spark SQL expressions, and document metrics are computed per row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    exp,
    explode,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    log,
    log1p,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from martwright.llm.corpus import temp_column_name
from martwright.llm.spans import let
from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize

RULES = (
    "symbols",
    "capitals",
    "punctuation",
    "stutter",
    "duplicate_lines",
    "repeated_words",
)
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_WORD = r"[^\x20\x09-\x0D]+"
_POSITION_MASK = 2**32 - 1
# Cutoffs are proposed from bins of width 0.01, then relaxed towards 1 in _RELAXATION_STEPS steps.
_GRID_SIZE = 100
_RELAXATION_STEPS = 20


def _find_adjacent_duplicates(
    sorted_items: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose ``key_func`` value equals that of an adjacent element."""

    def select_duplicates(sorted_items: Column) -> Column:
        def matches_neighbour(item: Column, i: Column) -> Column:
            key = key_func(item)
            return (key == key_func(get(sorted_items, i - 1))) | (
                key == key_func(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, matches_neighbour)

    return let(sorted_items, select_duplicates)


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by a word window that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so candidate duplicates are first found by
    hash. Only those windows are compared as strings, which keeps the count exact.
    """
    n_windows = size(words) - (WINDOW_WORDS - 1)

    def merge_window_hashes(acc: Column, width: Column) -> Column:
        shifted = F.slice(acc, width + 1, size(acc))
        return zip_with(acc, shifted, lambda left, right: xxhash64(left, right))

    window_hashes = F.slice(
        aggregate(lit([1, 2, 4]), hashes, merge_window_hashes), 1, n_windows
    )
    packed_keys = transform(
        window_hashes, lambda digest, i: shiftleft(digest, 32).bitwiseOR(i)
    )
    candidates = _find_adjacent_duplicates(
        sort_array(packed_keys), lambda key: shiftright(key, 32)
    )

    def build_window(start: Column) -> Column:
        window = concat_ws(" ", *(get(words, start + i) for i in range(WINDOW_WORDS)))
        return struct(window.alias("window"), start.alias("start"))

    starts = transform(
        candidates, lambda key: key.bitwiseAND(_POSITION_MASK).cast("int")
    )
    duplicates = _find_adjacent_duplicates(
        sort_array(transform(starts, build_window)), lambda item: item["window"]
    )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + gap)

    return when(
        n_windows > 1, let(sort_array(duplicates["start"]), count_covered_words)
    ).otherwise(0)


def compute_text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules; all are 0 for a null or blank text."""
    text = coalesce(text, lit(""))

    def compute_counts(words: Column, hashes: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
        consecutive_repeats = F.filter(
            hashes, lambda digest, i: digest == get(hashes, i - 1)
        )

        def build_counts_struct(filtered_text: Column) -> Column:
            def count_chars(char_class: str) -> Column:
                return length(regexp_replace(filtered_text, f"[^{char_class}]+", ""))

            counts = {
                "n_words": size(words),
                "word_chars": length(concat_ws("", words)),
                "n_symbols": count_chars("#*$%&|<>"),
                "n_dup_lines": let(
                    lines, lambda lines: size(lines) - size(array_distinct(lines))
                ),
                "n_repeat_words": _count_repeated_words(words, hashes),
                "n_capitals": count_chars(r"\p{Lu}"),
                "n_punctuation": count_chars(r"\p{P}"),
                "n_stutters": size(consecutive_repeats),
            }
            return struct(
                *(value.cast("long").alias(name) for name, value in counts.items())
            )

        # Strip a-z and spaces once: they are most of the text, and the three character counts ignore them.
        return let(regexp_replace(text, "[a-z ]+", ""), build_counts_struct)

    def hash_and_count(words: Column) -> Column:
        hashes = transform(words, lambda word: xxhash64(word))
        return let(hashes, lambda hashes: compute_counts(words, hashes))

    return let(regexp_extract_all(text, lit(_WORD), 0), hash_and_count)


def measure(docs: DataFrame, text: str = "text", output: str = "counts") -> DataFrame:
    """Add the result of ``compute_text_counts`` as the struct column ``output``."""
    return docs.withColumn(output, compute_text_counts(col(text)))


def fails_fixed_rules(counts: Column) -> Column:
    """Return whether a document is too short or too repetitive, independent of the labels."""
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | is_repetitive


def _compute_rule_ratios(counts: Column) -> dict[str, Column]:
    ratio_fields = (
        ("n_symbols", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_punctuation", "word_chars"),
        ("n_stutters", "n_words"),
        ("n_dup_lines", "n_words"),
        ("n_repeat_words", "n_words"),
    )
    return {
        rule: counts[numerator] / greatest(counts[denominator], lit(1))
        for rule, (numerator, denominator) in zip(RULES, ratio_fields, strict=True)
    }


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the exact probability of at most ``k`` successes in ``n`` trials, summed in log space."""

    def add_term(state: Column, i: Column) -> Column:
        term = state["term"] + log((n - i + 1) / i * (p / (1 - p)))
        total = greatest(state["total"], term) + log1p(
            exp(-F.abs(state["total"] - term))
        )
        return when(i == 0, state).otherwise(
            struct(term.alias("term"), total.alias("total"))
        )

    log_prob_zero = n * log1p(lit(-p))
    initial_state = struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return exp(aggregate(sequence(lit(0), k), initial_state, add_term)["total"])


def _propose_cutoffs(training_examples: DataFrame) -> dict[str, float]:
    """Return the cutoff with the fewest misclassifications for each rule, midway between occupied bins."""
    ratios = _compute_rule_ratios(col("counts"))
    bins = map_from_arrays(
        lit(list(ratios)), array(*(ceil(r * _GRID_SIZE) for r in ratios.values()))
    )
    gain = F.sum(when(col("good"), -1).otherwise(1)).alias("gain")
    bin_gains = (
        training_examples.select("good", explode(bins).alias("rule", "bin"))
        .groupBy("rule", "bin")
        .agg(gain)
    )
    bin_window = Window.partitionBy("rule").orderBy(desc("bin"))
    cutoff = (col("bin") - 1 + lead("bin").over(bin_window)) / (2 * _GRID_SIZE)
    candidates = bin_gains.select(
        "rule", F.sum("gain").over(bin_window).alias("gain"), cutoff.alias("cutoff")
    )
    best = (
        candidates.dropna()
        .filter("gain > 0")
        .groupBy("rule")
        .agg(F.max(struct("gain", "cutoff")))
    )
    return dict.fromkeys(RULES, 1.0) | {
        rule: candidate.cutoff for rule, candidate in best.collect()
    }


def _relax_cutoffs(cutoffs: Mapping[str, float], step: Column) -> Column:
    scale = 1 - step / _RELAXATION_STEPS
    return struct(
        *((1 - (1 - cutoff) * scale).alias(rule) for rule, cutoff in cutoffs.items())
    )


def _get_violated_rules(counts: Column, cutoffs: Column) -> Column:
    violations = (
        when(ratio > cutoffs[rule], rule)
        for rule, ratio in _compute_rule_ratios(counts).items()
    )
    return array_compact(array(*violations))


def calibrate(
    labelled_docs: DataFrame,
    stratum: str = "lang",
    label: str = "quality",
    key: str = "doc_id",
    counts: str = "counts",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate ``cutoffs`` for each ``stratum`` from documents with text counts, labelled 1 (good) or 0.

    With probability ``confidence``, simultaneously across all strata, the cutoffs reject at most
    ``max_false_rejection`` of the good documents that pass the fixed rules. A set of cutoffs passes if
    its ``p_value``, from ``n_rejected`` of ``n_good`` holdout documents, is below ``level``: that is,
    if its Clopper-Pearson upper bound is within the limit. The significance level is
    Bonferroni-corrected across strata. The relaxed cutoffs are nested, so they form a fixed-sequence
    test that needs no further correction.

    Null is treated as its own stratum, and labels other than 0 and 1 are ignored. A stratum with too
    few good documents to reach significance gets no row, so no cutoffs apply to it.
    """
    examples = labelled_docs.filter(
        col(label).isin(0, 1) & ~fails_fixed_rules(col(counts))
    ).select(
        col(stratum).alias("stratum"),
        col(counts).alias("counts"),
        (col(label) == 1).alias("good"),
        (pmod(xxhash64(key), lit(3)) == 0).alias("proposes"),
    )
    examples = materialize(examples)
    cutoffs = _relax_cutoffs(_propose_cutoffs(examples.filter("proposes")), col("step"))
    is_rejected = size(_get_violated_rules(col("counts"), cutoffs)) > 0
    holdout_stats = materialize(
        examples.filter("good AND NOT proposes")
        .withColumn("step", explode(lit(list(range(_RELAXATION_STEPS)))))
        .groupBy("stratum", "step")
        .agg(count("*").alias("n_good"), count_if(is_rejected).alias("n_rejected"))
    )
    significance_level = (1 - confidence) / max(
        1, holdout_stats.filter("step = 0").count()
    )
    p_value = binomial_cdf(col("n_rejected"), col("n_good"), max_false_rejection)
    test_result = struct(
        "step", cutoffs.alias("cutoffs"), "n_good", "n_rejected", "p_value"
    )
    return materialize(
        holdout_stats.withColumn("p_value", p_value)
        .filter(col("p_value") <= significance_level)
        .groupBy("stratum")
        .agg(F.min(test_result).alias("strictest"))
        .select("stratum", "strictest.*", lit(significance_level).alias("level"))
    )


def apply_rules(
    docs_with_counts: DataFrame,
    thresholds: DataFrame,
    stratum: str = "lang",
    counts: str = "counts",
    output: str = "verdict",
) -> DataFrame:
    """Add the struct column ``output`` with fields ``base_failed``, ``broken_rules`` and ``kept``.

    ``thresholds`` comes from ``calibrate``. A ratio equal to its cutoff passes. Null and blank texts
    fail the fixed rules.
    """
    join_key = temp_column_name()
    cutoffs_col = temp_column_name()
    lookup = thresholds.select(
        struct("stratum").alias(join_key), col("cutoffs").alias(cutoffs_col)
    )
    keyed_docs = docs_with_counts.withColumn(
        join_key, struct(col(stratum).alias("stratum"))
    )
    base_failed = fails_fixed_rules(col(counts))
    violations = _get_violated_rules(col(counts), col(cutoffs_col))
    verdict = struct(
        base_failed.alias("base_failed"),
        violations.alias("broken_rules"),
        (~base_failed & (size(violations) == 0)).alias("kept"),
    )
    return (
        skew_join(keyed_docs, lookup, [join_key], "left")
        .withColumn(output, verdict)
        .drop(join_key, cutoffs_col)
    )
