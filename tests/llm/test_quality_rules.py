import random
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import col, expr

from martwright.llm.quality_rules import apply_rules, binomial_cdf, calibrate, measure
from martwright.sources.scratch import materialize
from martwright.sources.tables import create_local_df
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    make_low_quality_text,
    prose,
)
from tests.support import evaluate, get_final_plan


def exact_binomial_cdf(k, n, p=Fraction(1, 20)):
    return float(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_text_counts_match_reference(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "b ", "A\t", "<é>\n", "\n"]
    texts = [*EDGE_CASE_TEXTS, "w " * 8, "w " * 9, prose(1, 30_000) * 2, "w " * 50_000]
    texts += ["".join(rng.choices(fragments, k=n)) for n in range(150)]
    actual = collect_by_doc_id(measure(documents(spark, texts)), "counts")
    assert [tuple(counts.values())[:5] for counts in actual] == list(
        map(plain.text_counts, texts)
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (10, 10), (40, 1000), (2, 5000)]
    actual = evaluate(
        spark, "k bigint, n bigint", cases, binomial_cdf(col("k"), col("n"), 0.05)
    )
    assert actual == pytest.approx(
        [exact_binomial_cdf(*case) for case in cases], rel=1e-9, abs=0
    )


def test_calibrates_thresholds_per_stratum_on_holdout(spark):
    def make_high_quality_text(seed, stratum):
        # High-quality code has a high symbol ratio, though lower than low-quality text.
        return prose(seed).replace(" ", " | " if stratum == "code" else " ")

    stratum_sizes = {"prose": 600, None: 200, "code": 160, "rare": 20}
    rows = [
        (make_high_quality_text(n, stratum), stratum, 1)
        for stratum, size in stratum_sizes.items()
        for n in range(size)
    ]
    rows += [
        (make_low_quality_text(n), stratum, 0)
        for stratum in stratum_sizes
        for n in range(15)
    ]
    rows += [(make_high_quality_text(n, "code"), "prose", 0) for n in range(300)] + [
        (None, "prose", None),
        ("short", "code", 1),
    ]
    docs_df = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, text string, lang string, quality int",
    )
    metrics_df = materialize(measure(docs_df))
    thresholds_df = calibrate(metrics_df)

    thresholds_by_stratum = {row.stratum: row for row in thresholds_df.collect()}
    assert set(thresholds_by_stratum) == {"prose", None, "code"}
    assert (
        thresholds_by_stratum["code"].cutoffs.symbols
        > thresholds_by_stratum["prose"].cutoffs.symbols
    )
    for row in thresholds_by_stratum.values():
        assert (
            row.p_value == pytest.approx(exact_binomial_cdf(row.n_rejected, row.n_good))
            and row.p_value <= 0.05 / 4
        )

    verdicts_df = apply_rules(metrics_df, thresholds_df)
    pass_rates_df = (
        verdicts_df.filter("NOT verdict.base_failed")
        .groupBy("lang", "quality")
        .agg(expr("avg(int(verdict.kept))"))
    )
    pass_rates = {
        (stratum, label): rate for stratum, label, rate in pass_rates_df.collect()
    }
    assert all(pass_rates[stratum, 1] >= 0.95 for stratum in stratum_sizes)
    assert (
        pass_rates["prose", 0] <= 0.05
        and pass_rates[None, 0] == 0
        and pass_rates["rare", 0] == 1
    )
    assert verdicts_df.filter("verdict.base_failed AND NOT verdict.kept").count() == 2
    assert "Python" not in get_final_plan(
        apply_rules(measure(docs_df.limit(1)), thresholds_df)
    )
