import random

from pyspark.sql.functions import col

from martwright.llm.spans import count_covered_positions, redact_spans, prefix_scan
from tests.support import evaluate

DDL = "text string, spans array<struct<kind string, start int, end int>>"


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    arrays = [list(range(1, n + 1)) for n in (*range(19), 1024, 1025)]
    sums = evaluate(
        spark, "v array<int>", arrays, prefix_scan(col("v"), lambda a, b: a + b)
    )
    assert sums == [[n * (n + 1) // 2 for n in values] for values in arrays]


def test_counts_overlapping_positions_once(spark):
    rng = random.Random(1)
    cases = [
        [
            ("k", offset := rng.randrange(40), offset + rng.randint(1, 9))
            for _ in range(n)
        ]
        for n in range(30)
    ]
    actual = evaluate(
        spark,
        DDL,
        [("", spans) for spans in cases],
        count_covered_positions(col("spans")),
    )
    assert actual == [
        len({pos for _, start, end in spans for pos in range(start, end)})
        for spans in cases
    ]


def test_redaction_merges_overlaps_and_preserves_surrounding_text(spark):
    cases = {
        (None, ()): None,
        ("plain", ()): "plain",
        ("😀abc\ufeffdé", (("x", 1, 4),)): "😀[X]\ufeffdé",
        (
            "0123456789",
            (("b", 3, 6), ("c", 1, 2), ("a", 1, 4), ("d", 6, 10)),
        ): "0[A][D]",
        (
            "ab" * 30_000,
            tuple(("k", pos, pos + 1) for pos in range(0, 60_000, 2)),
        ): "[K]b"
        * 30_000,
    }
    assert evaluate(
        spark, DDL, list(cases), redact_spans(col("text"), col("spans"))
    ) == [*cases.values()]
