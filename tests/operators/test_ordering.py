import random
from itertools import groupby

from pyspark.sql.functions import desc

from martwright.operators.ordering import (
    assign_row_numbers,
    top_n_per_key,
    with_previous_row,
)
from martwright.sources.tables import create_local_df
from tests.support import assert_rows, get_final_plan


def test_row_numbers_are_consecutive_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id % 7) AS score", "id")
    numbered = assign_row_numbers(df, [desc("score"), "id"], "n", start=100)
    sorted_rows = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    assert numbered.row_count == 3000
    assert_rows(numbered.rows, [(n, *row) for n, row in enumerate(sorted_rows, 100)])


def test_assign_row_numbers_handles_empty_input(spark):
    numbered = assign_row_numbers(spark.range(0), ["id"], "n")
    assert (numbered.row_count, numbered.rows.count()) == (0, 0)


def test_previous_row_propagates_across_block_boundaries(spark):
    rng = random.Random(1)
    sequence_numbers = [-5000, -1, 0, 1, 4095, 4096, 4097, 100_000, 2**31 - 1]
    rows = sorted(
        {
            (rng.choice("abc"), rng.choice(sequence_numbers), rng.randrange(2))
            for _ in range(30)
        }
    )
    expected = []
    for _, key_rows in groupby(rows, key=lambda row: row[0]):
        key_rows = list(key_rows)
        previous_rows = [None, *({"seq": seq, "v": v} for _, seq, v in key_rows)]
        expected += [(*row, previous) for row, previous in zip(key_rows, previous_rows)]
    df = create_local_df(spark, rows, "k string, seq int, v int")
    assert_rows(with_previous_row(df, ["k"], "seq"), expected)


def test_top_n_applies_limit_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).selectExpr("id % 2 AS k", "id")
    top_df = top_n_per_key(df, ["k"], [desc("id")], 2, "rank")
    assert_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "row_number(), 2, Partial" in get_final_plan(top_df)
