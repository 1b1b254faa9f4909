import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from martwright.operators.attributes import Attribute, pivot_attributes
from martwright.sources.tables import create_local_df
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("gather_limit", "expand_limit"), [(0, 1000), (5, 2), (1000, 3), (1000, 1000)]
)
def test_aggregate_and_join_strategies_return_cartesian_product(
    spark, gather_limit, expand_limit
):
    rng = random.Random(4)
    rows = [
        (rng.randrange(40), rng.choice("abcz"), rng.choice(["x", "y", None]))
        for _ in range(260)
    ]
    expected = []
    for key in range(40):
        a, b, c = (
            [value for k, t, value in rows if (k, t) == (key, name)] for name in "abc"
        )
        expected += product([key], a, b or [None], c)

    attributes = {
        name: Attribute(col("t") == name, "value", required=name != "b")
        for name in "abc"
    }
    df = create_local_df(spark, rows, "k int, t string, value string")
    assert_rows(
        pivot_attributes(df, "k", attributes, gather_limit, expand_limit), expected
    )


def test_key_with_millions_of_combinations_is_expanded_across_partitions(spark):
    rows = [
        (1, "tag", 0),
        *((1, name, value) for name in "abcde" for value in range(25)),
    ]
    attributes = {
        name: Attribute(col("t") == name, "value") for name in ("tag", *"abcde")
    }
    pivoted_df = pivot_attributes(
        create_local_df(spark, rows, "k int, t string, value int"), "k", attributes
    )
    combination_id = expr("(((a * 25 + b) * 25 + c) * 25 + d) * 25 + e")
    partition_stats = (
        pivoted_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum(F.hash(combination_id)))
        .collect()
    )
    _, partition_sizes, checksums = zip(*partition_stats)
    assert sum(partition_sizes) == 25**5 and max(partition_sizes) < 25**5 / 4
    assert (
        sum(checksums) == spark.range(25**5).selectExpr("sum(hash(int(id)))").first()[0]
    )
