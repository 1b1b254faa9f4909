import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, struct

from martwright.operators.joins import (
    filter_to_latest_version,
    anti_join,
    bloom_prefilter,
    range_partitioned_join,
    split_duplicate_candidates,
    skew_join,
)
from martwright.plans.sales.features import Warehouse, build_feature_base
from martwright.sources.tables import create_local_df
from tests.support import assert_rows, counted_jobs, get_final_plan, collect_rows

# Scale Spark's size thresholds down to match the test data.
LARGE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    left_df = create_local_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k int, l string"
    )
    right_df = create_local_df(
        spark, [(1, "x"), (1, "y"), (None, "z")], "k bigint, r string"
    )
    assert_rows(
        skew_join(left_df, right_df, ["k"], how),
        collect_rows(left_df.join(right_df, "k", how)),
    )


def test_range_partitioned_join_matches_standard_join_and_splits_hot_key(
    spark, settings, monkeypatch
):
    settings(LARGE_JOIN_SETTINGS)
    monkeypatch.setattr("martwright.operators.joins._PIECE_ROWS", 50)
    left_df = spark.range(0, 1_000, numPartitions=2).selectExpr(
        "nullif(IF(id < 500, id, 0), 1) AS k", "id"
    )
    right_df = create_local_df(
        spark,
        [(0, "x"), (0, "y"), (2, None), (None, "z"), (-1, "w")],
        "k bigint, r string",
    )
    joined_df = range_partitioned_join(left_df, right_df, ["k"], col("k") % 3, left_df)
    assert_rows(joined_df, collect_rows(left_df.join(right_df, "k")))
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 300
    )


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    probe_df = spark.range(200_000).selectExpr("nullif(id, 7) AS k")
    build_df = spark.range(0, 7_000, 7).selectExpr("int(nullif(id, 7)) AS k")
    actual = set(collect_rows(bloom_prefilter(probe_df, build_df, ["k"])))
    expected = set(collect_rows(build_df))
    assert expected <= actual and len(actual - expected) < 20


def test_split_isolates_all_duplicate_keys_without_losing_rows(spark):
    df = spark.range(200_000).selectExpr(
        "CASE WHEN id > 4 THEN id WHEN id > 1 THEN 0 END AS k", "id"
    )
    unique_df, candidates_df = split_duplicate_candidates(df, ["k"])
    duplicates = {(None, 0), (None, 1), (0, 2), (0, 3), (0, 4)}
    candidates = set(collect_rows(candidates_df))
    assert duplicates <= candidates and len(candidates - duplicates) < 20
    assert sorted(
        row_id for _, row_id in collect_rows(unique_df.union(candidates_df))
    ) == list(range(200_000))


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, settings):
    settings(LARGE_JOIN_SETTINGS)
    df = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    key_counts_df = df.groupBy("k").count()

    def get_max_partition_size(joined_df):
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*"), F.max("v"), F.max("count")
        )
        return max(row[1] for row in partition_stats_df.collect())

    assert get_max_partition_size(df.join(key_counts_df, "k")) >= 20_000
    assert get_max_partition_size(skew_join(df, key_counts_df, ["k"])) < 4_000


def test_splits_skewed_customer_key_without_extra_pass(spark, data_root, settings):
    settings(LARGE_JOIN_SETTINGS)
    warehouse = Warehouse.read(spark, str(data_root / "sf0.1"))
    broadcast_dims = {
        name: broadcast(getattr(warehouse, name))
        for name in ("products", "territories")
    }
    with counted_jobs(spark) as jobs:
        features_df = build_feature_base(
            warehouse._replace(sales=warehouse.sales.repartition(16), **broadcast_dims)
        )
    assert not jobs
    partition_stats_df = features_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(struct("*"))
    )
    partition_sizes = [row[1] for row in partition_stats_df.collect()]
    hot_key_size = (
        warehouse.sales.groupBy("customer_key").count().agg(F.max("count")).first()[0]
    )
    assert (
        hot_key_size > 0.09 * sum(partition_sizes)
        and max(partition_sizes) < 0.5 * hot_key_size
    )


def test_skew_join_still_broadcasts_small_table(spark):
    joined_df = skew_join(spark.range(1000), spark.range(3), ["id"], "left")
    assert "BroadcastHashJoin" in get_final_plan(joined_df)


def test_anti_join_does_not_match_null_keys(spark):
    df = create_local_df(spark, [(1,), (2,), (None,)], "k int")
    assert_rows(
        anti_join(df, df.filter("k IS DISTINCT FROM 2"), ["k"]), [(2,), (None,)]
    )


def test_latest_version_filter_does_not_fall_back_to_older_details(spark):
    versions_df = create_local_df(
        spark, [("a", 1), ("a", 2), ("b", 1)], "k string, seq int"
    )
    details_df = create_local_df(
        spark, [("a", 1), ("b", 1), ("b", 1), ("b", 2)], "k string, seq int"
    )
    assert_rows(
        filter_to_latest_version(details_df, versions_df, "k", "seq"),
        [("b", 1), ("b", 1)],
    )
