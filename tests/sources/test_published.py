import pytest
from pyspark.errors import PySparkException

from martwright.sources.published import OutputFolder, PublishedTable
from tests.support import assert_rows, get_final_plan


def test_reader_snapshot_is_isolated_from_later_writes(spark, output_dir):
    table = PublishedTable(spark, output_dir).replace(spark.range(1), first="kept")
    snapshot_df = table.read()
    table.append(spark.range(1, 2), second=2)
    assert_rows(table.read(), [(0,), (1,)])
    table.replace(spark.range(5, 6))

    reopened_table = PublishedTable(spark, output_dir)
    assert_rows(snapshot_df, [(0,)])
    assert_rows(reopened_table.read(), [(5,)])
    assert reopened_table.notes == {"first": "kept", "second": 2}


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    spark, output_dir
):
    table = (
        PublishedTable(spark, output_dir).append(spark.range(2)).append(spark.range(1))
    )
    assert table.unused_folders() == []
    (compacted_file,) = table.compact().read().inputFiles()
    assert_rows(table.read(), [(0,), (0,), (1,)])
    assert [folder in compacted_file for folder in table.unused_folders()] == [
        False,
        False,
    ]


def test_failed_write_leaves_table_unchanged_and_writable(spark, output_dir):
    table = PublishedTable(spark, output_dir).replace(spark.range(1))
    failing_df = spark.range(0, 8, numPartitions=2).selectExpr(
        "IF(id = 7, raise_error('lost'), id) AS id"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df)
    assert_rows(
        PublishedTable(spark, output_dir).append(spark.range(1)).read(), [(0,), (0,)]
    )


def test_stale_writer_is_rejected(spark, output_dir):
    stale_table = PublishedTable(spark, output_dir)
    PublishedTable(spark, output_dir).replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_table.replace(spark.range(2))


def test_append_rejects_schema_mismatch(spark, output_dir):
    table = PublishedTable(spark, output_dir).replace(spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1).toDF("other"))


def test_partitions_are_pruned_and_can_be_emptied(spark, output_dir):
    df = spark.range(6).selectExpr("nullif(int(id % 3), 0) AS month", "id")
    table = PublishedTable(spark, output_dir, partition_by="month").replace(df)
    assert "PartitionFilters: [isnotnull(month" in get_final_plan(
        table.read().filter("month = 1")
    )
    table.replace_partitions(df.limit(0), [None, 1])
    assert_rows(PublishedTable(spark, output_dir).read(), [(2, 2), (2, 5)])
    assert_rows(table.replace(df.limit(0)).read(), [])


def test_another_session_can_read_tables_by_name(spark, output_dir):
    OutputFolder(spark, output_dir).publish_all(
        ones=spark.range(1, 2), twos=spark.range(2, 3)
    )
    spark.range(1).write.parquet(f"{output_dir}/not-a-table")
    reader_session = spark.newSession()
    OutputFolder(reader_session, output_dir).create_views()
    assert_rows(
        reader_session.sql("SELECT * FROM ones UNION ALL SELECT * FROM twos"),
        [(1,), (2,)],
    )


def test_reading_unpublished_table_fails(spark, output_dir):
    with pytest.raises(FileNotFoundError):
        PublishedTable(spark, output_dir).read()
