import pytest

from martwright.sources.keyed import BucketedTable
from martwright.sources.published import OutputFolder, PublishedTableSet
from tests.support import assert_rows


def test_lookup_reads_only_matching_buckets(spark, output_dir):
    output = OutputFolder(spark, output_dir)
    BucketedTable(output, "numbers", "id", buckets=40).append(
        spark.range(20_000).selectExpr("-id AS v", "id")
    )
    table = BucketedTable(output, "numbers", "id")
    for keys, max_files in (
        (range(0), 0),
        (range(777, 778), 1),
        (range(5_000, 6_200), 12),
    ):
        matched_df = table.rows_for(spark.range(keys.start, keys.stop))
        assert_rows(matched_df, [(-key, key) for key in keys])
        assert sum("/numbers/" in file for file in matched_df.inputFiles()) <= max_files


def test_table_set_is_replaced_atomically(spark, output_dir):
    table_set = PublishedTableSet(OutputFolder(spark, output_dir), "pair")
    with pytest.raises(FileNotFoundError):
        table_set.current()
    with table_set.replacing() as staging:
        staging.publish_all(a=spark.range(1), b=spark.range(1))
    with pytest.raises(OSError), table_set.replacing() as staging:
        staging.publish("a", spark.range(5))
        raise OSError("stopped for the test")
    assert [table_set.current().table(name).read().count() for name in "ab"] == [1, 1]
    assert table_set.unused_folders() == [staging.path]
