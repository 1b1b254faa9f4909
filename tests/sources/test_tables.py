import pytest

from martwright.sources.tables import SchemaMismatch, Table

TABLE = Table("things", "id bigint, name string")


def test_read_selects_declared_columns_in_schema_order(spark, output_dir):
    spark.sql("SELECT 'a' AS name, 0 AS extra, 1L AS id").write.parquet(
        TABLE.path(output_dir)
    )
    assert TABLE.read(spark, output_dir).collect() == [(1, "a")]


def test_schema_mismatch_is_raised_only_for_requested_columns(spark, output_dir):
    spark.sql("SELECT 1 AS id, 'a' AS name").write.parquet(TABLE.path(output_dir))
    with pytest.raises(SchemaMismatch, match="id should be bigint but is int"):
        TABLE.read_stream(spark, output_dir)
    with pytest.raises(SchemaMismatch, match="name should be string but is missing"):
        TABLE.conform(spark.range(1))
    assert TABLE.read(spark, output_dir, ["name"]).collect() == [("a",)]
