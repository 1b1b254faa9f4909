"""Batch and streaming readers that validate their input against a declared schema."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.session import run_concurrently


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """An input table, stored as the Parquet file or folder ``<data_dir>/<name>.parquet``."""

    name: str
    ddl: str

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def conform(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Select ``columns`` (all by default), raising if any is missing or has the wrong type."""
        columns = list(columns or self.schema.names)
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name in columns
            if actual_types.get(name)
            != (expected_type := self.schema[name].dataType.simpleString())
        ]
        if mismatches:
            raise SchemaMismatch(f"{self.name}: {'; '.join(mismatches)}")
        return df if df.columns == columns else df.select(*columns)

    def read(
        self, spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table lazily and validate its schema. Only a Parquet footer is read up front."""
        return self.conform(spark.read.parquet(self.path(data_dir)), columns)

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        self.read(spark, data_dir)
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A streaming source must be a directory or a glob; a glob also supports single-file tables.
        return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", self.path(data_dir)))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, validating their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(table.read, spark, data_dir) for table in tables)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a local DataFrame with size statistics from a few tuples, such as manual corrections."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
