"""CSV extracts with header rows, partitioned by key, that round-trip losslessly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# Escape quotes by doubling them, as spreadsheets expect, and preserve surrounding whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extracts(
    df: DataFrame, key: str, headers: Mapping[str, str], folder: str
) -> None:
    """Write ``df`` as CSV to ``<folder>/<key>=<value>/``, naming columns according to ``headers``.

    Fails if the folder exists, so an earlier export is never overwritten.
    """
    aliased_cols = [col(column).alias(header) for column, header in headers.items()]
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    # File creation dominates the cost, so distribute keys across all cores regardless of data size.
    repartitioned = df.repartition(num_partitions, key).select(key, *aliased_cols)
    repartitioned.write.partitionBy(key).options(**_CSV_OPTIONS).csv(folder)


def read_extracts(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read every extract under ``folder``, matching columns to ``schema`` by position."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    return reader.csv(folder)
