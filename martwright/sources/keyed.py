"""Published tables that are laid out for finding the rows of a few keys."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod

from martwright.sources.published import OutputFolder
from martwright.sources.scratch import coalesce_if_small, materialize
from martwright.sources.tables import create_local_df

# Enough for some gigabytes. A larger table should have a bucket for about every gigabyte.
NUM_BUCKETS = 16

# Up to this many keys are handed to the Parquet reader as a list; more become a range and a join.
_LISTED_KEYS = 1_000

_BUCKET_COLUMN = "key_bucket"


def collect_keys_if_small(keys: DataFrame) -> DataFrame:
    """The distinct non-null values of one column; if they are few, as a frame that ``isLocal``."""
    if keys.isLocal():
        return keys
    keys = coalesce_if_small(keys).dropna().distinct()
    listed = keys.take(_LISTED_KEYS + 1)
    if len(listed) > _LISTED_KEYS:
        return keys
    return create_local_df(keys.sparkSession, listed, keys.schema.toDDL())


class BucketedTable:
    """Rows in a fixed number of buckets, each sorted by ``key``.

    Keys that differ only in their last two characters share a bucket, so a run of consecutive
    numbers touches few. A table keeps the number of buckets that it was first written with.
    """

    def __init__(
        self, output: OutputFolder, name: str, key: str, buckets: int = NUM_BUCKETS
    ) -> None:
        self.table = output.table(name, partition_by=_BUCKET_COLUMN, sort_by=[key])
        self.key, self.buckets = key, self.table.notes.get("buckets", buckets)

    @property
    def bucket(self) -> Column:
        stem = expr(f"left(string(`{self.key}`), length(string(`{self.key}`)) - 2)")
        return pmod(F.hash(stem), lit(self.buckets))

    def append(self, rows: DataFrame, **notes: Any) -> None:
        self.table.append(
            rows.withColumn(_BUCKET_COLUMN, self.bucket), buckets=self.buckets, **notes
        )

    def replace_as_arranged(self, rows: DataFrame) -> None:
        """Store rows without a shuffle. Each task should hold only a few values of ``bucket``."""
        ordered = rows.withColumn(_BUCKET_COLUMN, self.bucket).sortWithinPartitions(
            _BUCKET_COLUMN, self.key
        )
        self.table.replace_as_arranged(ordered, buckets=self.buckets)

    def read(self) -> DataFrame:
        return self.table.read().drop(_BUCKET_COLUMN)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """The rows whose key is in the one column of ``keys``. Other buckets are not opened."""
        keys = collect_keys_if_small(keys)
        is_listed = keys.isLocal()
        keys = keys.toDF(self.key).withColumn(_BUCKET_COLUMN, self.bucket)
        if is_listed:
            buckets = dict(keys.collect())
            rows = self.table.read_partitions(set(buckets.values())).drop(
                _BUCKET_COLUMN
            )
            return coalesce_if_small(rows.filter(col(self.key).isin(list(buckets))))
        # Stored, the keys have a known size, and the rows are not shuffled if that allows a broadcast.
        keys = materialize(keys)
        buckets, low, high = keys.agg(
            collect_set(_BUCKET_COLUMN), F.min(self.key), F.max(self.key)
        ).first()
        rows = self.table.read_partitions(buckets).drop(_BUCKET_COLUMN)
        near = rows.filter(col(self.key).between(low, high))
        return near.join(keys, self.key, "left_semi").select(*rows.columns)
