"""Order-dependent operators that never sort a whole table, or a whole hot key, in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from martwright.functions import ColumnOrName
from martwright.sources.scratch import materialize
from martwright.sources.tables import create_local_df

# monotonically_increasing_id stores the row index in these low bits, and the partition id above them.
_ROW_BITS = 33

# with_previous_row sorts blocks of 4,096 consecutive sequence numbers.
_BLOCK_BITS = 12


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per
    key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Ties are broken arbitrarily, so tied rows should be duplicates."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


class NumberedRows(NamedTuple):
    rows: DataFrame
    row_count: int


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> NumberedRows:
    """Assign consecutive row numbers from ``start``. ``order_by`` must have no ties.

    Range partitions are sorted in parallel, and each is offset by the row count of those before it.
    The sorted rows are materialized first, so a task retry cannot renumber them. One count per
    partition is collected and broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_place", _ROW_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    partition_starts = accumulate(partition_sizes.values(), initial=start)
    offsets = create_local_df(
        df.sparkSession,
        [
            (index, first - (index << _ROW_BITS))
            for index, first in zip(partition_sizes, partition_starts)
        ],
        "_range bigint, _shift bigint",
    )
    numbered = sorted_df.join(broadcast(offsets), "_range").select(
        (col("_place") + col("_shift")).alias(output_col), *df.columns
    )
    return NumberedRows(numbered, sum(partition_sizes.values()))


def with_previous_row(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Add a ``previous`` struct holding the key's preceding row, or null for its first row.

    Rows must be distinct, and are ordered by the non-null integer ``sequence_col`` and then by their
    other columns. A key's history is split into blocks of sequence numbers that are sorted
    independently, and the last row of each block is carried over into the next.
    """
    value_cols = [
        column for column in df.columns if column not in (*keys, sequence_col)
    ]
    blocks = df.select(
        *keys,
        shiftright(sequence_col, _BLOCK_BITS).alias("_block"),
        struct(sequence_col, *value_cols).alias("_row"),
        lit(True).alias("_own"),
    )
    boundary_rows = (
        blocks.groupBy(*keys, "_block")
        .agg(F.max("_row").alias("_row"), lit(False).alias("_own"))
        .withColumn(
            "_row", lag("_row").over(Window.partitionBy(*keys).orderBy("_block"))
        )
        .filter("_row IS NOT NULL")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_row")
    return (
        blocks.unionByName(boundary_rows)
        .withColumn("previous", lag("_row").over(block_window))
        .filter("_own")
        .select(*keys, "_row.*", "previous")
    )
