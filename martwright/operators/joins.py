"""Joins that keep partitions balanced when the join key is heavily skewed."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from martwright.sources.scratch import fits_single_task, materialize

# The random suffix avoids collisions with input column names.
_OWN_SHUFFLE = f"_own_shuffle_{uuid.uuid4().hex[:8]}"

# Maximum size of the bloom_prefilter bitmap, in 64-bit words. Ten million keys set one bit in seven.
_FILTER_WORDS = 1 << 20

# Target number of rows per salt bucket in range_partitioned_join.
_PIECE_ROWS = 20_000


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``left.join(right, keys, how)``, planned so that a hot key is spread over many tasks.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and no later step depends on their partitioning. That fails in the most common cases:
    when one side was just grouped by the join key, or the result is joined on it again. An extra
    join key, always 0 but opaque to the optimizer, forces a dedicated shuffle for this join. A small
    side is still broadcast based on its runtime size.

    Outer, semi and anti joins split only their left side, so ``right`` should have few rows per key.
    """
    # Must be non-nullable, or inner joins would add a filter and not share a shuffle with outer joins.
    shuffle_key = expr(f"coalesce(pmod(hash(`{keys[0]}`), 1), 0)")
    return (
        left.withColumn(_OWN_SHUFFLE, shuffle_key)
        .join(right.withColumn(_OWN_SHUFFLE, shuffle_key), [*keys, _OWN_SHUFFLE], how)
        .drop(_OWN_SHUFFLE)
    )


def range_partitioned_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    left_keys: DataFrame,
    **extra_lookups: DataFrame,
) -> DataFrame:
    """Return an inner join range-partitioned by ``partition_expr``, an expression of the join keys.

    Unlike a hash join, the result can be written partitioned by that expression without another
    shuffle. ``left_keys`` should be cheap to read and approximate the key counts of ``left``; keys
    that are frequent there are salted across tasks. ``right`` should have few rows per key.

    The same applies to ``extra_lookups``. They share the join's shuffle, and each adds an array
    column, named after its keyword, of the rows matching the key. The array may be empty.
    """

    def pack_and_salt(df: DataFrame, side: str, salt: Column) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in keys))
        joined = df.join(broadcast(hot_keys), list(keys), "left")
        return joined.select(
            partition_expr.alias("_section"),
            *keys,
            salt.alias("_piece"),
            values.alias(side),
        )

    salt_counts = left_keys.groupBy(*keys).agg(
        ceil(count("*") / _PIECE_ROWS).cast("int").alias("_pieces")
    )
    hot_keys = materialize(salt_counts.filter("_pieces > 1"))
    num_salts = coalesce("_pieces", lit(1))
    combined = pack_and_salt(left, "_left", pmod(F.hash(*left.columns), num_salts))
    lookups = {"_right": right, **extra_lookups}
    all_salts = explode(sequence(lit(0), num_salts - 1))
    for side, df in lookups.items():
        replicated = pack_and_salt(df.dropna(subset=list(keys)), side, all_salts)
        combined = combined.unionByName(replicated, allowMissingColumns=True)
    partition_cols = ["_section", *keys, "_piece"]
    matches = {
        side: collect_list(side).over(Window.partitionBy(*partition_cols))
        for side in lookups
    }
    combined = (
        combined.repartitionByRange(*partition_cols)
        .withColumns(matches)
        .filter("_left IS NOT NULL")
    )
    return combined.select(*keys, "_left.*", inline("_right"), *extra_lookups)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose key occurs in ``right``. Either side may have a hot key."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose key does not occur in ``right``, including those with a null key."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_anti")


def bloom_prefilter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``left`` rows with a null-safe key match in ``right``, plus possible false positives.

    This filters wide rows before an exact join, without shuffling them. The keys are hashed into
    a broadcast bitmap of bounded size, so more keys only raise the false positive rate.
    """
    if fits_single_task(left):
        return left
    bitmap, might_contain = _build_key_bitmap(left, right, keys)
    return left.join(bitmap, might_contain, "left_semi")


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is known to be unique and rows that may have a duplicate key.

    Only the keys are shuffled, so when most are unique, few wide rows remain to be grouped. As in
    ``bloom_prefilter``, very many duplicate keys only add false positives. ``df`` is read three
    times and should be a scan.
    """
    if fits_single_task(df):
        return df.limit(0), df
    duplicate_keys = (
        df.groupBy(*keys).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    bitmap, might_contain = _build_key_bitmap(df, duplicate_keys, keys)
    return df.join(bitmap, might_contain, "left_anti"), df.join(
        bitmap, might_contain, "left_semi"
    )


def _build_key_bitmap(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a bitmap of the ``right`` keys, and the join condition that probes it with a ``left`` key."""
    key_hash = xxhash64(*(col(key).try_cast(left.schema[key].dataType) for key in keys))
    word = pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS))
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = right.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    might_contain = (word == bitmap["_word"]) & (bit.bitwiseAND(bitmap["_bits"]) != 0)
    return broadcast(bitmap), might_contain


def filter_to_latest_version(
    details: DataFrame, versions: DataFrame, key: str, sequence_col: str
) -> DataFrame:
    """Return the detail rows that match their key's highest sequence number in ``versions``.

    The maximum comes from ``versions`` alone: if the latest version has no details, there is no
    fallback to an earlier version.
    """
    latest = versions.groupBy(key).agg(F.max(sequence_col).alias(sequence_col))
    return skew_join(details, latest, [key, sequence_col], "left_semi")
