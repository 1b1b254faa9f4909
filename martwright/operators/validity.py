"""Point-in-time lookups against records with validity periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lead, lit


def valid_at(moment: Column, start: Column, end: Column) -> Column:
    """Check whether ``start <= moment < end``, treating a null bound as unbounded."""
    return (start.isNull() | (start <= moment)) & (end.isNull() | (end > moment))


def started_or_open(moment: Column, start: Column, end: Column) -> Column:
    """Check whether a record has started or has no end. Expired and open-ended future records pass too."""
    return (start <= moment) | end.isNull()


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    moment: str,
    start: str,
    end: str,
    value_col: str,
) -> DataFrame:
    """Add to each row the minimum ``value_col`` valid for its key at its ``moment``, or null if none.

    ``history`` is a slowly changing dimension whose periods may overlap. It is first flattened into
    disjoint periods with one value each, so every row matches at most one period, and ``facts`` is
    neither fanned out nor reaggregated. Flattening joins a key's periods to all its versions, which
    suits a catalogue's few versions per key but not a history that grows with the fact table.
    """
    versions = history.select(key, start, end, value_col).toDF(
        "_key", "_start", "_end", value_col
    )
    periods = (
        versions.select("_key", explode(array("_start", "_end")).alias("_from"))
        .distinct()
        .withColumn(
            "_until", lead("_from").over(Window.partitionBy("_key").orderBy("_from"))
        )
    )
    covers_period = (
        "(_start IS NULL OR _start <= _from) AND (_end IS NULL OR _end >= _until)"
    )
    dated = (
        periods.join(versions, "_key")
        .filter(covers_period)
        .select("_key", lit(False).alias("_undated"), "_from", "_until", value_col)
    )
    # When the lookup time is null, only a record without bounds is guaranteed to be valid.
    undated = versions.filter("_start IS NULL AND _end IS NULL").select(
        "_key", lit(True), "_start", "_end", value_col
    )
    period_cols = ["_key", "_undated", "_from", "_until"]
    period_values = (
        dated.union(undated)
        .groupBy(*period_cols)
        .agg(F.min(value_col).alias(value_col))
    )
    join_condition = (
        (col(key) == col("_key"))
        & (col(moment).isNull() == col("_undated"))
        & valid_at(col(moment), col("_from"), col("_until"))
    )
    return facts.join(period_values, join_condition, "left").drop(*period_cols)
