"""Point-in-time counts of entities active at the start of each month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from martwright.functions import alias_columns

_MONTHS_PER_MASK = 62


def monthly_census(
    periods: DataFrame,
    group_cols: Sequence[str],
    entity_col: str,
    start: str,
    end: str,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Return the ``count`` of distinct active ``entity_col`` values per group and ``census_date``.

    A period is active at 00:00 on the first of a month if ``start <= instant < end``; null bounds are
    unbounded. Each period is encoded as a bitmask of months and the masks are ORed per entity, so the
    shuffle carries one row per entity instead of one per entity and month.
    """
    base_month = first_month.year * 12 + first_month.month
    n_months = last_month.year * 12 + last_month.month - base_month + 1

    def ceil_to_month_index(bound: str) -> Column:
        is_after_month_start = (
            f"{bound} > CAST(trunc({bound}, 'month') AS timestamp_ntz)"
        )
        return expr(
            f"year({bound}) * 12 + month({bound}) - {base_month} + int({is_after_month_start})"
        )

    month_ranges = periods.select(
        *group_cols,
        entity_col,
        *alias_columns(
            _from=greatest(ceil_to_month_index(f"`{start}`"), lit(0)),
            _until=least(ceil_to_month_index(f"`{end}`"), lit(n_months)),
        ),
    ).filter("_from < _until")
    offsets = (
        f"sequence(_from - _from % {_MONTHS_PER_MASK}, _until - 1, {_MONTHS_PER_MASK})"
    )
    mask = (
        f"shiftleft(1L, least(_until - _offset, {_MONTHS_PER_MASK})) "
        "- shiftleft(1L, greatest(_from - _offset, 0))"
    )
    census_date = add_months(lit(first_month.replace(day=1)), expr("_offset + _bit"))
    return (
        month_ranges.withColumn("_offset", explode(expr(offsets)))
        .groupBy(*group_cols, entity_col, "_offset")
        .agg(bit_or(expr(mask)).alias("_mask"))
        .groupBy(*group_cols, "_offset", "_mask")
        .count()
        .withColumn("_bit", expr(f"explode(sequence(0, {_MONTHS_PER_MASK - 1}))"))
        .filter("bit_get(_mask, _bit) = 1")
        .groupBy(*group_cols, census_date.alias("census_date"))
        .agg(F.sum("count").alias("count"))
    )
