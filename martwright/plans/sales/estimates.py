"""Approximate reports built from mergeable sketches, whose size is independent of the row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from martwright.functions import MONEY_TOTAL_TYPE, alias_columns
from martwright.functions.dates import DateKey
from martwright.operators.joins import skew_join
from martwright.plans.sales.fiscal import JULY_FISCAL_YEARS, FiscalYears
from martwright.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error under 1%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The quantile sketch uses doubles, which preserve full precision for amounts below this limit.
_MAX_EXACT_AMOUNT = 10**10


def active_customers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per territory and month; a null month marks all-time totals.

    The all-time rows merge the monthly sketches, so the fact table is scanned only once.
    """
    order_date = DateKey("order_date_key")
    monthly_sketches = (
        sales.filter(order_date.is_real)
        .groupBy("sales_territory_key", order_date.year_month.alias("order_month"))
        .agg(
            *alias_columns(
                row_count=F.count("*"),
                customers=hll_sketch_agg("customer_key", SKETCH_BITS),
                orders=hll_sketch_agg(xxhash64("sales_order_number"), SKETCH_BITS),
            )
        )
    )
    group_keys = ["sales_territory_key", "order_month"]
    return monthly_sketches.groupingSets([group_keys, group_keys[:1]], *group_keys).agg(
        *alias_columns(
            row_count=F.sum("row_count"),
            customer_estimate=hll_sketch_estimate(hll_union_agg("customers")),
            order_estimate=hll_sketch_estimate(hll_union_agg("orders")),
        )
    )


def estimate_order_value_quantiles(
    sales: DataFrame, fiscal: FiscalYears = JULY_FISCAL_YEARS
) -> DataFrame:
    """Return exact order counts and approximate order value ``QUANTILES`` per fiscal year and currency.

    Each estimate is an actual order value. Estimates that may have lost precision are refined in a second pass.
    """
    group_keys = ["fiscal_year", "currency_key"]
    orders = (
        fiscal.of_orders(sales.filter(DateKey("order_date_key").is_real))
        .groupBy(*group_keys, "sales_order_number")
        .agg(F.sum("sales_amount").alias("value"))
    )
    count = F.count("*").alias("order_count")
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    estimates = materialize(orders.groupBy(*group_keys).agg(count, *quantile_columns))
    if estimates.filter(
        greatest(*map(F.abs, QUANTILES)) >= _MAX_EXACT_AMOUNT
    ).isEmpty():
        return estimates
    refined = {
        name: _refine_quantile(col(name), probability)
        for name, probability in QUANTILES.items()
    }
    return (
        skew_join(orders, estimates, group_keys)
        .groupBy(*group_keys)
        .agg(count, *alias_columns(**refined))
    )


def _refine_quantile(estimate: Column, probability: float) -> Column:
    """Build an aggregate that recomputes a quantile on small offsets from its estimate to preserve precision."""
    offset = col("value") - estimate
    max_offset = lit(_MAX_EXACT_AMOUNT)
    nearby_value = when(F.abs(offset) < max_offset, col("value"))
    correction = percentile_approx(
        least(greatest(offset, -max_offset), max_offset), probability, QUANTILE_ACCURACY
    )
    return least(
        greatest(F.min(estimate) + correction, F.min(nearby_value)), F.max(nearby_value)
    ).cast(MONEY_TOTAL_TYPE)
