"""Gap filling and forecasting for many monthly time series at once.

A series has at most one row per month, so window sizes are bounded by the number of months. Months
are consecutive integers, as given by ``martwright.functions.dates.month_ordinal``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    sequence,
    when,
)

from martwright.functions import alias_columns

# Weight of each month relative to the following month when fitting a trend.
TREND_DECAY = 0.95

# Fraction of the previous month's growth retained in each forecast month.
TREND_DAMPING = 0.97


def latest(df: DataFrame, month_col: str) -> Column:
    """Return the latest month in the table as a scalar subquery."""
    return df.agg(F.max(month_col)).scalar()


def fill_missing_months(
    df: DataFrame, series_col: str, month_col: str, measures: Sequence[str]
) -> DataFrame:
    """Fill in each series' missing months, from its first month to the latest month of any series.

    Added rows have their measures set to 0 and ``is_filled`` set to true.
    """
    next_month = lead(month_col).over(Window.partitionBy(series_col).orderBy(month_col))
    month_ranges = df.withColumn("_last", latest(df, month_col)).withColumn(
        "_months", sequence(month_col, coalesce(next_month - 1, "_last"))
    )
    is_filled = col("_month") != col(month_col)
    return month_ranges.withColumn("_month", explode("_months")).select(
        series_col,
        col("_month").alias(month_col),
        *(when(is_filled, 0).otherwise(col(name)).alias(name) for name in measures),
        is_filled.alias("is_filled"),
    )


def forecast(
    history: DataFrame, series_col: str, pool_col: str, horizon: int
) -> DataFrame:
    """Return a ``forecast`` per pool and series for each future ``month`` and its ``horizon``.

    ``history`` must have a ``value`` for every ``month`` of a series. The model is a damped linear
    trend per series times a seasonal factor. One series is usually too sparse to estimate seasonality,
    so all series in a pool share the factors. Outliers are neither clipped nor removed, and
    forecasts are never negative.
    """
    last_month = F.max("month").over(Window.partitionBy(pool_col, series_col))
    history = history.withColumn("age", last_month - col("month"))
    factors = _compute_seasonal_factors(history, series_col, pool_col)

    def with_seasonal_factor(df: DataFrame) -> DataFrame:
        with_season = df.withColumn("season", pmod("month", 12))
        return with_season.join(factors, [pool_col, "season"], "left").fillna(
            {"factor": 1.0}
        )

    future_months = (
        _fit_trends(with_seasonal_factor(history), [pool_col, series_col])
        .withColumn("horizon", explode(sequence(lit(1), lit(horizon))))
        .withColumn("month", col("last_month") + col("horizon"))
    )
    damped_horizon = (
        TREND_DAMPING * (1 - TREND_DAMPING ** col("horizon")) / (1 - TREND_DAMPING)
    )
    prediction = (col("level") + col("growth") * damped_horizon) * col("factor")
    return with_seasonal_factor(future_months).select(
        pool_col,
        series_col,
        "month",
        "horizon",
        greatest(prediction, lit(0.0)).alias("forecast"),
    )


def _compute_seasonal_factors(
    history: DataFrame, series_col: str, pool_col: str
) -> DataFrame:
    """Compute a ``factor`` per pool and ``season`` (month of year) as a ratio to the centred moving average."""
    series_window = Window.partitionBy(pool_col, series_col).orderBy("month")
    centred_mean = (
        sum(avg("value").over(series_window.rowsBetween(n, n + 11)) for n in (-6, -5))
        / 2
    )
    has_full_window = count("*").over(series_window.rowsBetween(-6, 6)) == 13
    # A prior worth a quarter of an average month shrinks factors with few observations towards 1.
    factor = expr(
        "(greatest(sum(value), 0) + avg(usual) / 4) / (sum(usual) + avg(usual) / 4)"
    )
    return (
        history.withColumn("usual", when(has_full_window, centred_mean))
        .filter("usual > 0")
        .groupBy(pool_col, pmod("month", 12).alias("season"))
        .agg(factor.alias("factor"))
    )


def _fit_trends(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each series' seasonally adjusted ``level`` at its ``last_month`` and monthly ``growth``.

    Uses weighted least squares, giving more weight to recent and high-season months.
    """
    age = col("age")
    value = col("value") / col("factor")
    weight = col("factor") * TREND_DECAY**age

    def weighted_mean(term: Column) -> Column:
        return F.sum(weight * term) / F.sum(weight)

    # Add a ridge penalty of (3 months)^2 to the age variance to flatten the trend of very short series.
    regularized_variance = weighted_mean(age**2) - weighted_mean(age) ** 2 + 3**2
    growth = (
        weighted_mean(age) * weighted_mean(value) - weighted_mean(age * value)
    ) / regularized_variance
    return history.groupBy(*keys).agg(
        *alias_columns(
            last_month=F.max("month"),
            level=weighted_mean(value) + growth * weighted_mean(age),
            growth=growth,
        )
    )
