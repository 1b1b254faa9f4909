"""Monthly resampling and forecasting of bike sales time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, lag

from martwright.functions import alias_columns
from martwright.functions.dates import month_ordinal, ordinal_to_year_month
from martwright.operators.series import fill_missing_months, forecast, latest
from martwright.sources.scratch import materialize

MEASURES = ["quantity", "amount"]


def _resample_monthly(series: DataFrame) -> DataFrame:
    """Fill missing months per non-null key. The small input is materialized to scan the facts once."""
    keyed_series = series.filter("model_region IS NOT NULL").select(
        "model_region", month_ordinal("time_index").alias("month"), *MEASURES
    )
    return fill_missing_months(
        materialize(keyed_series), "model_region", "month", MEASURES
    )


def fill_series_gaps(series: DataFrame) -> DataFrame:
    """Fill missing months and add the 3-month moving average and 12-month lag of quantity."""
    series_window = Window.partitionBy("model_region").orderBy("month")
    return _resample_monthly(series).select(
        "model_region",
        ordinal_to_year_month("month").alias("time_index"),
        *MEASURES,
        "is_filled",
        *alias_columns(
            quantity_mean_3=avg("quantity").over(series_window.rowsBetween(-2, 0)),
            quantity_year_ago=lag("quantity", 12).over(series_window),
        ),
    )


def backtest_forecasts(
    series: DataFrame, holdout_months: int, horizon: int
) -> DataFrame:
    """Forecast ``horizon`` months, excluding the last ``holdout_months`` months from training.

    Holdout months include ``actual_quantity`` and the seasonal naive baseline ``quantity_year_ago``.
    """
    year_ago = lag("quantity", 12, 0).over(
        Window.partitionBy("model_region").orderBy("month")
    )
    resampled = _resample_monthly(series).withColumn("quantity_year_ago", year_ago)
    resampled = materialize(resampled)
    history = (
        resampled.filter(col("month") <= latest(resampled, "month") - holdout_months)
        .select(
            "model_region", "month", *(col(name).cast("double") for name in MEASURES)
        )
        .unpivot(["model_region", "month"], MEASURES, "measure", "value")
    )
    forecasts = (
        forecast(history, "model_region", "measure", horizon)
        .groupBy("model_region", "month", "horizon")
        .agg(
            *(
                expr(f"max(IF(measure = '{name}', forecast, 0)) AS forecast_{name}")
                for name in MEASURES
            )
        )
    )
    return forecasts.join(resampled, ["model_region", "month"], "left").select(
        "model_region",
        ordinal_to_year_month("month").alias("time_index"),
        "horizon",
        col("quantity").alias("actual_quantity"),
        "forecast_quantity",
        "forecast_amount",
        "quantity_year_ago",
    )


def compute_backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Sum absolute quantity errors per series, with a grand total under a null ``model_region``."""
    holdout = forecasts.filter("actual_quantity IS NOT NULL")
    return holdout.rollup("model_region").agg(
        expr("sum(actual_quantity) AS actual_quantity"),
        expr("sum(abs(forecast_quantity - actual_quantity)) AS forecast_error"),
        expr("sum(abs(quantity_year_ago - actual_quantity)) AS year_ago_error"),
    )
