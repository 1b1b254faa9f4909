"""Entry points for the sales jobs."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martwright.functions import MONEY_TOTAL_TYPE
from martwright.operators.frequent import find_heavy_hitters
from martwright.plans.sales import estimates, features, reports, totals
from martwright.plans.sales.features import (
    AS_OF,
    BASKET_FISCAL_YEAR,
    MODEL_CODES,
    TARGET_CATEGORY,
    ModelCodes,
    Warehouse,
)
from martwright.plans.sales.fiscal import (
    CALENDAR,
    JULY_FISCAL_YEARS,
    FiscalYears,
    aggregate_daily_amounts,
    build_calendar_from_sales,
    load_custom_calendar,
)
from martwright.plans.sales.lines import split_by_recorded_at
from martwright.sources.catalog import (
    CASE_STORE,
    CUSTOMERS,
    POLICY_VERSIONS,
    SALES,
    TERRITORIES,
)
from martwright.sources.keyed import NUM_BUCKETS
from martwright.sources.published import OutputFolder
from martwright.sources.tables import read_tables


def sales_features(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = AS_OF,
    fiscal: FiscalYears = JULY_FISCAL_YEARS,
) -> DataFrame:
    """Enrich sales lines with product, customer, region and calendar features.

    The result is the base for all data mining tables and is registered as the temp view
    ``sales_features``. Ages are computed at ``as_of``, so reruns are deterministic.
    """
    feature_base = features.build_feature_base(
        Warehouse.read(spark, data_dir, fiscal), as_of
    )
    feature_base.createOrReplaceTempView("sales_features")
    return feature_base


def sales_feature_coverage(
    spark: SparkSession, data_dir: str, fiscal: FiscalYears = JULY_FISCAL_YEARS
) -> DataFrame:
    """Reconcile the feature base with the fact table, reporting dropped rows by year and reason."""
    return reports.compute_feature_coverage(Warehouse.read(spark, data_dir, fiscal))


def monthly_model_series(
    spark: SparkSession, data_dir: str, model_codes: ModelCodes = MODEL_CODES
) -> DataFrame:
    """Sum monthly bike sales per model code and region, for forecasting.

    ``model_codes`` maps each selected model to its code. Models that share a code form one time
    series, which keeps the series continuous when a model is replaced.
    """
    return features.model_series(
        features.build_feature_base(Warehouse.read(spark, data_dir)), model_codes
    )


def target_mail(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = AS_OF,
    category: str = TARGET_CATEGORY,
) -> DataFrame:
    """List each purchasing customer with demographics and whether they ever bought from ``category``."""
    warehouse = Warehouse.read(spark, data_dir)
    buyer_flags = features.compute_buyer_flags(
        features.get_product_lines(warehouse), category
    )
    return features.build_mailing_table(warehouse, buyer_flags, as_of)


def basket_orders(
    spark: SparkSession,
    data_dir: str,
    fiscal_year: int | str = BASKET_FISCAL_YEAR,
    fiscal: FiscalYears = JULY_FISCAL_YEARS,
) -> DataFrame:
    """List a fiscal year's orders with the buyer's region and income, for market basket analysis."""
    feature_base = features.build_feature_base(
        Warehouse.read(spark, data_dir, fiscal), fiscal_year=fiscal_year
    )
    return features.get_order_cases(feature_base, fiscal_year)


def basket_lines(
    spark: SparkSession,
    data_dir: str,
    fiscal_year: int | str = BASKET_FISCAL_YEAR,
    fiscal: FiscalYears = JULY_FISCAL_YEARS,
) -> DataFrame:
    """List the product model of each order line in a fiscal year, for market basket analysis."""
    feature_base = features.build_feature_base(
        Warehouse.read(spark, data_dir, fiscal), fiscal_year=fiscal_year
    )
    return features.get_order_lines(feature_base, fiscal_year)


def mining_views_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | str = AS_OF,
    fiscal_year: int | str = BASKET_FISCAL_YEAR,
    fiscal: FiscalYears = JULY_FISCAL_YEARS,
) -> DataFrame:
    """Publish the feature base and its four mining tables, and return their row counts and totals.

    The fact table is joined once and the other tables are derived from the published base, so all
    five are consistent. After all are written, each is registered as a temp view of the same name.
    A rerun overwrites them.
    """
    output = OutputFolder(spark, output_dir)
    warehouse = Warehouse.read(spark, data_dir, fiscal)
    feature_base = output.publish(
        "sales_features", features.build_feature_base(warehouse, as_of)
    )
    derived_tables = output.publish_all(
        monthly_model_series=features.model_series(feature_base),
        target_mail=features.build_mailing_table(
            warehouse, features.compute_buyer_flags(feature_base), as_of
        ),
        basket_orders=features.get_order_cases(feature_base, fiscal_year),
        basket_lines=features.get_order_lines(feature_base, fiscal_year),
    )
    summaries = []
    for name, df in {"sales_features": feature_base, **derived_tables}.items():
        df.createOrReplaceTempView(name)
        amount_expr = "sum(amount)" if "amount" in df.columns else "NULL"
        summaries.append(
            df.selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"CAST({amount_expr} AS {MONEY_TOTAL_TYPE}) AS amount",
            )
        )
    return reduce(DataFrame.union, summaries)


def sales_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish totals over all sales rows by order date, customer and currency.

    The table is sorted by that key to enable file skipping for date range queries.
    """
    sales = SALES.read(spark, data_dir, [*totals.GROUP, *totals.MEASURES])
    sorted_totals = totals.compute_full_totals(sales).orderBy(*totals.GROUP)
    return OutputFolder(spark, output_dir).publish("sales_totals", sorted_totals)


def sales_totals_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: tuple[date | str, ...] = ("2008-01-01", "2009-01-01"),
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Incrementally update current sales totals as order lines are added, revised and cancelled.

    The extract is applied in batches, split on ``recorded_at`` at each date in ``batch_starts``.
    After every batch the stored totals match a full recompute over the rows applied so far.
    """
    stored_totals = totals.StoredTotals(OutputFolder(spark, output_dir), buckets)
    for batch in split_by_recorded_at(SALES.read(spark, data_dir), batch_starts):
        stored_totals.apply(batch)
    return stored_totals.read()


def territory_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer location with its sales territory group and region."""
    return reports.get_locations_by_territory(
        *read_tables(spark, data_dir, CUSTOMERS, TERRITORIES)
    )


def fiscal_calendar_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: int = 10,
    calendar: DataFrame | str | None = None,
) -> DataFrame:
    """Publish a fiscal calendar and aggregate current sales lines onto it by order, due and ship date.

    Uses ``calendar`` if provided. Otherwise, generates a daily calendar covering the sales date
    range, with fiscal years starting in ``first_month``. It is published as ``fiscal_calendar``;
    pass ``fiscal=FiscalYears(calendar=<that table's path>)`` to use its fiscal years in other jobs.
    """
    sales = SALES.read(spark, data_dir)
    if calendar is None:
        calendar_df = build_calendar_from_sales(sales, first_month)
    else:
        calendar_df = load_custom_calendar(spark, calendar)
    return aggregate_daily_amounts(
        sales, OutputFolder(spark, output_dir).publish(CALENDAR.name, calendar_df)
    )


def fiscal_sales_rollup(
    spark: SparkSession, data_dir: str, fiscal: FiscalYears = JULY_FISCAL_YEARS
) -> DataFrame:
    """Report sales and margin by fiscal year, category and subcategory, with subtotals."""
    return reports.build_fiscal_rollup(Warehouse.read(spark, data_dir, fiscal))


def top_models_by_segment(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    fiscal: FiscalYears = JULY_FISCAL_YEARS,
) -> DataFrame:
    """Rank the best-selling models in each fiscal year, customer region and income group."""
    return reports.get_top_models(
        features.build_feature_base(Warehouse.read(spark, data_dir, fiscal)), count
    )


def shipping_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly shipping lead times and late shipments per sales territory."""
    return reports.summarize_monthly_shipping(
        *read_tables(spark, data_dir, SALES, TERRITORIES)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and spend for customer cohorts defined by year of first purchase."""
    return reports.compute_cohort_retention(
        *read_tables(spark, data_dir, SALES, CUSTOMERS)
    )


def sales_month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows, revisions and cancellations changed each month after it closed."""
    return reports.compute_monthly_restatements(SALES.read(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct customer and order counts per sales territory."""
    return estimates.active_customers(SALES.read(spark, data_dir))


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, fiscal: FiscalYears = JULY_FISCAL_YEARS
) -> DataFrame:
    """Estimate the median and upper percentiles of order value per fiscal year and currency."""
    return estimates.estimate_order_value_quantiles(SALES.read(spark, data_dir), fiscal)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters among the customer, product, agent and case entity keys.

    These hot keys show where to expect join skew.
    """
    sales, policy_versions, case_store = read_tables(
        spark, data_dir, SALES, POLICY_VERSIONS, CASE_STORE
    )
    return (
        find_heavy_hitters(sales, ["customer_key", "product_key"], min_share)
        .union(find_heavy_hitters(policy_versions, ["agent_id"], min_share))
        .union(find_heavy_hitters(case_store, ["entity_id"], min_share))
    )
