"""Management reports computed with exact aggregations over the sales fact table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    get,
    grouping_id,
    lag,
    when,
)

from martwright.functions import MONEY_TOTAL_TYPE, alias_columns
from martwright.functions.dates import DateKey, year_month
from martwright.functions.text import first_matching_name, normalize_text
from martwright.operators.joins import skew_join
from martwright.operators.ordering import top_n_per_key
from martwright.plans.sales.features import Warehouse, get_qualifying_lines
from martwright.plans.sales.lines import LINE_KEY, NOT_CANCELLED, REVISION_COLUMN

LOCATION_COLUMNS = (
    "city",
    "state_province_code",
    "state_province_name",
    "country_region_code",
    "country_region_name",
)


def get_locations_by_territory(
    customers: DataFrame, territories: DataFrame
) -> DataFrame:
    """Return one row per distinct geography record that has a matching territory."""
    locations = customers.filter("geography_key IS NOT NULL")
    locations = locations.select(
        "geography_key", *LOCATION_COLUMNS, "sales_territory_key"
    ).distinct()
    return locations.join(territories, "sales_territory_key").select(
        *LOCATION_COLUMNS, "sales_territory_group", "sales_territory_region"
    )


def build_fiscal_rollup(warehouse: Warehouse) -> DataFrame:
    """Roll up order count, quantity, sales and margin from ``detail_level`` 3 to 0 (grand total).

    Each order is counted on its first row in each group, so order counts can be summed like the
    amounts. A distinct count would make every task hold its order keys once per rollup level.
    """
    order_key = "sales_order_number"
    levels = ("fiscal_year", "category", "subcategory")
    lines = get_qualifying_lines(warehouse).withColumns(
        {
            "category": normalize_text("category_name"),
            "subcategory": normalize_text("subcategory_name"),
        }
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("order_quantity", "sales_amount", "total_product_cost")
    ]
    # Pre-aggregate to one row per order, year and subcategory to bound the window partition size.
    order_subtotals = lines.groupBy(order_key, *levels).agg(*sum_exprs)

    def is_first_in_group(depth: int) -> Column:
        window = Window.partitionBy(order_key).orderBy(*levels)
        matches_prev = (
            lag(name).over(window).eqNullSafe(col(name))
            for name in (order_key, *levels[:depth])
        )
        return col(order_key).isNotNull() & ~reduce(and_, matches_prev)

    first_row_flags = {
        f"orders_{depth}": is_first_in_group(depth) for depth in range(len(levels) + 1)
    }
    leaf_totals = order_subtotals.withColumns(first_row_flags).groupBy(*levels)
    leaf_totals = leaf_totals.agg(
        *sum_exprs, *(count_if(name).alias(name) for name in first_row_flags)
    )
    detail_level = len(levels) - bit_count(grouping_id())
    totals = leaf_totals.rollup(*levels).agg(
        *alias_columns(
            detail_level=detail_level,
            order_count=get(array(*map(F.sum, first_row_flags)), detail_level),
            quantity=F.sum("order_quantity"),
            sales_amount=F.sum("sales_amount").cast(MONEY_TOTAL_TYPE),
            margin=(F.sum("sales_amount") - F.sum("total_product_cost")).cast(
                MONEY_TOTAL_TYPE
            ),
        )
    )
    return totals.select(
        "detail_level", *levels, "order_count", "quantity", "sales_amount", "margin"
    )


def get_top_models(features: DataFrame, top_n: int) -> DataFrame:
    """Return the top models by sales amount in each fiscal year, region and income group."""
    segment_columns = ("fiscal_year", "region", "income_group")
    model_sales = features.groupBy(
        *segment_columns, normalize_text("model").alias("model")
    ).agg(*alias_columns(amount=F.sum("amount"), quantity=F.sum("quantity")))
    ranked = top_n_per_key(
        model_sales, segment_columns, [desc("amount"), "model"], top_n, "model_rank"
    )
    return ranked.select(*segment_columns, "model_rank", "model", "amount", "quantity")


def summarize_monthly_shipping(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """Summarize shipped lines, late lines and days to ship per sales territory and order month."""
    order_date_key = DateKey("order_date_key")
    line_dates = sales.filter(order_date_key.is_real).select(
        "sales_territory_key",
        *alias_columns(
            order_month=order_date_key.year_month,
            ordered=order_date_key.date,
            due=DateKey("due_date_key").date,
            shipped=DateKey("ship_date_key").date,
        ),
    )
    days_to_ship = datediff("shipped", "ordered")
    measures = {
        "line_count": count("*"),
        "shipped_count": count("shipped"),
        "late_count": count_if(col("due") < col("shipped")),
        "mean_days_to_ship": avg(days_to_ship),
        "max_days_to_ship": F.max(days_to_ship),
    }
    return (
        line_dates.groupBy("sales_territory_key", "order_month")
        .agg(*alias_columns(**measures))
        .join(territories, "sales_territory_key")
        .select(
            "sales_territory_key", "sales_territory_region", "order_month", *measures
        )
    )


def compute_cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, retention and spend by cohort year and years since first purchase.

    Sales are pre-aggregated to one row per customer and year, which bounds the partition size of
    both windows.
    """
    order_date_key = DateKey("order_date_key")
    yearly_spend = (
        sales.filter(order_date_key.is_real)
        .groupBy("customer_key", order_date_key.year.alias("year"))
        .agg(F.sum("extended_amount").alias("amount"))
        .withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy("customer_key"))
        )
        .join(customers.select("customer_key"), "customer_key")
    )
    cohorts = yearly_spend.groupBy(
        "cohort_year", expr("year - cohort_year AS years_since")
    ).agg(
        *alias_columns(
            active_customers=count("*"), amount=F.sum("amount").cast(MONEY_TOTAL_TYPE)
        )
    )
    # Every customer is active in the cohort's first year, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_year"))
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_year",
        "years_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "amount",
    )


def compute_monthly_restatements(sales: DataFrame) -> DataFrame:
    """Compare line counts and sales at month-end close with current values, per month and currency.

    A revision counts toward its month's close if it was the highest one recorded by then. This is
    evaluated per order line, which avoids replaying the history for each month. Rows are
    deduplicated first, leaving one row per line and revision number.
    """
    revisions = sales.select(
        *LINE_KEY,
        REVISION_COLUMN,
        "currency_key",
        "sales_amount",
        *alias_columns(
            live=expr(NOT_CANCELLED),
            order_month=year_month("order_date"),
            recorded_month=year_month("recorded_at"),
        ),
    ).distinct()
    revision_window = Window.partitionBy(*LINE_KEY).orderBy(desc(REVISION_COLUMN))
    higher_revisions_window = revision_window.rowsBetween(Window.unboundedPreceding, -1)
    state_conditions = {
        "closing": "live AND recorded_month <= order_month "
        "AND (replaced_month IS NULL OR replaced_month > order_month)",
        "final": "live AND replaced_month IS NULL",
    }
    measures = [
        expr(measure)
        for state, condition in state_conditions.items()
        for measure in (
            f"count_if({condition}) AS {state}_lines",
            f"sum(IF({condition}, sales_amount, 0)) AS {state}_amount",
        )
    ]
    return (
        revisions.withColumn(
            "replaced_month", F.min("recorded_month").over(higher_revisions_window)
        )
        .filter("order_month IS NOT NULL")
        .groupBy("order_month", "currency_key")
        .agg(*measures)
        .withColumn(
            "restated_amount",
            expr("final_amount - closing_amount").cast(MONEY_TOTAL_TYPE),
        )
    )


def compute_feature_coverage(warehouse: Warehouse) -> DataFrame:
    """Count and sum all sales rows by fiscal year and feature base exclusion reason, if any."""
    order_date_key = DateKey("order_date_key")
    products = warehouse.products.selectExpr(
        "product_key", "category_name IS NOT NULL AS categorised"
    )
    customers = warehouse.customers.selectExpr(
        "customer_key", "true AS known", "sales_territory_key AS home_territory"
    )
    territories = warehouse.territories.selectExpr(
        "sales_territory_key AS home_territory", "true AS placed"
    )
    status = first_matching_name(
        {
            "bad_date": ~order_date_key.is_real,
            "unknown_product": col("categorised").isNull(),
            "no_category": ~col("categorised"),
            "unknown_customer": col("known").isNull(),
            "no_territory": col("placed").isNull(),
        },
        otherwise="included",
    )
    sales = warehouse.fiscal.of_orders(warehouse.sales, "left")
    return (
        skew_join(sales, customers, ["customer_key"], "left")
        .join(territories, "home_territory", "left")
        .join(products, "product_key", "left")
        .groupBy(
            *alias_columns(
                fiscal_year=when(order_date_key.is_real, col("fiscal_year")),
                fate=status,
            )
        )
        .agg(*alias_columns(row_count=count("*"), amount=F.sum("extended_amount")))
    )
