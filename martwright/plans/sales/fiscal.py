"""Fiscal calendars and daily sales aggregates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    dayofmonth,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from martwright.functions import MONEY_TOTAL_TYPE, alias_columns
from martwright.functions.dates import FISCAL_YEAR_FIRST_MONTH, DateKey, year_month
from martwright.operators.ordering import first_per_key
from martwright.plans.sales.lines import LINE_KEY, NOT_CANCELLED, REVISION_COLUMN
from martwright.sources.published import PublishedTable
from martwright.sources.tables import Table

CALENDAR = Table(
    "fiscal_calendar",
    "date_key int, full_date date, fiscal_year int, fiscal_semester int, fiscal_quarter int",
)

# Maps each date key on a sales line to the amount column aggregated by that date.
DATE_ROLES = {
    "order_date_key": "ordered_amount",
    "due_date_key": "due_amount",
    "ship_date_key": "shipped_amount",
}


def load_custom_calendar(spark: SparkSession, calendar: DataFrame | str) -> DataFrame:
    """Load a user-supplied calendar from a DataFrame, a published table path or a Parquet path.

    Raises ``ValueError`` if a date key or date is null or duplicated.
    """
    if not isinstance(calendar, DataFrame):
        table = PublishedTable(spark, calendar)
        calendar = table.read() if table.exists else spark.read.parquet(calendar)
    calendar = CALENDAR.conform(calendar)
    counts = calendar.agg(
        count("*"), count_distinct("date_key"), count_distinct("full_date")
    )
    if len(set(counts.first())) > 1:
        raise ValueError("the calendar has a null or repeated date_key or full_date")
    return calendar


@dataclass(frozen=True)
class FiscalYears:
    """Fiscal years defined by a custom ``calendar`` if given, otherwise starting in ``first_month``."""

    first_month: int = FISCAL_YEAR_FIRST_MONTH
    calendar: DataFrame | str | None = None

    @property
    def _ordered(self) -> DateKey:
        return DateKey("order_date_key", self.first_month)

    def of_orders(self, sales: DataFrame, how: str = "inner") -> DataFrame:
        """Add a ``fiscal_year`` column based on the order date.

        Rows whose date is missing from a custom calendar are dropped, or get null if ``how`` is ``left``.
        """
        if self.calendar is None:
            return sales.withColumn("fiscal_year", self._ordered.fiscal_year)
        calendar = load_custom_calendar(sales.sparkSession, self.calendar)
        year_lookup = calendar.selectExpr("date_key AS order_date_key", "fiscal_year")
        return sales.join(year_lookup, "order_date_key", how)

    def around(self, sales: DataFrame, fiscal_year: int | str) -> DataFrame:
        """Filter sales to a fiscal year's order date range, allowing Parquet predicate pushdown."""
        if self.calendar is None:
            return sales.filter(self._ordered.in_fiscal_year(fiscal_year))
        calendar = load_custom_calendar(sales.sparkSession, self.calendar)
        calendar = calendar.filter(col("fiscal_year") == int(fiscal_year))
        min_date_key, max_date_key = calendar.agg(
            F.min("date_key"), F.max("date_key")
        ).first()
        return sales.filter(col("order_date_key").between(min_date_key, max_date_key))


JULY_FISCAL_YEARS = FiscalYears()


def build_calendar_from_sales(sales: DataFrame, first_month: int) -> DataFrame:
    """Build a daily calendar from the earliest to the latest valid date in the ``DATE_ROLES`` columns."""
    valid_keys = [when(DateKey(role).is_real, col(role)) for role in DATE_ROLES]
    bounds = sales.agg(
        F.min(least(*valid_keys)).alias("first"),
        F.max(greatest(*valid_keys)).alias("last"),
    )
    date_sequence = sequence(DateKey("first").date, DateKey("last").date)
    dates = bounds.select(explode(date_sequence).alias("full_date"))
    date_key = DateKey("date_key", first_month)
    month_offset = pmod(date_key.month - first_month, lit(12))
    return dates.withColumn(
        "date_key", year_month("full_date") * 100 + dayofmonth("full_date")
    ).select(
        "date_key",
        "full_date",
        *alias_columns(
            fiscal_year=date_key.fiscal_year,
            fiscal_semester=(month_offset / 6).cast("int") + 1,
            fiscal_quarter=(month_offset / 3).cast("int") + 1,
        ),
    )


def aggregate_daily_amounts(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum the ordered, due and shipped amounts of current sales lines for each calendar day.

    Sales are pre-aggregated to one row per day before the calendar join and the running total window.
    """
    revisions = sales.select(
        *LINE_KEY, REVISION_COLUMN, "order_quantity", "sales_amount", *DATE_ROLES
    )
    current_lines = first_per_key(revisions, LINE_KEY, [desc(REVISION_COLUMN)]).filter(
        NOT_CANCELLED
    )
    daily_totals = (
        current_lines.unpivot("sales_amount", list(DATE_ROLES), "role", "date_key")
        .groupBy("date_key")
        .agg(
            *(
                expr(f"sum(IF(role = '{role}', sales_amount, 0)) AS {role}")
                for role in DATE_ROLES
            )
        )
    )
    amounts = {
        name: coalesce(role, lit(0)).cast(MONEY_TOTAL_TYPE)
        for role, name in DATE_ROLES.items()
    }
    year_to_date = F.sum("ordered_amount").over(
        Window.partitionBy("fiscal_year").orderBy("full_date")
    )
    return (
        calendar.join(daily_totals, "date_key", "left")
        .select(*calendar.columns, *alias_columns(**amounts))
        .withColumn("ordered_year_to_date", year_to_date.cast(MONEY_TOTAL_TYPE))
    )
