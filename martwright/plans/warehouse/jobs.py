"""Entry points for the jobs that load, correct, validate and export the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from martwright.functions.dates import DateKey, as_date
from martwright.functions.sql import register_sql_functions
from martwright.operators.integrity import find_column_violations
from martwright.operators.updates import update_from
from martwright.plans.sales.features import Warehouse
from martwright.plans.sales.lines import LINE_KEY, split_by_recorded_at
from martwright.plans.warehouse import (
    constraints,
    customers,
    exports,
    facts,
    loading,
    matching,
)
from martwright.plans.warehouse.constraints import WAREHOUSE_CONSTRAINTS
from martwright.plans.warehouse.products import find_version_problems
from martwright.session import run_concurrently
from martwright.sources.catalog import CUSTOMERS, PRODUCTS, SALES, TERRITORIES
from martwright.sources.keyed import NUM_BUCKETS
from martwright.sources.published import OutputFolder, PublishedTableSet
from martwright.sources.scratch import materialize
from martwright.sources.tables import Table, create_local_df, read_tables


def _read_table_map(
    spark: SparkSession, data_dir: str, *tables: Table
) -> constraints.Tables:
    return dict(zip(tables, read_tables(spark, data_dir, *tables)))


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load facts and dimensions with key constraints enforced, and count rows by outcome.

    A row that violates a constraint goes to its table's quarantine, as does every row that depends
    on it. The tables form the table set ``warehouse``, which a rerun replaces atomically.
    """
    raw = Warehouse.read(spark, data_dir)
    with PublishedTableSet(
        OutputFolder(spark, output_dir), "warehouse"
    ).replacing() as staging:
        return loading.load(raw, staging)


def sales_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw sales extract, enforcing declared keys and types, and report each row's outcome.

    ``sales_facts`` gets the valid current revision of each line, partitioned by order month, and
    ``sales_quarantine`` gets the rows that fail validation. A rerun replaces both.
    """
    output = OutputFolder(spark, output_dir)
    warehouse = Warehouse.read(spark, data_dir)
    outcomes = materialize(facts.classify_load_outcomes(warehouse))
    report = output.publish("sales_load_outcomes", facts.build_outcome_report(outcomes))
    fact_table = output.table(
        "sales_facts", partition_by="order_month", sort_by=LINE_KEY
    )
    run_concurrently(
        spark,
        lambda: fact_table.replace_as_arranged(
            facts.get_loadable_rows(warehouse.sales, outcomes)
        ),
        lambda: output.publish(
            "sales_quarantine", facts.get_quarantined_rows(warehouse.sales, outcomes)
        ),
    )
    return report


def sales_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    changes_from: date | str = "2008-01-01",
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Upsert new, revised and cancelled order lines into the stored fact table.

    Rows recorded before ``changes_from`` are merged first, then the remaining rows. Returns the
    final lines, each labelled with its action in the second merge. Merges are idempotent.
    """
    fact_table = facts.MergedFacts(OutputFolder(spark, output_dir), buckets)
    history, changes = split_by_recorded_at(SALES.read(spark, data_dir), [changes_from])
    fact_table.merge(history)
    before = fact_table.read()
    fact_table.merge(changes)
    return facts.classify_merge_actions(before, fact_table.read())


def customer_dimension_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_over: date | str = "2008-01-01",
) -> DataFrame:
    """Insert the extract's new accounts into the stored dimension with consecutive surrogate keys.

    The first run seeds the dimension with customers whose first purchase was before ``cut_over``,
    preserving their keys. All other customers are treated as incoming records, and go to
    ``rejected_customers`` if their account number is missing or already in use.
    """
    dimension = customers.CustomerDimension(OutputFolder(spark, output_dir))
    incoming = CUSTOMERS.read(spark, data_dir)
    if not dimension.exists:
        is_existing = coalesce(
            col("date_first_purchase") < as_date(cut_over), lit(False)
        )
        dimension.start_with(incoming.filter(is_existing))
        incoming = incoming.filter(~is_existing)
    dimension.load(incoming)
    return dimension.keys()


def customer_first_purchase_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct manually maintained first-purchase dates from sales, and return the corrections.

    The full corrected dimension is published as ``corrected_customers``.
    """
    output = OutputFolder(spark, output_dir)
    dimension, sales = read_tables(spark, data_dir, CUSTOMERS, SALES)
    corrections = customers.first_purchase_corrections(dimension, sales)
    corrections = output.publish("first_purchase_corrections", corrections)
    updates = corrections.selectExpr("customer_key", "new_date AS date_first_purchase")
    corrected = update_from(dimension, updates, "customer_key", "customer_key")
    output.publish("corrected_customers", corrected.drop("updated"))
    return corrections


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order lines that violate the fact table's primary key."""
    return constraints.find_duplicate_lines(SALES.read(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows with duplicate alternate keys. Nulls compare equal, as in the source."""
    return constraints.find_unique_key_violations(
        _read_table_map(spark, data_dir, CUSTOMERS, PRODUCTS, TERRITORIES)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys and invalid date keys, whose rows joins would silently drop."""
    return constraints.find_foreign_key_violations(
        _read_table_map(spark, data_dir, *WAREHOUSE_CONSTRAINTS)
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer values that violate nullability, string length or integer range constraints."""
    table_constraints = WAREHOUSE_CONSTRAINTS[CUSTOMERS]
    return find_column_violations(
        CUSTOMERS.read(spark, data_dir),
        table_constraints.primary_key,
        table_constraints.columns,
    )


def warehouse_constraint_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check all key and column constraints of the warehouse, and publish the violations."""
    violations = constraints.find_all_violations(
        _read_table_map(spark, data_dir, *WAREHOUSE_CONSTRAINTS)
    )
    return OutputFolder(spark, output_dir).publish("constraint_violations", violations)


def sales_product_version_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that do not reference the product version valid as of the order date."""
    return facts.find_outdated_product_versions(
        *read_tables(spark, data_dir, SALES, PRODUCTS)
    )


def product_version_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps, duplicate start dates and empty intervals in each product's versions."""
    return find_version_problems(PRODUCTS.read(spark, data_dir))


def sales_date_functions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each sales row's order date from its date key, plus the earlier of ship and due date.

    The three SQL date functions stay registered in the session. Rows whose key is not a valid date
    are published to ``impossible_dates``.
    """
    register_sql_functions(spark)
    sales = SALES.read(spark, data_dir)
    date_key = DateKey("order_date_key")
    invalid_dates = sales.filter(~date_key.is_real).select(
        *facts.ROW_KEY, "order_date_key"
    )
    OutputFolder(spark, output_dir).publish("impossible_dates", invalid_dates)
    date_parts = {"year": date_key.year, "month": date_key.month, "day": date_key.day}
    return sales.withColumns(
        {
            name: when(date_key.has_eight_digits, part)
            for name, part in date_parts.items()
        }
    ).selectExpr(
        *facts.ROW_KEY,
        "two_digits(month) AS month_text",
        "two_digits(day) AS day_text",
        "build_date(year, month, day) AS built_date",
        "minimum_date(ship_date, due_date) AS minimum_date",
    )


def match_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers, ignoring case and trailing spaces but not accents."""
    return matching.find_duplicate_customers(CUSTOMERS.read(spark, data_dir))


def match_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the products whose descriptions are equal under each language's collation."""
    return matching.group_equal_descriptions(PRODUCTS.read(spark, data_dir))


def product_report_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime | None = None,
    keys: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Export one CSV report per product, with a header row, into a timestamped folder.

    ``keys`` are product keys as strings; if omitted, every product is exported. The timestamp is
    ``run_time``, which defaults to now. Returns the records as read back from the files.
    """
    products = PRODUCTS.read(spark, data_dir)
    if keys is not None:
        if not isinstance(keys, DataFrame):
            keys = create_local_df(spark, [(key,) for key in keys], "text string")
        products = exports.requested_products(products, keys)
    destination = OutputFolder(spark, output_dir).path
    return exports.export_product_report(
        products, destination, run_time or datetime.now()
    )
