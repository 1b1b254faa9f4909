"""Load and upsert logic for the sales fact table, which is partitioned by order month."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    struct,
    when,
)

from martwright.functions import alias_columns
from martwright.functions.dates import DateKey
from martwright.functions.text import first_matching_name, normalize_text
from martwright.operators.joins import bloom_prefilter, skew_join
from martwright.operators.ordering import first_per_key
from martwright.operators.updates import upsert_revisions
from martwright.operators.validity import point_in_time_join
from martwright.plans.sales.features import Warehouse
from martwright.plans.sales.lines import LINE_KEY, NOT_CANCELLED, REVISION_COLUMN
from martwright.plans.warehouse.constraints import WAREHOUSE_CONSTRAINTS
from martwright.sources.catalog import SALES
from martwright.sources.keyed import NUM_BUCKETS, BucketedTable
from martwright.sources.published import OutputFolder
from martwright.sources.scratch import materialize

ROW_KEY = [*LINE_KEY, REVISION_COLUMN]

# Rows with these outcomes are excluded from the fact table but are not validation failures.
NON_ERROR_OUTCOMES = ("superseded", "cancelled")

# Maps the outcome of a failed dimension lookup to its foreign key column.
_FOREIGN_KEYS = {
    "unknown_customer": "customer_key",
    "unknown_product": "product_key",
    "unknown_territory": "sales_territory_key",
}

# Rows with more copies than this are deduplicated map-side instead of being shuffled to one task.
_DUPLICATE_SKEW_THRESHOLD = 10_000


def _order_month() -> Column:
    order_date_key = DateKey("order_date_key")
    return when(order_date_key.is_real, order_date_key.year_month)


def classify_load_outcomes(
    warehouse: Warehouse,
    is_rejected: str = "false",
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ``outcome``, ``order_month`` and number of ``copies`` of each distinct sales row.

    Validation uses a narrow projection, so full rows are shuffled only when they are written.
    ``is_rejected`` is a SQL predicate on dimension rows; sales that reference a match are rejected.
    """
    constraints = WAREHOUSE_CONSTRAINTS[SALES]
    row_checks = {
        "cancelled": ~expr(NOT_CANCELLED),
        "bad_value": constraints.columns.any_broken(),
    }
    base_cols = [*ROW_KEY, *passthrough_cols, *constraints.date_keys]
    df = warehouse.sales.select(
        *base_cols, *_FOREIGN_KEYS.values(), *alias_columns(**row_checks)
    )
    dimensions = (warehouse.customers, warehouse.products, warehouse.territories)
    for (outcome, key), dimension in zip(_FOREIGN_KEYS.items(), dimensions):
        df = skew_join(
            df, dimension.selectExpr(key, f"{is_rejected} AS {outcome}"), [key], "left"
        )
    revisions = df.groupBy(*base_cols, *_FOREIGN_KEYS, *row_checks).agg(
        count("*").alias("copies")
    )

    checks = {
        **{outcome: col(outcome) for outcome in row_checks},
        "bad_date": ~reduce(
            and_, (DateKey(name).is_real for name in constraints.date_keys)
        ),
        **{outcome: col(outcome).isNull() for outcome in _FOREIGN_KEYS},
        "rejected_parent": reduce(or_, map(col, _FOREIGN_KEYS)),
    }
    outcome_cols = alias_columns(
        outcome=first_matching_name(checks, otherwise="loaded"),
        order_month=_order_month(),
    )
    classified = revisions.select(*ROW_KEY, *outcome_cols, *passthrough_cols, "copies")
    # After deduplication, a line has one row per revision number, which bounds the window size.
    is_superseded = col(REVISION_COLUMN) < F.max(REVISION_COLUMN).over(
        Window.partitionBy(*LINE_KEY)
    )
    return classified.withColumn(
        "outcome", when(is_superseded, "superseded").otherwise(col("outcome"))
    )


def build_outcome_report(outcomes: DataFrame) -> DataFrame:
    """Return the ``outcome`` of each distinct sales row, with ``order_month`` for loaded rows."""
    return outcomes.selectExpr(
        *ROW_KEY, "outcome", "IF(outcome = 'loaded', order_month, NULL) AS order_month"
    )


def get_loadable_rows(sales: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the full rows to load, deduplicated and sorted by ``order_month`` and line key.

    The sort is the only shuffle of full rows. It co-locates duplicates and places the key of an
    excluded row just before them as a marker, avoiding the second shuffle that a join would need.
    """
    hot_keys = broadcast(
        materialize(
            outcomes.filter(col("copies") > _DUPLICATE_SKEW_THRESHOLD).select(*ROW_KEY)
        )
    )
    deduplicated_hot_rows = sales.join(hot_keys, ROW_KEY, "left_semi").distinct()
    df = sales.join(hot_keys, ROW_KEY, "left_anti").unionByName(deduplicated_hot_rows)
    df = df.withColumn("order_month", _order_month())
    excluded_keys = outcomes.filter("outcome <> 'loaded'").select(
        *ROW_KEY, "order_month", "outcome"
    )
    sort_cols = ["order_month", *LINE_KEY]
    combined = df.unionByName(
        excluded_keys, allowMissingColumns=True
    ).repartitionByRange(*sort_cols)
    first_rows = first_per_key(
        combined, [*sort_cols, REVISION_COLUMN], [asc_nulls_last("outcome")]
    )
    return (
        first_rows.filter("outcome IS NULL")
        .select(*sales.columns, "order_month")
        .sortWithinPartitions(sort_cols)
    )


def get_quarantined_rows(sales: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the full rows that fail validation, deduplicated, with the rejection ``reason``."""
    rejected_keys = outcomes.filter(~col("outcome").isin("loaded", *NON_ERROR_OUTCOMES))
    # Materialize for size statistics, so a small result can be joined without shuffling the facts.
    rejected_keys = materialize(rejected_keys.select(*ROW_KEY, "outcome"))
    # A struct join key is null-safe, so rows rejected for a null key also match.
    join_key = struct(*ROW_KEY).alias("row_key")
    candidates = bloom_prefilter(sales, rejected_keys, ROW_KEY).select("*", join_key)
    reasons = rejected_keys.select(join_key, col("outcome").alias("reason"))
    return skew_join(candidates, reasons, ["row_key"]).drop("row_key").distinct()


class MergedFacts:
    """Fact table that stores the highest revision received for each order line.

    A cancelled line is retained as a tombstone, hidden from ``read``, so that a late-arriving lower
    revision cannot restore it.
    """

    def __init__(self, output: OutputFolder, buckets: int = NUM_BUCKETS) -> None:
        self._table = output.table("merged_sales", partition_by="order_month")
        self._months = BucketedTable(
            output, "order_months", "sales_order_number", buckets
        )

    def merge(self, sales: DataFrame) -> None:
        """Upsert incoming rows in one commit, touching only the month partitions of their orders."""
        order_date_key = DateKey("order_date_key")
        incoming = sales.withColumn(
            "order_month", when(order_date_key.is_real, order_date_key.year_month)
        )
        upsert_revisions(self._table, self._months, incoming, LINE_KEY, REVISION_COLUMN)

    def read(self) -> DataFrame:
        return self._table.read().filter(NOT_CANCELLED)


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each line in ``after`` with its merge ``action``: inserted, updated or kept."""
    previous_revisions = before.select(
        *LINE_KEY, col(REVISION_COLUMN).alias("earlier_revision")
    )
    action = first_matching_name(
        {
            "inserted": col("earlier_revision").isNull(),
            "updated": col("earlier_revision") != col(REVISION_COLUMN),
        },
        otherwise="kept",
    )
    return after.join(previous_revisions, list(LINE_KEY), "left").select(
        *ROW_KEY,
        "customer_key",
        "order_quantity",
        "sales_amount",
        action.alias("action"),
    )


def find_outdated_product_versions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return distinct sales that do not reference the product version valid on their order date."""
    versions = products.filter("product_alternate_key IS NOT NULL").select(
        "product_key",
        "start_date",
        "end_date",
        normalize_text("product_alternate_key").alias("product"),
    )
    sales_with_product = sales.filter("order_date IS NOT NULL").join(
        versions.select("product_key", "product"), "product_key"
    )
    history = versions.withColumnRenamed("product_key", "valid_product_key")
    joined = point_in_time_join(
        sales_with_product,
        history,
        "product",
        "order_date",
        "start_date",
        "end_date",
        "valid_product_key",
    )
    return (
        joined.filter("valid_product_key IS DISTINCT FROM product_key")
        .selectExpr(*ROW_KEY, "product_key AS booked_product_key", "valid_product_key")
        .distinct()
    )
