"""Full and incremental sales totals by order date, customer and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from martwright.functions.dates import year_month
from martwright.operators.updates import (
    apply_deltas,
    merge_aggregates,
    get_newer_revisions,
)
from martwright.plans.sales.lines import LINE_KEY, NOT_CANCELLED, REVISION_COLUMN
from martwright.sources.keyed import NUM_BUCKETS, BucketedTable
from martwright.sources.published import OutputFolder

GROUP = ("order_date", "customer_key", "currency_key")
MEASURES = (
    "discount_amount",
    "product_standard_cost",
    "total_product_cost",
    "sales_amount",
)
TOTAL_COLUMNS = tuple(f"total_{measure}" for measure in MEASURES)

# Discounts are floating point, so they are added and retracted as decimals to avoid rounding drift.
# One decimal lacks the precision, so whole multiples of this power of two are summed in a second one.
_DISCOUNT_UNIT = f"{2**30}D"
_FINITE_DISCOUNT = "IF(abs(discount_amount) < double('inf'), discount_amount, 0)"
_DISCOUNT_REMAINDER = f"{_FINITE_DISCOUNT} % {_DISCOUNT_UNIT}"
MAX_DISCOUNT = 1e36

# Decimals cannot represent infinities, so those are counted instead. NaN counts as both +inf and -inf.
_INFINITIES = {"plus_infinities": "double('inf')", "minus_infinities": "double('-inf')"}


def compute_full_totals(sales: DataFrame) -> DataFrame:
    """Aggregate all rows, including duplicates and revisions. Null order dates are grouped separately."""
    sum_exprs = [
        F.sum(measure).alias(total_column)
        for measure, total_column in zip(MEASURES, TOTAL_COLUMNS)
    ]
    totals = sales.groupBy(*GROUP).agg(*sum_exprs, count("*").alias("record_count"))
    return totals.select(*TOTAL_COLUMNS, *GROUP, "record_count")


def compute_total_deltas(changes: DataFrame) -> DataFrame:
    """Compute each group's net delta: the new revisions in ``changes`` minus those they ``replaced``."""
    field_list = ", ".join(changes.schema["replaced"].dataType.names)
    signed_rows_expr = f"inline(array(struct(1 AS sign, {field_list}), struct(-1 AS sign, replaced.*)))"
    amounts = dict(zip(TOTAL_COLUMNS, MEASURES), record_count="1")
    amounts["total_discount_amount"] = f"CAST({_DISCOUNT_REMAINDER} AS decimal(38,18))"
    units_expr = f"({_FINITE_DISCOUNT} - {_DISCOUNT_REMAINDER}) / {_DISCOUNT_UNIT}"
    amounts["discount_units"] = f"CAST({units_expr} AS decimal(38,0))"
    for name, infinity in _INFINITIES.items():
        amounts[name] = f"int(discount_amount = {infinity} OR isnan(discount_amount))"
    sum_exprs = [
        expr(f"sum(IF(sign > 0, {amount}, -{amount})) AS {name}")
        for name, amount in amounts.items()
    ]
    deltas = (
        changes.selectExpr(signed_rows_expr)
        .filter(NOT_CANCELLED)
        .groupBy(*GROUP)
        .agg(*sum_exprs)
    )
    return deltas.withColumn("order_month", year_month("order_date"))


class StoredTotals:
    """Totals of the current, uncancelled order lines, updated incrementally from each batch.

    ``line_changes`` is an append-only change log of applied revisions, each with the one it
    replaced. It is bucketed by order number, so a batch reads only the ``buckets`` for its orders.
    ``current_totals`` is partitioned by order month and records the last log version applied to it.
    Each batch is first appended to the log, then unapplied log entries are merged into the totals,
    rewriting only the affected months. Replaying a batch therefore logs nothing, and the next call
    recovers from a failure between the two steps. A batch with a finite discount whose magnitude
    exceeds ``MAX_DISCOUNT`` fails before anything is logged.
    """

    INPUT_COLUMNS = (*LINE_KEY, REVISION_COLUMN, "order_quantity", *GROUP, *MEASURES)

    def __init__(self, output: OutputFolder, buckets: int = NUM_BUCKETS) -> None:
        self._lines = BucketedTable(
            output, "line_changes", "sales_order_number", buckets
        )
        self._log = self._lines.table
        self._totals = output.table("current_totals", partition_by="order_month")

    def apply(self, sales: DataFrame) -> None:
        incoming = sales.select(*self.INPUT_COLUMNS)
        existing = incoming.limit(0)
        if self._log.exists:
            existing = self._lines.rows_for(incoming.select("sales_order_number"))
        changes = get_newer_revisions(
            incoming, existing.select(*self.INPUT_COLUMNS), LINE_KEY, REVISION_COLUMN
        )
        error_expr = "raise_error('the discount of order ' || sales_order_number || ' is too large')"
        version_expr = f"IF(abs({_FINITE_DISCOUNT}) > {MAX_DISCOUNT}, {error_expr}, {self._log.version + 1})"
        self._lines.append(changes.withColumn("log_version", expr(version_expr)))
        self._catch_up()

    def read(self) -> DataFrame:
        finite_term = (
            f"double(total_discount_amount) + discount_units * {_DISCOUNT_UNIT}"
        )
        infinity_terms = [
            f"IF({name} > 0, {infinity}, 0)" for name, infinity in _INFINITIES.items()
        ]
        total_discount = expr(" + ".join([finite_term, *infinity_terms]))
        totals = self._totals.read().withColumn("total_discount_amount", total_discount)
        return totals.select(*TOTAL_COLUMNS, *GROUP, "record_count")

    def _catch_up(self) -> None:
        last_applied = self._totals.notes.get("log_version", 0)
        deltas = compute_total_deltas(
            self._log.read_since(last_applied).filter(col("log_version") > last_applied)
        )
        merge_aggregates(
            self._totals, deltas, GROUP, _apply_deltas, log_version=self._log.version
        )


def _apply_deltas(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return apply_deltas(stored, changes, (*GROUP, "order_month")).filter(
        "record_count > 0"
    )
