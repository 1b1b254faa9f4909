"""Incremental loads and corrections for the customer dimension."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.functions.dates import DateKey
from martwright.functions.text import first_matching_name, normalize_text
from martwright.operators.joins import skew_join
from martwright.operators.ordering import assign_row_numbers
from martwright.session import run_concurrently
from martwright.sources.published import OutputFolder
from martwright.sources.scratch import intermediates, materialize


class KeyAssignment(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def with_account(customers: DataFrame) -> DataFrame:
    """Add the normalized ``account`` number and preserve the original customer key as ``source_key``."""
    return customers.withColumns(
        {
            "source_key": col("customer_key"),
            "account": normalize_text("customer_alternate_key"),
        }
    )


def assign_surrogate_keys(incoming: DataFrame, dimension: DataFrame) -> KeyAssignment:
    """Assign new accounts consecutive surrogate keys above the dimension's maximum, in account order.

    Both inputs must come from ``with_account``, and ``incoming`` must have unique source keys. When
    rows share an account, the one with the lowest source key is accepted. Only key columns are
    sorted. Rejected rows include a ``reason``.
    """
    all_accounts = incoming.selectExpr(
        "account", "source_key", "false AS stored"
    ).union(dimension.selectExpr("account", "NULL", "true"))
    account_summary = all_accounts.groupBy("account").agg(
        F.min("source_key").alias("first_arrival"), F.max("stored").alias("stored")
    )
    rejection_reason = first_matching_name(
        {
            "no_account": col("account").isNull(),
            "existing_account": col("stored"),
            "repeated_account": col("source_key") > col("first_arrival"),
        }
    )
    classified = skew_join(incoming, account_summary, ["account"], "left")
    classified = materialize(
        classified.select("source_key", "account", rejection_reason.alias("reason"))
    )

    (max_key,) = dimension.agg(F.max("customer_key")).first()
    new_accounts = classified.filter("reason IS NULL").drop("reason")
    key_mapping = assign_row_numbers(
        new_accounts, ["account"], "customer_key", start=(max_key or 0) + 1
    ).rows
    accepted = incoming.drop("customer_key", "account").join(key_mapping, "source_key")
    rejected = incoming.drop("account").join(
        classified.filter("reason IS NOT NULL"), "source_key"
    )
    return KeyAssignment(
        accepted.select(*incoming.columns), rejected.select(*incoming.columns, "reason")
    )


class CustomerDimension:
    """The customer dimension table. It is append-only, so a customer's surrogate key never changes."""

    def __init__(self, output: OutputFolder) -> None:
        self._table = output.table("customer_dimension")
        self._rejects = output.table("rejected_customers")

    @property
    def exists(self) -> bool:
        return self._table.exists

    def start_with(self, customers: DataFrame) -> None:
        """Initialize the dimension from customers that already have keys. The input may be empty."""
        self._table.replace(with_account(customers).withColumn("is_new", lit(False)))

    def load(self, incoming: DataFrame) -> None:
        """Append accepted rows and overwrite the rejects table with this load's rejected rows."""
        with intermediates():
            assignment = assign_surrogate_keys(
                with_account(incoming), self._table.read()
            )
            run_concurrently(
                incoming.sparkSession,
                lambda: self._rejects.replace(assignment.rejected),
                lambda: self._table.append(
                    assignment.accepted.withColumn("is_new", lit(True))
                ),
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def keys(self) -> DataFrame:
        """Return each row's keys and account. ``is_new`` flags rows added by ``load``."""
        return self.read().select("customer_key", "source_key", "account", "is_new")


def first_purchase_corrections(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Find customers whose stored first-purchase date differs from their earliest valid order date."""
    first_order_dates = (
        sales.filter(DateKey("order_date_key").is_real)
        .groupBy("customer_key")
        .agg(F.min("order_date_key").alias("first_key"))
        .select("customer_key", DateKey("first_key").date.alias("new_date"))
    )
    stored_dates = customers.selectExpr(
        "customer_key", "date_first_purchase AS old_date"
    )
    return stored_dates.join(first_order_dates, "customer_key").filter(
        "old_date IS DISTINCT FROM new_date"
    )
