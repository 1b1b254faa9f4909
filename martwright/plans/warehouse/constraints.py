"""Key and column constraints for the warehouse tables, and the checks that validate them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, to_json

from martwright.functions import alias_columns
from martwright.functions.dates import DateKey
from martwright.functions.text import COLLATIONS, normalize_text
from martwright.operators.integrity import (
    BYTE_RANGE,
    ColumnRules,
    find_column_violations,
    find_orphan_keys,
    find_duplicate_keys,
    with_duplicate_groups,
)
from martwright.plans.sales.lines import LINE_KEY, REVISION_COLUMN
from martwright.sources.catalog import CUSTOMERS, PRODUCTS, SALES, TERRITORIES
from martwright.sources.tables import Table

Tables = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class Constraints:
    """The constraints declared on a table.

    ``foreign_keys`` maps columns to the table whose primary key they reference, and ``date_keys``
    must be valid yyyymmdd dates. String key columns are compared ignoring case and trailing spaces.
    """

    primary_key: tuple[str, ...]
    unique_keys: Sequence[tuple[str, ...]] = ()
    foreign_keys: Mapping[tuple[str, ...], Table] = field(default_factory=dict)
    date_keys: Sequence[str] = ()
    columns: ColumnRules = field(default_factory=ColumnRules)


WAREHOUSE_CONSTRAINTS = {
    SALES: Constraints(
        primary_key=LINE_KEY,
        foreign_keys={
            ("customer_key",): CUSTOMERS,
            ("product_key",): PRODUCTS,
            ("sales_territory_key",): TERRITORIES,
        },
        date_keys=("order_date_key", "due_date_key", "ship_date_key"),
        columns=ColumnRules(
            required="""
                sales_order_number sales_order_line_number revision_number product_key
                order_date_key due_date_key ship_date_key customer_key promotion_key currency_key
                sales_territory_key order_quantity unit_price extended_amount
                unit_price_discount_pct discount_amount product_standard_cost total_product_cost
                sales_amount tax_amt freight
            """.split(),
            widths={
                "sales_order_number": 20,
                "carrier_tracking_number": 25,
                "customer_po_number": 25,
            },
            ranges={
                "sales_order_line_number": BYTE_RANGE,
                "revision_number": BYTE_RANGE,
            },
        ),
    ),
    CUSTOMERS: Constraints(
        primary_key=("customer_key",),
        unique_keys=[("customer_alternate_key",)],
        foreign_keys={("sales_territory_key",): TERRITORIES},
        columns=ColumnRules(
            required=("customer_key", "customer_alternate_key"),
            widths={
                "customer_alternate_key": 15,
                "title": 8,
                "first_name": 50,
                "middle_name": 50,
                "last_name": 50,
                "marital_status": 1,
                "suffix": 10,
                "gender": 1,
                "email_address": 50,
                "english_education": 40,
                "spanish_education": 40,
                "french_education": 40,
                "english_occupation": 100,
                "spanish_occupation": 100,
                "french_occupation": 100,
                "house_owner_flag": 1,
                "address_line1": 120,
                "address_line2": 120,
                "phone": 20,
                "commute_distance": 15,
            },
            ranges={
                "total_children": BYTE_RANGE,
                "number_children_at_home": BYTE_RANGE,
                "number_cars_owned": BYTE_RANGE,
            },
        ),
    ),
    PRODUCTS: Constraints(
        primary_key=("product_key",),
        unique_keys=[("product_alternate_key", "start_date")],
        columns=ColumnRules(
            required=(
                "product_key",
                "english_product_name",
                "finished_goods_flag",
                "color",
            ),
            widths={
                "product_alternate_key": 25,
                "english_product_name": 50,
                "model_name": 50,
                "subcategory_name": 50,
                "category_name": 50,
                "color": 15,
                "product_size": 50,
                **{
                    f"{language}_description": 400
                    for language in ("english", *COLLATIONS)
                },
                "status": 7,
            },
        ),
    ),
    TERRITORIES: Constraints(
        primary_key=("sales_territory_key",),
        unique_keys=[("sales_territory_alternate_key",)],
        columns=ColumnRules(
            required=(
                "sales_territory_key",
                "sales_territory_region",
                "sales_territory_country",
            ),
            widths={
                "sales_territory_region": 50,
                "sales_territory_country": 50,
                "sales_territory_group": 50,
            },
        ),
    ),
}


def normalize_key_columns(df: DataFrame, key: Sequence[str]) -> list[Column]:
    """Return the key columns, with string columns normalized for comparison."""
    dtypes = dict(df.dtypes)
    return [
        normalize_text(name).alias(name) if dtypes[name] == "string" else col(name)
        for name in key
    ]


def _find_orphan_keys(
    tables: Tables,
    constraints: Mapping[Table, Constraints],
    table: Table,
    key: tuple[str, ...],
) -> DataFrame:
    parent = constraints[table].foreign_keys[key]
    parent_keys = tables[parent].select(
        *normalize_key_columns(tables[parent], constraints[parent].primary_key)
    )
    return find_orphan_keys(
        tables[table].select(*normalize_key_columns(tables[table], key)),
        parent_keys.toDF(*key),
        key,
    )


def _find_invalid_date_keys(df: DataFrame, date_keys: Sequence[str]) -> DataFrame:
    unpivoted = df.select(*date_keys).unpivot(
        [], list(date_keys), "column_name", "missing_value"
    )
    invalid_dates = unpivoted.filter(~DateKey("missing_value").is_real)
    return invalid_dates.groupBy("column_name", "missing_value").agg(
        count("*").alias("row_count")
    )


def find_duplicate_lines(sales: DataFrame) -> DataFrame:
    """Find order lines that occur more than once. A ``revision_count`` of 1 indicates redelivery."""
    return find_duplicate_keys(
        sales,
        normalize_key_columns(sales, WAREHOUSE_CONSTRAINTS[SALES].primary_key),
        revision_count=count_distinct(REVISION_COLUMN),
        latest_revision=F.max(REVISION_COLUMN),
    )


def find_unique_key_violations(tables: Tables) -> DataFrame:
    """Find dimension rows that violate a unique key constraint, treating nulls as equal."""
    violations = []
    for table, df in tables.items():
        for key in WAREHOUSE_CONSTRAINTS[table].unique_keys:
            (id_column,) = WAREHOUSE_CONSTRAINTS[table].primary_key
            violations.append(
                with_duplicate_groups(
                    df, id_column, normalize_key_columns(df, key)
                ).selectExpr(
                    f"'{table.name}' AS table_name",
                    f"{id_column} AS row_key",
                    "group_key",
                    "group_size",
                )
            )
    return reduce(DataFrame.union, violations)


def find_foreign_key_violations(tables: Tables) -> DataFrame:
    """Find orphan foreign keys and invalid date keys, with a row count for each value."""
    violations = []
    for table, table_constraints in WAREHOUSE_CONSTRAINTS.items():
        table_violations = [
            _find_orphan_keys(tables, WAREHOUSE_CONSTRAINTS, table, (name,)).selectExpr(
                f"'{name}' AS column_name", f"{name} AS missing_value", "row_count"
            )
            for (name,) in table_constraints.foreign_keys
        ]
        if table_constraints.date_keys:
            table_violations.append(
                _find_invalid_date_keys(tables[table], table_constraints.date_keys)
            )
        violations += [
            df.selectExpr(f"'{table.name}' AS table_name", "*")
            for df in table_violations
        ]
    return reduce(DataFrame.union, violations)


def find_all_violations(
    tables: Tables, constraints: Mapping[Table, Constraints] = WAREHOUSE_CONSTRAINTS
) -> DataFrame:
    """Return all constraint violations in a common schema.

    ``offender`` is JSON holding the duplicate or missing key value or, for a column rule, the primary
    key of the violating rows and the ``found`` value. ``row_count`` is the number of affected rows.
    """
    violations = [
        df.select(lit(table.name).alias("table_name"), "*")
        for table in constraints
        for df in _iter_table_violations(table, tables, constraints)
    ]
    return reduce(DataFrame.union, violations)


def _iter_table_violations(
    table: Table, tables: Tables, constraints: Mapping[Table, Constraints]
) -> Iterator[DataFrame]:
    def format_violations(
        violations: DataFrame,
        kind: Column,
        column_names: Column,
        *offender_columns: str,
    ) -> DataFrame:
        offender = to_json(struct(*offender_columns), {"ignoreNullFields": "false"})
        return violations.select(
            *alias_columns(
                violation=kind, column_names=column_names, offender=offender
            ),
            "row_count",
        )

    df = tables[table]
    table_constraints = constraints[table]
    keys = [
        ("primary_key", table_constraints.primary_key),
        *(("unique_key", key) for key in table_constraints.unique_keys),
    ]
    for kind, key in keys:
        duplicates = find_duplicate_keys(df, normalize_key_columns(df, key))
        yield format_violations(duplicates, lit(kind), lit(",".join(key)), *key)
    for key in table_constraints.foreign_keys:
        orphan_keys = _find_orphan_keys(tables, constraints, table, key)
        yield format_violations(
            orphan_keys, lit("foreign_key"), lit(",".join(key)), *key
        )
    if table_constraints.date_keys:
        invalid_dates = _find_invalid_date_keys(df, table_constraints.date_keys)
        yield format_violations(
            invalid_dates, lit("date_key"), col("column_name"), "missing_value"
        )
    if table_constraints.columns.rules:
        column_violations = find_column_violations(
            df, table_constraints.primary_key, table_constraints.columns
        )
        counts = column_violations.groupBy(*column_violations.columns).agg(
            count("*").alias("row_count")
        )
        yield format_violations(
            counts,
            col("violation"),
            col("column_name"),
            *table_constraints.primary_key,
            "found",
        )
