"""Expressions for parsing comma-separated integer lists and querying arrays of structs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    expr,
    lit,
    struct,
    transform,
)

from martwright.functions import ColumnOrName

# Matches an item that is neither empty nor a signed integer of up to 18 digits, ignoring surrounding
# spaces. Searching for one invalid item keeps the regex stack depth independent of the list length.
_INVALID_ITEM_PATTERN = r"(?:\A|,)(?! *+(?:[+-]?[0-9]{1,18})? *+(?:,|\z))"


def parse_integer_list_sql(list_expr: str) -> str:
    """Return the SQL equivalent of ``parse_integer_list`` for any string expression."""
    items_expr = f"transform(split({list_expr}, ','), item -> IF(trim(item) = '', 0L, bigint(item)))"
    return f"CASE WHEN NOT {list_expr} RLIKE r'{_INVALID_ITEM_PATTERN}' THEN {items_expr} END"


def parse_integer_list(column: str) -> Column:
    """Parse a list into an integer array. Empty items become 0; a null or invalid list gives null."""
    return expr(parse_integer_list_sql(f"`{column}`"))


def is_invalid_integer_list(column: str) -> Column:
    """Check whether any non-empty item is not an integer. Return false for a null list."""
    return coalesce(col(column).rlike(_INVALID_ITEM_PATTERN), lit(False))


def nulls_last(value: Column) -> Column:
    """Build a sort key that orders by ``value`` with nulls last."""
    return struct(value.isNull().alias("is_null"), value.alias("value"))


def min_by_where(
    records: ColumnOrName,
    field: str,
    predicate: Callable[[Column], Column],
    rank: Callable[[Column], Column],
) -> Column:
    """Return ``field`` of the lowest-ranked record matching ``predicate``, or null if none matches.

    Null ranks sort first. Ties go to the lowest value, nulls last, so the result is deterministic.
    """
    ranked = transform(
        F.filter(records, predicate),
        lambda record: struct(
            rank(record).alias("rank"), nulls_last(record[field]).alias("tie")
        ),
    )
    return array_min(ranked)["tie"]["value"]


def select_distinct_fields(
    records: ColumnOrName, predicate: Callable[[Column], Column], **fields: str
) -> Column:
    """Filter records by ``predicate``, project them to ``new_name=field`` and deduplicate."""
    return array_distinct(
        transform(
            F.filter(records, predicate),
            lambda record: struct(
                *(record[field].alias(alias) for alias, field in fields.items())
            ),
        )
    )
