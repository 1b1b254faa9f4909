"""Checks for constraints that databases enforce on write but Parquet does not. Each returns violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, struct

from martwright.functions import ColumnOrName, as_column, alias_columns
from martwright.operators.joins import skew_join

# The range of an unsigned one-byte column.
BYTE_RANGE = (0, 255)


class Rule(NamedTuple):
    """A column constraint, with SQL expressions for the violation predicate and the value to report."""

    column: str
    violation: str
    broken: str
    found: str = "NULL"


@dataclass(frozen=True)
class ColumnRules:
    """Nullability, string length and integer range constraints. Lengths exclude trailing spaces."""

    required: Sequence[str] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @property
    def rules(self) -> list[Rule]:
        rules = [Rule(name, "missing", f"`{name}` IS NULL") for name in self.required]
        for name, width in self.widths.items():
            length = f"length(rtrim(`{name}`))"
            rules.append(Rule(name, "too_long", f"{length} > {width}", length))
        for name, (low, high) in self.ranges.items():
            out_of_range = f"`{name}` < {low} OR `{name}` > {high}"
            rules.append(Rule(name, "out_of_range", out_of_range, f"`{name}`"))
        return rules

    def any_broken(self) -> Column:
        """Return a non-null boolean column that is true when a row violates any rule."""
        return expr(
            f"({' OR '.join(rule.broken for rule in self.rules) or 'false'}) IS TRUE"
        )

    def failed_columns(self) -> Column:
        """Return the comma-separated names of the columns that fail validation in each row."""
        names = (
            expr(f"IF({rule.broken}, '{rule.column}', NULL)") for rule in self.rules
        )
        return concat_ws(",", *names)


def find_column_violations(
    df: DataFrame, row_id: Sequence[str], constraints: ColumnRules
) -> DataFrame:
    """Return one row per violation, with ``row_id``, ``column_name``, ``violation`` and ``found``.

    All rules are evaluated in one pass without a shuffle, and only invalid rows are unpivoted.
    """
    check_structs = ", ".join(
        f"struct('{rule.column}' AS column_name, '{rule.violation}' AS violation, "
        f"try_cast({rule.found} AS int) AS found, {rule.broken} AS broken)"
        for rule in constraints.rules
    )
    return (
        df.filter(constraints.any_broken())
        .select(*row_id, expr(f"inline(array({check_structs}))"))
        .filter("broken")
        .drop("broken")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[ColumnOrName], **measures: Column
) -> DataFrame:
    """Return keys that occur in multiple rows, with ``row_count`` and any additional aggregates."""
    key_counts = df.groupBy(*keys).agg(*alias_columns(row_count=count("*"), **measures))
    return key_counts.filter("row_count > 1")


def with_duplicate_groups(
    df: DataFrame, row_id: str, keys: Sequence[ColumnOrName], min_size: int = 2
) -> DataFrame:
    """Return rows whose key occurs at least ``min_size`` times, treating nulls as equal.

    Adds ``group_key`` (the group's minimum ``row_id``) and ``group_size``. Groups are aggregated and
    joined back because a window would send all rows of a hot key, such as null, to one task.
    """
    key = struct(*(as_column(key).alias(f"_{index}") for index, key in enumerate(keys)))
    keyed_df = df.withColumn("_key", key)
    groups = (
        keyed_df.groupBy("_key")
        .agg(*alias_columns(group_key=F.min(row_id), group_size=count("*")))
        .filter(col("group_size") >= min_size)
    )
    return skew_join(keyed_df, groups, ["_key"]).drop("_key")


def find_orphan_keys(
    children: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Return foreign keys in ``children`` missing from ``parents``, with ``row_count`` by key and ``per``.

    Keys with any null column are ignored. Children are aggregated before the join to collapse hot keys.
    """
    group_cols = list(dict.fromkeys([*keys, *per]))
    child_counts = (
        children.dropna(subset=list(keys))
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"))
    )
    # Use an outer join because the optimizer would push an anti join below the aggregation.
    parent_counts = parents.groupBy(*keys).agg(count("*").alias("_parents"))
    if len(group_cols) == len(keys):
        joined = child_counts.join(parent_counts, list(keys), "left")
    else:
        joined = skew_join(child_counts, parent_counts, keys, "left")
    return joined.filter("_parents IS NULL").drop("_parents")
