"""Pivot entity-attribute-value (EAV) rows into columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import mul, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize

# Maximum rows per entity that a task collects in memory.
COLLECT_LIMIT = 10_000

# Maximum combinations per entity to explode in a single chunk.
EXPLODE_LIMIT = 50_000


class Attribute(NamedTuple):
    """An attribute's row filter, its value column, and whether it is required."""

    rows: Column
    value: str
    required: bool = True


def pivot_attributes(
    df: DataFrame,
    key: str,
    attributes: Mapping[str, Attribute],
    collect_limit: int = COLLECT_LIMIT,
    explode_limit: int = EXPLODE_LIMIT,
) -> DataFrame:
    """Return one row per entity and combination of its attribute values, preserving duplicates.

    Entities missing a required attribute are dropped, and missing optional attributes become null. The
    first attribute must be required.

    This is equivalent to one join per attribute, but shuffles the values only once regardless of the
    number of attributes. An initial pass over just the keys finds entities too large for that approach.
    Those with more than ``explode_limit`` combinations are exploded in chunks across tasks.
    Those with more than ``collect_limit`` rows fall back to joins, which can spill and split partitions.
    """
    if not next(iter(attributes.values())).required:
        raise ValueError("the first attribute must be required")
    df = df.filter(reduce(or_, (attribute.rows for attribute in attributes.values())))
    sizes = (
        greatest(count_if(attribute.rows), lit(1.0))
        for attribute in attributes.values()
    )
    skewed_keys = materialize(
        df.groupBy(key)
        .agg(
            (count("*") > collect_limit).alias("_crowded"),
            reduce(mul, sizes).alias("_combinations"),
        )
        .filter(col("_crowded") | (col("_combinations") > explode_limit))
    )
    if skewed_keys.isEmpty():
        return _explode_attributes(_collect_attributes(df, key, attributes), attributes)
    regular_df = _collect_attributes(
        skew_join(df, skewed_keys, [key], "left_anti"), key, attributes
    )
    skewed_df = materialize(skew_join(df, skewed_keys, [key]))
    high_fanout_df = _collect_attributes(
        skewed_df.filter("NOT _crowded"), key, attributes
    )
    return (
        _explode_attributes(regular_df, attributes)
        .unionByName(_explode_in_chunks(high_fanout_df, key, attributes, explode_limit))
        .unionByName(_pivot_with_joins(skewed_df.filter("_crowded"), key, attributes))
    )


def _collect_attributes(
    df: DataFrame, key: str, attributes: Mapping[str, Attribute]
) -> DataFrame:
    # collect_list skips nulls, so wrap each value in an array to make a null value count as present.
    return df.groupBy(key).agg(
        *(
            flatten(collect_list(when(attribute.rows, array(attribute.value)))).alias(
                name
            )
            for name, attribute in attributes.items()
        )
    )


def _explode_attributes(
    collected_df: DataFrame, attributes: Mapping[str, Attribute]
) -> DataFrame:
    for name, attribute in attributes.items():
        explode = F.explode if attribute.required else explode_outer
        collected_df = collected_df.withColumn(name, explode(name))
    return collected_df


def _explode_in_chunks(
    collected_df: DataFrame,
    key: str,
    attributes: Mapping[str, Attribute],
    chunk_size: int,
) -> DataFrame:
    """Index each entity's combinations, repartition by chunk, and decode each index into array positions.

    The arrays are sorted so that the index-to-combination mapping is deterministic across task retries.
    """
    total, values = lit(1).cast("long"), []
    for name, attribute in attributes.items():
        size = greatest(F.size(name), lit(0 if attribute.required else 1))
        position = call_function("div", col("_number"), total) % size
        values.append(get(name, position.cast("int")).alias(name))
        total = total * size
    chunk_starts = when(total > 0, sequence(lit(0), total - 1, lit(chunk_size)))
    chunk_end = least(col("_first") + chunk_size, total) - 1
    n_partitions = int(
        collected_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        collected_df.withColumns({name: sort_array(name) for name in attributes})
        .withColumn("_first", F.explode(chunk_starts))
        .repartition(n_partitions, key, "_first")
        .withColumn("_number", F.explode(sequence("_first", chunk_end)))
        .select(key, *values)
    )


def _pivot_with_joins(
    df: DataFrame, key: str, attributes: Mapping[str, Attribute]
) -> DataFrame:
    def select_values(name: str) -> DataFrame:
        attribute = attributes[name]
        return df.filter(attribute.rows).select(key, col(attribute.value).alias(name))

    first, *others = attributes
    joined = select_values(first)
    for name in others:
        values = select_values(name)
        if not attributes[name].required:
            # Pad with nulls to allow an inner join, the only type that can split skew on both sides.
            missing_keys = (
                df.select(key)
                .distinct()
                .join(values.select(key).distinct(), key, "anti")
            )
            values = values.unionByName(missing_keys, allowMissingColumns=True)
        joined = skew_join(joined, values, [key])
    return joined
