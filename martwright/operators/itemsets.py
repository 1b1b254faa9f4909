"""Frequent itemsets of up to three items and their association rules.

Itemsets are mined level by level with Apriori (Agrawal and Srikant, 1994). MLlib's FP-growth has no
limit on itemset size, so a few very large baskets would produce exponentially many itemsets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
)

from martwright.operators.joins import skew_join
from martwright.session import runs_in_tasks
from martwright.sources.scratch import materialize


class Itemsets(NamedTuple):
    """Sorted ``items`` arrays with their ``basket_count``, and the total number of baskets."""

    sets: DataFrame
    basket_total: int


def distinct_baskets(lines: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return each distinct sorted set of ``items``, with its basket count as ``weight``.

    Items are strings from a catalogue, which bounds the set size however many lines a basket has.
    """
    baskets = lines.groupBy(basket_col).agg(
        sort_array(collect_set(item_col)).alias("items")
    )
    return materialize(baskets.groupBy("items").agg(count("*").alias("weight")))


def item_counts(baskets: DataFrame) -> DataFrame:
    """Return the ``basket_count`` of each item ``a``."""
    items = baskets.select(explode("items").alias("a"), "weight")
    return items.groupBy("a").agg(F.sum("weight").alias("basket_count"))


def pair_counts(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the ``basket_count`` of each pair ``a`` < ``b`` found in at least ``min_count`` baskets.

    Co-occurrences are counted with one matrix product per batch, to avoid exploding baskets into pairs.
    """
    partial_counts = baskets.filter("size(items) > 1").mapInArrow(
        _count_pairs, "a string, b string, weight bigint"
    )
    counts = partial_counts.groupBy("a", "b").agg(F.sum("weight").alias("basket_count"))
    return counts.filter(col("basket_count") >= min_count)


@runs_in_tasks
def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["items"].flatten().dictionary_encode()
        incidence = np.zeros((batch.num_rows, len(encoded.dictionary)))
        incidence[batch["items"].value_parent_indices(), encoded.indices] = 1
        item_index = pa.table(
            {"item": encoded.dictionary, "index": np.arange(incidence.shape[1])}
        )
        items, indices = (
            column.combine_chunks() for column in item_index.sort_by("item").columns
        )
        incidence = incidence[:, indices]
        cooccurrence = np.triu(
            (incidence.T * batch["weight"].to_numpy()) @ incidence, k=1
        )
        a, b = cooccurrence.nonzero()
        yield pa.record_batch(
            {
                "a": items.take(a),
                "b": items.take(b),
                "weight": cooccurrence[a, b].astype(np.int64),
            }
        )


def _triple_counts(baskets: DataFrame, pairs: DataFrame, min_count: int) -> DataFrame:
    """Count only the triples whose three pairs are all frequent."""
    paired_items = pairs.groupBy("a").agg(collect_list("b").alias("partners"))

    def extend_prefixes(prefixes: DataFrame, item_col: str) -> DataFrame:
        """Extend each prefix by one item, and prune ``items`` to the remaining candidates."""
        exploded = prefixes.withColumn(item_col, explode("items"))
        return (
            skew_join(
                exploded, paired_items.withColumnRenamed("a", item_col), [item_col]
            )
            .withColumn("items", array_intersect("items", "partners"))
            .drop("partners")
        )

    prefixes = extend_prefixes(
        extend_prefixes(baskets.filter("size(items) > 2"), "a"), "b"
    )
    triples = prefixes.withColumn("c", explode("items"))
    counts = triples.groupBy("a", "b", "c").agg(F.sum("weight").alias("basket_count"))
    return counts.filter(col("basket_count") >= min_count)


def frequent_itemsets(
    baskets: DataFrame, min_count: int, min_support: float
) -> Itemsets:
    """Return the itemsets of one to three items that meet both ``min_count`` and ``min_support``."""
    total = baskets.agg(F.sum("weight")).first()[0] or 0
    # Use exact arithmetic so that rounding cannot drop an itemset exactly at the threshold.
    threshold = max(min_count, math.ceil(Fraction(str(min_support)) * total))
    singles = item_counts(baskets).filter(col("basket_count") >= threshold)
    pairs = materialize(pair_counts(baskets, threshold))
    triples = _triple_counts(baskets, pairs, threshold)
    itemsets_df = (
        singles.selectExpr("array(a) AS items", "basket_count")
        .union(pairs.selectExpr("array(a, b)", "basket_count"))
        .union(triples.selectExpr("array(a, b, c)", "basket_count"))
    )
    return Itemsets(itemsets_df, total)


def association_rules(itemsets: Itemsets, min_confidence: float) -> DataFrame:
    """Build rules from ``antecedent`` items to one ``consequent``, with count, confidence and lift."""
    itemsets_df = materialize(itemsets.sets)
    rules = (
        itemsets_df.filter("size(items) > 1")
        .withColumn("consequent", explode("items"))
        .selectExpr(
            "array_remove(items, consequent) AS antecedent",
            "consequent",
            "basket_count",
        )
    )
    antecedents = itemsets_df.selectExpr(
        "items AS antecedent", "basket_count AS antecedent_count"
    )
    consequents = itemsets_df.filter("size(items) = 1").selectExpr(
        "items[0] AS consequent",
        f"basket_count / {itemsets.basket_total} AS consequent_share",
    )
    return (
        rules.join(antecedents, "antecedent")
        .join(consequents, "consequent")
        .withColumn("confidence", expr("basket_count / antecedent_count"))
        .filter(col("confidence") >= min_confidence)
        .selectExpr(
            *rules.columns, "confidence", "confidence / consequent_share AS lift"
        )
    )
