"""Explain bike purchases with rules from a shallow decision tree and an attribute ranking.

Both are computed from customer and buyer counts per trait, so every figure is exact and can be
verified with a filter. Splits are scored by the decrease in Gini impurity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    substring_index,
    try_divide,
    when,
)

from martwright.functions import alias_columns
from martwright.operators.ordering import first_per_key
from martwright.plans.mining.buyers import INTERCEPT_TRAIT

# Minimum fraction of customers that a rule must cover.
MIN_RULE_SHARE = 0.01


def _score_splits(assigned: DataFrame) -> DataFrame:
    """Count customers with and without each ``trait`` per ``rule``, and compute the Gini ``gain``."""
    counts = (
        assigned.select("rule", "bike_buyer", explode("traits").alias("trait"))
        .groupBy("rule", "trait")
        .agg(*alias_columns(customers=count("*"), buyers=F.sum("bike_buyer")))
    )
    totals = assigned.groupBy("rule").agg(
        *alias_columns(all_customers=count("*"), all_buyers=F.sum("bike_buyer"))
    )
    share_diff = "buyers / customers - try_divide(all_buyers - buyers, others)"
    return (
        counts.join(totals, "rule")
        .withColumn("others", expr("all_customers - customers"))
        .filter("others > 0")
        .withColumn(
            "gain",
            expr(f"2 * customers / all_customers * others * pow({share_diff}, 2)"),
        )
    )


def _assign_leaf_rules(
    labelled: DataFrame, max_depth: int, min_leaf_size: float
) -> DataFrame:
    """Add each customer's decision path as ``rule``, growing the tree one level per pass.

    Only the best split per leaf is collected to the driver, at most 2 ** max_depth rows in total.
    """
    assigned = labelled.withColumn("rule", lit(""))
    for _ in range(max_depth):
        valid_splits = _score_splits(assigned).filter(
            (least("customers", "others") >= min_leaf_size) & (col("gain") > 0)
        )
        best_splits = first_per_key(
            valid_splits, ["rule"], [desc("gain"), "trait"]
        ).collect()
        child_rules = [
            when(col("rule") == row.rule, _extend_rule(row.rule, row.trait))
            for row in best_splits
        ]
        assigned = assigned.withColumn("rule", coalesce(*child_rules, "rule"))
    return assigned


def _extend_rule(rule: str, trait: str) -> Column:
    prefix = f"{rule} and " if rule else ""
    has_trait = array_contains("traits", trait)
    return when(has_trait, f"{prefix}{trait}").otherwise(f"{prefix}not {trait}")


def explain_buyers(labelled: DataFrame, max_depth: int) -> DataFrame:
    """Return decision rules and attribute importances, each ranked separately from 1.

    ``rule`` rows are the leaves of a tree of up to ``max_depth`` levels, ranked by descending buyer
    share; every customer matches exactly one. ``attribute`` rows give each attribute's best single
    split, ranked by ``importance``, the fraction of total impurity it removes. ``lift`` is the
    buyer share under a condition divided by the overall buyer share.
    """
    customer_count, base_rate = labelled.agg(count("*"), avg("bike_buyer")).first()
    base_rate = lit(base_rate).cast("double")
    rules = (
        _assign_leaf_rules(labelled, max_depth, MIN_RULE_SHARE * customer_count)
        .groupBy(expr(f"IF(rule = '', '{INTERCEPT_TRAIT}', rule) AS condition"))
        .agg(
            *alias_columns(
                customers=count("*"), buyers=F.sum("bike_buyer"), kind=lit("rule")
            )
        )
    )
    root_splits = _score_splits(labelled.withColumn("rule", lit(""))).select(
        "customers",
        "buyers",
        *alias_columns(
            kind=lit("attribute"),
            attribute=substring_index("trait", " ", 1),
            condition="trait",
            importance=try_divide(
                "gain", 2 * customer_count * base_rate * (1 - base_rate)
            ),
        ),
    )
    attributes = first_per_key(
        root_splits, ["attribute"], [desc("importance"), "condition"]
    )
    buyer_share = col("buyers") / col("customers")
    rank_window = Window.partitionBy("kind").orderBy(
        desc("importance"), buyer_share.desc(), "condition"
    )
    return rules.unionByName(attributes, allowMissingColumns=True).select(
        "kind",
        row_number().over(rank_window).alias("rank"),
        "attribute",
        "condition",
        "customers",
        "buyers",
        *alias_columns(
            buyer_share=buyer_share, lift=try_divide(buyer_share, base_rate)
        ),
        "importance",
    )
