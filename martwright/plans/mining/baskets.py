"""Market basket and purchase sequence analysis. ``lines`` is the output of ``get_model_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    lag,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from martwright.functions.text import normalize_text
from martwright.operators import itemsets
from martwright.operators.joins import skew_join
from martwright.operators.ordering import top_n_per_key
from martwright.plans.sales.features import Warehouse, build_feature_base
from martwright.sources.scratch import materialize


def get_model_lines(warehouse: Warehouse, fiscal_year: int | str) -> DataFrame:
    """Return a fiscal year's order lines with the customer key and normalized model name."""
    return build_feature_base(warehouse, fiscal_year=fiscal_year).select(
        "order_number",
        "line_number",
        "customer_key",
        normalize_text("model").alias("model"),
    )


def _mine_itemsets(
    lines: DataFrame, min_baskets: int, min_support: float
) -> itemsets.Itemsets:
    baskets = itemsets.distinct_baskets(lines, "order_number", "model")
    return itemsets.frequent_itemsets(baskets, min_baskets, min_support)


def find_frequent_model_sets(
    lines: DataFrame, min_baskets: int, min_support: float
) -> DataFrame:
    """Return frequent itemsets of one to three models, with their support."""
    frequent = _mine_itemsets(lines, min_baskets, min_support)
    return frequent.sets.selectExpr(
        *(f"get(items, {index}) AS model_{index + 1}" for index in range(3)),
        "size(items) AS set_size",
        "basket_count",
        f"basket_count / {frequent.basket_total} AS support",
    )


def mine_association_rules(
    lines: DataFrame, min_baskets: int, min_support: float, min_confidence: float
) -> DataFrame:
    """Return association rules with one or two antecedent models and a single consequent."""
    rules = itemsets.association_rules(
        _mine_itemsets(lines, min_baskets, min_support), min_confidence
    )
    return rules.selectExpr(
        "get(antecedent, 0) AS if_model_1",
        "get(antecedent, 1) AS if_model_2",
        "consequent AS then_model",
        "basket_count",
        "confidence",
        "lift",
    )


def recommend_models(lines: DataFrame, min_baskets: int, top_n: int) -> DataFrame:
    """Return each customer's top unowned models, scored by maximum confidence from an owned model.

    Customers who own the same models get the same recommendations, so these are computed once per
    distinct set. Candidates are pruned to the ``top_n`` best unowned models per owned model. This
    does not change the result, because those candidates outrank any that are pruned.
    """
    lines = materialize(lines.drop("line_number"))
    baskets = itemsets.distinct_baskets(lines, "order_number", "model")
    pairs = itemsets.pair_counts(baskets, min_baskets).selectExpr(
        "stack(2, a, b, b, a) AS (a, model)", "basket_count AS shared"
    )
    # Negate confidence so an ascending sort puts the highest first and breaks ties by model name.
    candidate_struct = expr("struct(-(shared / basket_count) AS cost, model)")
    associated_models = (
        pairs.join(itemsets.item_counts(baskets), "a")
        .groupBy("a")
        .agg(sort_array(collect_list(candidate_struct)).alias("partners"))
    )
    customer_models = lines.groupBy("customer_key").agg(
        sort_array(collect_set("model")).alias("owned")
    )
    owned_models = (
        customer_models.select("owned").distinct().withColumn("a", explode("owned"))
    )
    unowned_expr = (
        "filter(partners, partner -> NOT array_contains(owned, partner.model))"
    )
    candidates = (
        skew_join(owned_models, associated_models, ["a"])
        .selectExpr("owned", f"inline(slice({unowned_expr}, 1, {top_n}))")
        .groupBy("owned", "model")
        .agg((-F.min("cost")).alias("score"))
    )
    recommendations = top_n_per_key(
        candidates, ["owned"], [desc("score"), "model"], top_n, "model_rank"
    )
    return skew_join(customer_models, recommendations, ["owned"]).select(
        "customer_key", "model_rank", "model", "score"
    )


def get_order_transitions(lines: DataFrame) -> DataFrame:
    """Return each order's model transitions as (``from_state``, ``to_state``), starting from null.

    Orders are grouped into chunks of 64 line numbers to spread very large orders across tasks. Only
    the first and last model of each chunk are shuffled again, to link consecutive chunks.
    """
    sorted_lines = sort_array(collect_set(struct("line_number", "model")))
    chunks = lines.groupBy("order_number", shiftright("line_number", 6).alias("run"))
    chunks = chunks.agg(sorted_lines["model"].alias("models"))
    within_chunks = chunks.select(
        "order_number", "models", posexplode("models")
    ).filter("pos > 0")
    boundaries = chunks.selectExpr(
        "order_number", "run", "models[0] AS head", "element_at(models, -1) AS tail"
    )
    return boundaries.select(
        "order_number",
        lag("tail")
        .over(Window.partitionBy("order_number").orderBy("run"))
        .alias("from_state"),
        col("head").alias("to_state"),
    ).union(within_chunks.selectExpr("order_number", "models[pos - 1]", "col"))


def count_model_transitions(lines: DataFrame) -> DataFrame:
    """Compute model transition counts and probabilities. Null marks the start or end of an order."""
    transitions = get_order_transitions(lines).groupBy("from_state", "to_state").count()
    # The number of orders ending at a model is its incoming minus its outgoing transitions.
    with_end_transitions = transitions.selectExpr(
        "stack(3, from_state, to_state, count, to_state, NULL, count, from_state, NULL, -count) "
        "AS (from_model, to_model, times)"
    )
    counts = (
        with_end_transitions.groupBy("from_model", "to_model")
        .agg(F.sum("times").alias("transition_count"))
        .filter("transition_count > 0")
    )
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_model"))
    return counts.withColumn("probability", col("transition_count") / outgoing_total)
