"""PII detection and redaction using gradient-boosted trees over candidate spans.

The trees are trained on annotated texts to classify candidates, and a held-out split is used to
calibrate a threshold for each PII kind. The trees are then compiled to one SQL expression, so the
corpus is scored and redacted in a single scan, with no shuffle or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    floor,
    greatest,
    lit,
    median,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from martwright.llm.corpus import temp_column_name
from martwright.llm.pii_candidates import PII_KINDS, find_pii_candidates
from martwright.llm.spans import let, redact_spans, prefix_scan
from martwright.sources.scratch import materialize


@dataclass(frozen=True)
class SpanModel:
    """``margin`` is a SQL expression over ``span.features``. Kinds without a threshold are never selected."""

    margin: str
    thresholds: Mapping[str, float]

    @property
    def probability(self) -> str:
        return f"1 / (1 + exp(-2 * ({self.margin})))"


def _tree_to_sql(node: JavaObject) -> str:
    if node.numDescendants() == 0:
        return f"{node.prediction()!r}D"
    split = node.split()
    left_condition = f"span.features[{split.featureIndex()}] <= {split.threshold()!r}D"
    return f"if({left_condition}, {_tree_to_sql(node.leftChild())}, {_tree_to_sql(node.rightChild())})"


def _select_thresholds(scored: DataFrame, min_precision: float) -> dict[str, float]:
    """Select the threshold for each kind that minimizes errors while meeting ``min_precision``.

    Thresholds are evaluated in steps of 0.01, and ties are resolved by taking the median.
    """
    threshold_steps = explode(sequence(lit(0), floor(col("probability") * 100))).alias(
        "step"
    )
    grouped = scored.select("span.kind", "label", threshold_steps).groupBy(
        "kind", "step"
    )
    metrics = grouped.agg(
        expr("avg(label) AS precision"), expr("sum(2 * label - 1) AS gain")
    )
    best = (
        metrics.filter(col("precision") >= min_precision)
        .withColumn("most", F.max("gain").over(Window.partitionBy("kind")))
        .filter("gain = most")
    )
    return dict(best.groupBy("kind").agg(median("step") / 100).collect())


def _span_key(span: Column) -> Column:
    return struct(span["kind"], span["start"], span["end"])


def fit(
    annotated: DataFrame,
    min_precision: float = 0.97,
    n_trees: int = 12,
    depth: int = 6,
    max_rows: int = 100_000,
) -> SpanModel:
    """Train on at most ``max_rows`` rows of ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches a labelled span. A quarter of the texts is held out
    for threshold calibration. If there are no training candidates, the model adds no spans.
    """
    sample = annotated.select("text", "spans").orderBy(xxhash64("text")).limit(max_rows)
    with_candidates = materialize(
        sample.withColumn("found", find_pii_candidates(col("text")))
    )
    is_positive = exists(
        "spans", lambda true_span: _span_key(true_span) == _span_key(col("span"))
    )
    examples = with_candidates.withColumn("span", explode("found")).select(
        "span",
        is_positive.eqNullSafe(True).cast("double").alias("label"),
        (pmod(F.hash("text"), lit(4)) == 0).alias("calibrates"),
    )
    training = examples.filter("NOT calibrates")
    if training.isEmpty():
        return SpanModel("0D", {})
    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.3, checkpointInterval=-1, seed=1
    )
    gbt_model = gbt.fit(
        training.select("label", array_to_vector("span.features").alias("features"))
    )
    margin = " + ".join(
        f"{weight!r}D * {_tree_to_sql(tree._java_obj.rootNode())}"
        for weight, tree in zip(gbt_model.treeWeights, gbt_model.trees)
    )
    probability = expr(SpanModel(margin, {}).probability)
    scored = examples.filter("calibrates").withColumn("probability", probability)
    return SpanModel(margin, _select_thresholds(scored, min_precision))


def _select_spans(scored: Column, thresholds: Mapping[str, float]) -> Column:
    """Return base spans plus non-nested spans that meet their threshold, sorted by kind, then start."""
    min_scores = lit([thresholds.get(kind, 2.0) for kind in PII_KINDS])

    def kind_index(span: Column) -> Column:
        return (array_position(lit(list(PII_KINDS)), span["kind"]) - 1).cast("int")

    def sort_spans(spans: Column, key: Callable[[Column], tuple]) -> Column:
        keyed = transform(
            spans, lambda span: struct(array(*key(span)), span.alias("span"))
        )
        return sort_array(keyed)["span"]

    def drop_nested(spans: Column) -> Column:
        max_ends = prefix_scan(
            concat(lit([0]), spans["end"]), lambda left, right: greatest(left, right)
        )
        return let(
            max_ends,
            lambda max_ends: F.filter(
                spans, lambda span, i: span["is_base"] | (span["end"] > max_ends[i])
            ),
        )

    accepted = F.filter(
        scored,
        lambda span: span["is_base"] | (span["score"] >= min_scores[kind_index(span)]),
    )
    by_start = sort_spans(
        accepted,
        lambda span: (span["start"], -span["end"], -span["is_base"].cast("int")),
    )
    return sort_spans(
        let(by_start, drop_nested),
        lambda span: (kind_index(span), span["start"], span["end"]),
    )


def detect_pii(
    docs: DataFrame, model: SpanModel, text: str = "text", output: str = "personal_data"
) -> DataFrame:
    """Add an array column ``output`` of spans with ``kind``, ``start``, ``end``, ``is_base`` and ``score``.

    Base spans are valid emails, IPv4 addresses, card numbers and international phone numbers; they
    are always reported, even if they overlap. The model detects additional formats. Spans are sorted
    in ``PII_KINDS`` order, then by start. Null or empty texts have no spans.
    """
    candidates_col = temp_column_name()
    fields = (
        f"span.kind, span.start, span.end, span.is_base, {model.probability} AS score"
    )
    scored = expr(f"transform({candidates_col}, span -> struct({fields}))")
    with_candidates = docs.withColumn(
        candidates_col, find_pii_candidates(coalesce(text, lit("")))
    )
    return with_candidates.withColumn(
        output, _select_spans(scored, model.thresholds)
    ).drop(candidates_col)


def redact_pii(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Replace PII in ``text`` with markers such as ``[EMAIL]``. Null texts stay null."""
    spans_col = temp_column_name()
    with_spans = detect_pii(docs, model, text, spans_col)
    return with_spans.withColumn(text, redact_spans(col(text), col(spans_col))).drop(
        spans_col
    )
