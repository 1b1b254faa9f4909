"""Text quality classifier: a support vector machine over naive Bayes features (NBSVM).

Each text is represented as a set of hashed n-grams of words and of word shapes, which generalise to
unseen words. Each indicator is scaled by its log-count ratio between good and bad texts (Wang and
Manning, 2012), and a linear model with hinge loss is fitted by dual coordinate descent (Hsieh et al.,
2008).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, xxhash64

from martwright.llm.batches import (
    DIGITS,
    LOWER_CASE,
    NON_ASCII,
    UPPER_CASE,
    Words,
    mixed,
    make_text_udf,
)
from martwright.llm.corpus import sample_labelled_examples
from martwright.sources.scratch import materialize

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# Byte-to-shape lookup: letters and digits map to their character class, other bytes to themselves.
_SHAPES = np.select(
    [LOWER_CASE | NON_ASCII, UPPER_CASE, DIGITS], list(b"aA0"), np.arange(256)
)
_BYTE_PAIR_HASHES = mixed(np.arange(1 << 16)).astype(np.uint32)
# Maps a margin of 1, where the hinge loss reaches zero, to a score of 0.95.
_SCORE_SLOPE = 3.0


def ngram_indicators(texts: pa.Array) -> pa.ListArray:
    """Return each text's sorted feature indices: word 1- and 2-grams, and shape 1- to 3-grams.

    A shape encodes the classes of a word's first and last bytes, and whether it repeats the previous word.
    """
    words = Words.of(texts)
    byte_pairs = words.data.astype(np.uint16)
    byte_pairs[1:] |= byte_pairs[:-1] << 8
    byte_pairs[words.starts] &= 0xFF
    word_hashes = np.add.reduceat(
        _BYTE_PAIR_HASHES.take(byte_pairs) * words.inside, words.starts
    )
    text_indices = words.owners()
    is_repeat = np.zeros(len(text_indices), bool)
    is_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    shapes = mixed(
        _SHAPES[words.data[words.starts]],
        _SHAPES[words.data[words.ends - 1]],
        is_repeat,
    )

    keys = []
    for tokens, n in (
        (word_hashes, 1),
        (word_hashes, 2),
        (shapes, 1),
        (shapes, 2),
        (shapes, 3),
    ):
        n_ngrams = max(0, len(tokens) - n + 1)
        features = mixed(*(tokens[i : i + n_ngrams] for i in range(n))) >> np.uint64(
            64 - FEATURE_BITS
        )
        in_same_text = text_indices[:n_ngrams] == text_indices[n - 1 : n - 1 + n_ngrams]
        keys.append(
            ((text_indices[:n_ngrams] << FEATURE_BITS) | features.view(np.int64))[
                in_same_text
            ]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (keys % N_FEATURES).astype(np.int32)
    )


@dataclass(frozen=True)
class QualityModel:
    """Linear model over the L2-normalised log-count ``ratios`` of a text's features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, indicators: pa.ListArray) -> np.ndarray:
        features = indicators.flatten().to_numpy()
        text_indices = indicators.value_parent_indices().to_numpy()
        ratios = self.ratios[features]
        norms = np.sqrt(np.bincount(text_indices, ratios**2, len(indicators)))
        dot_products = np.bincount(
            text_indices, ratios * self.weights[features], len(indicators)
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            _SCORE_SLOPE / 2 * self.margins(ngram_indicators(texts))
        )


def log_count_ratios(examples: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good texts to that in bad texts."""
    exploded = examples.select("label", explode("features").alias("feature"))
    frequencies = exploded.groupBy("label", "feature").count().toArrow()
    counts = np.full((2, N_FEATURES), smoothing)
    counts[
        frequencies["label"].to_numpy(), frequencies["feature"].to_numpy()
    ] += frequencies["count"].to_numpy()
    bad_probs, good_probs = counts / counts.sum(axis=1, keepdims=True)
    return np.log(good_probs / bad_probs) * (counts.sum(axis=0) > 2 * smoothing)


def fit_linear_svm(
    rows: list[np.ndarray],
    labels: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 2000,
) -> QualityModel:
    """Minimise ``|w|² / 2 + cost * hinge loss`` by dual coordinate descent with exact steps.

    The bias is the weight of a constant feature. Rows whose dual variable is stuck at a bound are
    skipped until the active set converges (shrinking). Training stops once no row violates the
    optimality conditions by more than ``tolerance``.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    norms = [np.linalg.norm(ratios[features]) for features in rows]
    rng = np.random.default_rng(0)
    active = range(len(rows))
    for _ in range(max_epochs):
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            features, label, dual = rows[i], labels[i], duals[i]
            values = ratios[features] / (norms[i] or 1)
            gradient = label * (weights[features] @ values + bias) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            next_active.append(i)
            max_violation = max(max_violation, abs(gradient))
            duals[i] = min(max(dual - gradient / (2 if norms[i] else 1), 0), cost)
            weights[features] += (duals[i] - dual) * label * values
            bias += (duals[i] - dual) * label
        if max_violation <= tolerance and len(active) == len(rows):
            return QualityModel(ratios, weights, bias)
        active = next_active if max_violation > tolerance else range(len(rows))
    raise RuntimeError(
        f"the quality classifier did not converge in {max_epochs} epochs"
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 10_000,
    cost: float = 1.0,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit the model on a sample of at most ``max_rows`` labelled documents (about 3 KB of features each).

    Without labels every text scores 0.5, and with one class every text is predicted as that class.
    """
    features = make_text_udf(ngram_indicators, "array<int>")("text").alias("features")
    sample = sample_labelled_examples(docs, labels, label, max_rows, key, text)
    examples = materialize(
        sample.select(xxhash64("text", "label").alias("order"), "label", features)
    )
    training_table = examples.toArrow().sort_by("order")
    rows = [row.values.to_numpy() for row in training_table["features"]]
    return fit_linear_svm(
        rows,
        2.0 * training_table["label"].to_numpy() - 1,
        log_count_ratios(examples),
        cost,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1 as column ``output``, with the decision boundary at 0.5.

    A text without words is scored from the bias alone.
    """
    return docs.withColumn(output, make_text_udf(model, "double")(text))
