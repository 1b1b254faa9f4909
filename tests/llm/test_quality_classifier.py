import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import quality_classifier
from martwright.llm.corpus import sample_labelled_examples
from martwright.llm.quality_classifier import (
    fit_linear_svm,
    ngram_indicators,
    score_quality,
)
from martwright.sources.tables import create_local_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    make_low_quality_text,
    prose,
)
from tests.support import assert_rows

LABELS_DDL = "doc_id bigint, quality int"


def test_features_are_independent_of_other_texts_in_batch():
    texts = [prose(1), "one", "one", "", "x y", prose(2), " "]
    unbatched_features = [
        ngram_indicators(pa.array([text])).to_pylist()[0] for text in texts
    ]
    assert ngram_indicators(pa.array(texts)).to_pylist() == unbatched_features


def test_svm_converges_to_minimum_of_hinge_objective():
    rng = np.random.default_rng(6)
    ratios = rng.normal(size=12)
    labels = rng.choice([-1.0, 1.0], 60)
    sparse_rows = [np.flatnonzero(rng.random(12) < 0.3) for _ in labels]
    model = fit_linear_svm(
        sparse_rows, labels, ratios, cost=1.0, tolerance=1e-4, max_epochs=100_000
    )
    features = np.array([np.isin(np.arange(12), row) * ratios for row in sparse_rows])
    features = np.c_[
        features / np.maximum(np.linalg.norm(features, axis=1), 1e-12)[:, None],
        np.ones(60),
    ]

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(0, 1 - labels * (features @ weights)).sum()
        )

    fitted_weights = np.append(model.weights, model.bias)
    assert all(
        objective(fitted_weights) <= objective(fitted_weights + step) + 0.01
        for step in rng.normal(0, 0.05, (2000, 13))
    )
    with pytest.raises(RuntimeError, match="converge"):
        fit_linear_svm(sparse_rows, labels, ratios, cost=1.0, max_epochs=1)


def test_detects_low_quality_text_in_unseen_language(spark):
    texts = [prose(n) if n % 4 else make_low_quality_text(n) for n in range(120)]
    labels_df = create_local_df(
        spark, [(n, int(n % 4 > 0)) for n in range(120)], LABELS_DDL
    )
    model = quality_classifier.fit(documents(spark, texts), labels_df)
    unseen_texts = [
        *(prose(n, language="bb") for n in range(9)),
        *(make_low_quality_text(n, "bb") for n in range(9)),
    ]
    scores = collect_by_doc_id(
        score_quality(documents(spark, [*unseen_texts, *EDGE_CASE_TEXTS]), model),
        "score",
    )
    assert [score >= 0.5 for score in scores[:18]] == [True] * 9 + [False] * 9
    assert all(0 <= score <= 1 for score in scores) and scores[18] == scores[19]


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs_df = documents(spark, ["a", "b", "c", None, "e"])
    labels_df = create_local_df(
        spark,
        [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 0), (4, 7), (None, 1)],
        LABELS_DDL,
    )
    assert_rows(
        sample_labelled_examples(docs_df.union(docs_df), labels_df, "quality", 10),
        [("a", 1), ("", 0)],
    )
    assert sample_labelled_examples(docs_df, labels_df, "quality", 1).count() == 1
