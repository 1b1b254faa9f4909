"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar ships with English cue words. Labelled data is used to learn additional insults (words or
stems, in any language) and to calibrate the mapping from combined clause weight to probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, explode, expr, xxhash64

from martwright.llm.batches import make_text_udf
from martwright.llm.corpus import sample_labelled_examples
from martwright.llm.toxicity_grammar import CUES, INSULT, OTHER, THREAT, Grammar
from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize

# A stem ends with "*" and matches any longer word with that prefix.
STEM_LENGTHS = range(3, 9)

_TOKEN = re.compile(r"""[^\W\d_]+(?:'[^\W\d_]+)?|[.!?,;:"“”«»]""")
_CUE_SYMBOLS = {
    word: symbol for symbol, words in CUES.items() for word in words.split()
}
_ATTACK_CUES = [
    word for word, symbol in _CUE_SYMBOLS.items() if symbol in (INSULT, THREAT)
]
_RESULT_SCHEMA = "struct<score double, evidence double, clauses array<struct<clause string, weight double>>>"


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.utf8_lower(texts), "’", "'")


def _expand_word_terms(word: str) -> list[str]:
    return [
        word,
        *(word[:length] + "*" for length in STEM_LENGTHS if length < len(word)),
    ]


def _extract_terms(texts: pa.Array) -> list[list[str]]:
    word_sets = (
        set(_TOKEN.findall(text)) - _CUE_SYMBOLS.keys()
        for text in _normalize_texts(texts).to_pylist()
    )
    return [
        list({term for word in words for term in _expand_word_terms(word)})
        for words in word_sets
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` with their strengths, and a logistic model over ``log(1 + evidence)``.

    The defaults need no training: one plain insult scores about 0.75, and a text with none about 0.02.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    intercept: float = -4.0
    slope: float = 7.4
    grammar: Grammar = field(default_factory=Grammar)

    def _classified(self, token: str) -> tuple[int, float]:
        if (symbol := _CUE_SYMBOLS.get(token)) is not None:
            return symbol, float(symbol in (INSULT, THREAT))
        strength = max(
            self.insults.get(term, 0.0) for term in _expand_word_terms(token)
        )
        return (INSULT if strength else OTHER), strength

    def __call__(self, texts: pa.Array) -> list[tuple]:
        lines = pc.split_pattern(_normalize_texts(texts), "\n")
        # The grammar resets on each line, so lines with no attack substring score zero and can be skipped.
        attack_pattern = "|".join(
            term.rstrip("*") for term in [*_ATTACK_CUES, *self.insults]
        )
        is_candidate = pc.match_substring_regex(lines.flatten(), attack_pattern)
        text_indices = lines.value_parent_indices().filter(is_candidate).to_pylist()
        matches: list[list] = [[] for _ in range(len(texts))]
        token_classes: dict[str, tuple[int, float]] = {}
        for text_index, line in zip(
            text_indices, lines.flatten().filter(is_candidate).to_pylist()
        ):
            tokens = _TOKEN.findall(line)
            token_classes.update(
                {
                    token: self._classified(token)
                    for token in set(tokens) - token_classes.keys()
                }
            )
            for start, end, weight in self.grammar.clauses(
                [token_classes[token] for token in tokens]
            ):
                matches[text_index].append((" ".join(tokens[start:end]), weight))
        # Use the L2 norm so that many low-weight clauses in a long text do not add up to an attack.
        evidence = [
            math.hypot(*(weight for _, weight in clauses)) for clauses in matches
        ]
        scores = _sigmoid(self.intercept + self.slope * np.log1p(evidence))
        return list(zip(scores.tolist(), evidence, matches))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each term's toxic rate against the base rate, or 0 if below it."""
    toxic_rate = np.clip(n_toxic / np.maximum(n_toxic + n_clean, 1), 1e-9, 1 - 1e-9)
    ratio = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return ratio * (toxic_rate > base_rate)


def _learn_insults(
    sample: DataFrame, min_precision: float, min_texts: int
) -> dict[str, float]:
    """Greedily select insult terms, scoring each on the toxic texts not yet covered.

    A term's log-likelihood ratio must exceed a threshold corrected for the number of terms tested.
    Excluding covered texts keeps the ordinary words of a widely copied toxic text from all being selected.
    """
    baseline_evidence = make_text_udf(ToxicityModel(), _RESULT_SCHEMA)("text")[
        "evidence"
    ]
    examples = (
        sample.distinct()
        .withColumn("known", baseline_evidence)
        .filter("label = 0 OR known < 1")
    )
    terms_col = make_text_udf(_extract_terms, "array<string>")("text").alias("terms")
    texts = materialize(examples.select("label", "text"))
    postings = texts.select("label", xxhash64("text").alias("id"), terms_col)
    postings = postings.select("label", "id", explode("terms").alias("term"))
    term_counts = postings.groupBy("term").agg(
        count_if(expr("label = 1")).alias("toxic"),
        count_if(expr("label = 0")).alias("clean"),
    )
    term_counts = materialize(term_counts.filter(expr("toxic + clean") >= min_texts))
    n_terms, base_rate = term_counts.selectExpr(
        "count(*)", "try_divide(sum(toxic), sum(toxic + clean))"
    ).first()
    if base_rate in (None, 0, 1):
        return {}

    precision = expr("toxic / (toxic + clean)")
    precise_terms = term_counts.filter(
        (col("toxic") >= min_texts) & (precision >= min_precision)
    )
    toxic_postings = skew_join(postings.filter("label = 1"), precise_terms, ["term"])
    candidates = toxic_postings.groupBy("term", "clean").agg(
        collect_list("id").alias("ids")
    )
    # Ties go to the first term, so sort longest first: longer terms risk fewer false positives.
    candidates = candidates.withColumn("brevity", -F.length("term")).toArrow()
    candidates = candidates.sort_by(
        [("brevity", "ascending"), ("term", "ascending")]
    ).combine_chunks()
    if not len(candidates):
        return {}
    terms = candidates["term"].to_pylist()
    n_clean = candidates["clean"].to_numpy()
    ids = candidates["ids"].chunk(0)
    term_indices = ids.value_parent_indices().to_numpy()
    text_indices = np.unique(ids.flatten().to_numpy(), return_inverse=True)[1]
    n_toxic = np.bincount(term_indices)
    uncovered = np.ones(text_indices.max() + 1)
    insults = {}
    while True:
        scores = _log_likelihood_ratio(
            np.bincount(term_indices, uncovered[text_indices]), n_clean, base_rate
        )
        best = int(scores.argmax())
        if scores[best] <= math.log(1 + n_terms):
            return insults
        insults[terms[best]] = float(
            n_toxic[best] / (n_toxic[best] + n_clean[best] + 1)
        )
        uncovered[text_indices[term_indices == best]] = 0


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the intercept and slope by Newton's method, L2-regularized towards their current values."""
    scored = (
        score_toxicity(sample, model).select("label", "toxicity.evidence").toArrow()
    )
    features = np.stack(
        [np.ones(len(scored)), np.log1p(scored["evidence"].to_numpy())], axis=1
    )
    labels = scored["label"].to_numpy()
    prior = np.array([model.intercept, model.slope])
    coefs = prior.copy()
    for _ in range(200):
        predicted = _sigmoid(features @ coefs)
        gradient = features.T @ (predicted - labels) + coefs - prior
        step = np.linalg.solve(
            (features.T * predicted * (1 - predicted)) @ features + np.eye(2), gradient
        )
        coefs -= step / max(1, np.abs(step).max())
    return replace(model, intercept=float(coefs[0]), slope=max(0.0, float(coefs[1])))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 10_000,
    min_precision: float = 0.6,
    min_texts: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Learn insults and calibrate scores on a sample of at most ``max_rows`` labelled documents.

    A learned insult must occur in at least ``min_texts`` distinct toxic texts, and at least
    ``min_precision`` of the texts containing it must be toxic. With no labels, returns the default model.
    """
    sample = materialize(
        sample_labelled_examples(docs, labels, label, max_rows, key, text)
    )
    return _calibrate_model(
        ToxicityModel(_learn_insults(sample, min_precision, min_texts)), sample
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity"
) -> DataFrame:
    """Add an ``output`` struct with ``score``, matched ``clauses`` and ``evidence`` (their combined weight).

    A null or empty text has no clauses and gets the lowest score.
    """
    return docs.withColumn(output, make_text_udf(model, _RESULT_SCHEMA)(text))
