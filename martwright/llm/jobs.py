"""Jobs that apply each corpus operator to a full stored table and return one row per input row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_max, col, sha2, size

from martwright.llm import (
    bpe,
    credentials,
    decontamination,
    language,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    toxicity,
    url_filter,
)
from martwright.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES, held_out
from martwright.llm.pii_examples import generate_synthetic_sentences
from martwright.llm.spans import listed
from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize
from martwright.sources.tables import create_local_df

# Default URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.read(spark, data_dir, ["doc_id", "text"])


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return LABELS.read(spark, data_dir, ["doc_id", label_col]).filter(~held_out())


def _span_report_columns(spans_col: str, kinds: Sequence[str]) -> list[Column]:
    """Return columns with base span counts per kind, a digest of the base spans and a list of all spans."""
    base_spans = F.filter(spans_col, lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(listed(base_spans), 256).alias("base_sha256")
    return [*map(count_spans, kinds), digest, listed(col(spans_col)).alias("spans")]


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return [
        col("doc_id"),
        held_out().alias("held_out"),
        score.alias("score"),
        predicted,
    ]


def secret_scan(
    spark: SparkSession, data_dir: str, min_bits: float = 40.0
) -> DataFrame:
    """Find keys, tokens and high-entropy passwords in every document."""
    scanned = credentials.find_secrets(_read_texts(spark, data_dir), min_bits=min_bits)
    report_columns = _span_report_columns(
        "secrets", [kind for kind, _, _ in credentials.FORMATS]
    )
    return scanned.select(
        "doc_id",
        *report_columns,
        array_max("secrets.guess_bits").alias("max_guess_bits"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = _read_texts(spark, data_dir)
    grids = simhash.PopcountGrids(max_distance)
    return simhash.find_near_duplicate_groups(
        docs, shingle_words=shingle_words, grids=grids
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
) -> DataFrame:
    """Keep or reject each document using rules with a provably bounded false rejection rate per stratum."""
    docs = DOCUMENTS.read(spark, data_dir, ["doc_id", "text", stratum])
    metrics = materialize(quality_rules.measure(docs).drop("text"))
    labels = LABELS.read(spark, data_dir, ["doc_id", "quality"]).distinct()
    labelled = skew_join(metrics, labels, ["doc_id"]).distinct()
    thresholds = quality_rules.calibrate(
        labelled, stratum, max_false_rejection=max_false_rejection
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_rules.apply_rules(metrics, thresholds, stratum).select(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        "verdict.base_failed",
        "verdict.kept",
        array_join("verdict.broken_rules", ",").alias("broken_rules"),
    )


def token_digests(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of both results."""
    definition = bpe.load_tokenizer(tokenizer, tokenizer_dir)
    return bpe.encode(
        _read_texts(spark, data_dir), definition, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_shared_chunks",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_rows: int = 10_000
) -> DataFrame:
    """Score every document's quality with a classifier fitted on at most ``max_rows`` labels."""
    docs = _read_texts(spark, data_dir)
    labels = _read_training_labels(spark, data_dir, "quality")
    model = quality_classifier.fit(docs, labels, max_rows=max_rows)
    return quality_classifier.score_quality(docs, model).select(
        _prediction_columns(col("score"), 0.5)
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL using ``rules``, falling back to rules mined from the crawl."""
    pages = PAGES.read(spark, data_dir, ["page_id", "url"])
    listed_rules = create_local_df(spark, rules, url_filter.LISTED_RULES_SCHEMA)
    mined_rules = url_filter.mine_rules(
        url_filter.generate_weak_labels(pages, listed_rules)
    )
    return url_filter.classify_urls(pages, listed_rules, mined_rules).select(
        "page_id", "judgement.*"
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email and IP addresses and card, phone, identity and bank numbers in every document."""
    scanned = pii.detect_pii(
        _read_texts(spark, data_dir), pii.fit(generate_synthetic_sentences(spark))
    )
    return scanned.select(
        "doc_id",
        *_span_report_columns("personal_data", ["email", "ip", "card", "phone"]),
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, min_words: int = 10
) -> DataFrame:
    """Count the words in each document that overlap with a benchmark passage."""
    scanned = decontamination.find_contamination(
        _read_texts(spark, data_dir),
        BENCHMARK.read(spark, data_dir),
        decontamination.MatchThresholds(min_words),
    )
    return scanned.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on the documents that are not held out."""
    docs = DOCUMENTS.read(spark, data_dir, ["doc_id", "text", "lang"])
    dictionaries = language.train_dictionaries(docs.filter(~held_out()))
    return language.identify_language(docs, dictionaries).select(
        "doc_id",
        held_out().alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.rejected",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_rows: int = 10_000
) -> DataFrame:
    """Score every document's toxicity with a clause grammar tuned on at most ``max_rows`` labels."""
    docs = _read_texts(spark, data_dir)
    labels = _read_training_labels(spark, data_dir, "toxic")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit(docs, labels, max_rows=max_rows)
    )
    n_clauses = size("toxicity.clauses").alias("n_clauses")
    return scored.select(*_prediction_columns(col("toxicity.score"), 0.7), n_clauses)
