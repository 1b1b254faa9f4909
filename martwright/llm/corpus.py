"""Corpus table definitions and the training/held-out split."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from martwright.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")


def held_out(key_col: str = "doc_id") -> Column:
    """Check whether a row is in the third of the corpus held out from classifier training."""
    return (crc32(col(key_col).cast("string")) % 3).eqNullSafe(1)


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample up to ``max_rows`` training examples (``text``, ``label``) by key hash.

    Only labels 0 and 1 are used, and keys with both are excluded. Duplicate keys give one example.
    The label sample is bounded in size, so it is broadcast to avoid shuffling the corpus.
    """
    keyed_labels_df = labels.select(
        col(key_col).alias("key"), col(label_col).cast("int").alias("label")
    )
    sampled_labels_df = (
        keyed_labels_df.filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .orderBy(xxhash64("key"), "key")
        .limit(max_rows)
    )
    texts_df = docs.select(
        col(key_col).alias("key"), coalesce(text_col, lit("")).alias("text")
    )
    examples_df = texts_df.join(broadcast(sampled_labels_df), "key")
    return (
        examples_df.groupBy("key", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
