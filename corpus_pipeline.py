"""Corpus preparation pipeline, from raw documents to token IDs.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages but the last preserve the input columns, including extra ones. Empty input gives empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from martwright.llm import bpe, decontamination, language, pii, simhash
from martwright.llm.corpus import BENCHMARK, DOCUMENTS, held_out, temp_column_name
from martwright.llm.pii_examples import generate_synthetic_sentences
from martwright.session import build_session
from martwright.sources.scratch import materialize


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no identifiable language, including null texts and texts without letters.

    ``lang`` is only used as a training label, so a document with a null ``lang`` can be kept. If
    there are no labelled training documents, no language can be identified and all rows are dropped.
    """
    dictionaries = language.train_dictionaries(docs.filter(~held_out()))
    result_col = temp_column_name()
    identified_df = language.identify_language(docs, dictionaries, output=result_col)
    return identified_df.filter(~col(result_col)["rejected"]).drop(result_col)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest ID per group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=3, grids=simhash.PopcountGrids(3)
    )


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Null texts stay null."""
    return _with_char_count(
        decontamination.decontaminate(docs, BENCHMARK.read(spark, sf_dir))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and null texts stay null."""
    return _with_char_count(
        pii.redact_pii(docs, pii.fit(generate_synthetic_sentences(spark)))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (little-endian 32-bit integers). Null texts have no tokens."""
    return bpe.encode(docs, bpe.load_tokenizer())


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents, materializing each result as Parquet for the next stage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(output_dir)
