"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from its vocabulary, and a text is assigned
the language whose dictionary compresses it best. Texts are compressed block by block, because
back-references within a long text would otherwise mask the differences between dictionaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    pmod,
    struct,
    substr,
    xxhash64,
)

from martwright.llm.batches import LOWER_CASE, NON_ASCII, make_text_udf

UNDETERMINED = "und"

_BLOCK_BYTES = 2048
_PASSAGE_CHARS = 384
_COMPRESSION_LEVEL = 5
# zstandard leaves a block uncompressed if the savings are too small, which would tie all languages.
_COMPRESSIBLE_PADDING = bytes(64)
_LETTERS_ONLY = (
    np.where(LOWER_CASE | NON_ASCII, np.arange(256), ord(" "))
    .astype(np.uint8)
    .tobytes()
)
# The margin at which the score is 0.5.
_HALF_SCORE_MARGIN = 0.02

_RESULT_SCHEMA = "struct<lang string, margin double, score double, rejected boolean>"


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize to lowercase, single-spaced words, since case and punctuation are weak language signals."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [b" ".join(text.translate(_LETTERS_ONLY).split()) for text in lowered]


def train_dictionaries(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_passages: int = 256,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a compression dictionary per language, ignoring null languages and texts without letters.

    One passage is sampled from each document, at an offset derived from a hash of its text. The hash
    also assigns it to one of ``max_passages`` buckets, each of which keeps the lowest hash, so
    duplicates count once and the sample is independent of row order. Passages are capped at 384
    characters to bound dictionary size. Raises ``ValueError`` for more than ``max_languages`` languages.
    """
    training_docs = docs.select(col(lang).alias("lang"), col(text).alias("text"))
    training_docs = training_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    digest = xxhash64("text")
    start = (
        pmod(digest, greatest(length("text") - _PASSAGE_CHARS, lit(1))).cast("int") + 1
    )
    candidate = struct(
        digest, substr("text", start, lit(_PASSAGE_CHARS)).alias("passage")
    )
    sampled_rows = (
        training_docs.groupBy(
            "lang", pmod(F.hash(digest), lit(max_passages)).alias("slot")
        )
        .agg(F.min(candidate)["passage"].alias("passage"))
        .orderBy("lang", "slot")
        .take(max_languages * max_passages + 1)
    )
    by_language: dict[str, list[str]] = {}
    for row in sampled_rows:
        by_language.setdefault(row.lang, []).append(row.passage)
    if len(by_language) > max_languages:
        raise ValueError(f"{lang} has more than {max_languages} values")
    return {
        language: _build_vocabulary(passages)
        for language, passages in by_language.items()
    }


def _build_vocabulary(passages: list[str]) -> bytes:
    """Join the distinct words, with the most frequent last, where back-references are cheapest.

    Using whole passages would let boilerplate in one dictionary determine the predicted language.
    """
    counts = Counter(b" ".join(_normalize_texts(pa.array(passages))).split())
    return b" ".join(sorted(counts, key=lambda word: (counts[word], word)))


@dataclass
class _Classifier:
    dictionaries: Mapping[str, bytes]
    min_margin: float

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        dict_type = zstandard.DICT_TYPE_RAWCONTENT
        return {
            language: zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(content, dict_type)
            )
            for language, content in self.dictionaries.items()
        }

    def __call__(self, texts: pa.Array) -> list[tuple]:
        has_letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return [
            (
                self._classify(text)
                if has_letter and self.dictionaries
                else (UNDETERMINED, 0.0, 0.0, True)
            )
            for text, has_letter in zip(_normalize_texts(texts), has_letter_mask)
        ]

    def _classify(self, text: bytes) -> tuple:
        blocks = [
            b" %b %b" % (text[offset : offset + _BLOCK_BYTES], _COMPRESSIBLE_PADDING)
            for offset in range(0, len(text), _BLOCK_BYTES)
        ]
        (best_size, language), *others = sorted(
            (sum(len(compressor.compress(block)) for block in blocks), language)
            for language, compressor in self._compressors.items()
        )
        margin = 1 - best_size / others[0][0] if others else 1.0
        return (
            language,
            margin,
            margin / (margin + _HALF_SCORE_MARGIN),
            margin < self.min_margin,
        )


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add a struct column ``output`` with ``lang``, ``margin``, ``score`` and ``rejected``.

    ``margin`` is the best dictionary's relative reduction in compressed size over the second best,
    and ``score`` increases with it from 0 towards 1. Predictions below ``min_margin`` are rejected,
    though ``lang`` still holds the best guess; ties are broken by language name. If the text is null
    or has no letters, or there are no dictionaries, the result is ``und`` with score 0 and is rejected.
    """
    classify = make_text_udf(
        _Classifier(dict(dictionaries), min_margin), _RESULT_SCHEMA
    )
    return docs.withColumn(output, classify(text))
