import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from martwright.llm import bpe
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_final_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t'.,!s1Éßİ\u0301\u00a0\u3000\x1c😀Σ",
    "  ",
    "'ll",
    "ing",
    " the",
    "<|endoftext|>",
    "\u1100\u1161",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request):
    return bpe.load_tokenizer(request.param)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def codec(definition):
    return bpe.CachingTokenizer(definition)


def unpack_token_ids(token_ids):
    return np.frombuffer(token_ids, "<u4").tolist()


@settings(deadline=None, database=None, max_examples=300)
@given(
    strategies.lists(
        strategies.sampled_from(EDGE_CASE_FRAGMENTS), min_size=30, max_size=120
    ).map("".join)
)
def test_stitched_chunks_match_full_text_encoding_for_any_boundaries(
    library, codec, text
):
    (chunks,) = bpe.split_into_chunks(pa.array([text]), mean_bytes=4)
    stitched = codec.stitch(chunks, dict(zip(chunks, codec.encode(chunks))))
    assert (
        unpack_token_ids(stitched) == library.encode(text, add_special_tokens=False).ids
    )


def test_chunk_boundaries_are_shift_invariant():
    passage = prose(1, 3000)
    original, shifted = bpe.split_into_chunks(
        pa.array([passage, f"{prose(2, 7)} {passage} end"]), 256
    )
    assert len(original) > 30 and original[1:-1] == [
        chunk for chunk in shifted if chunk in original[1:-1]
    ]


def test_encode_and_decode_match_reference_tokenizer(spark, definition, library):
    shared_text = prose(0, 400, "cc")
    texts = [
        *EDGE_CASE_TEXTS,
        shared_text,
        shared_text,
        *(f"{prose(n, 50)} {shared_text} {prose(-n, 50)}" for n in range(1, 9)),
    ]
    encoded_df = bpe.encode(
        documents(spark, texts), definition, mean_chunk_bytes=64, with_decoded=True
    )
    rows = sorted(
        encoded_df.withColumn(
            "again", bpe.decode(col("token_ids"), definition)
        ).collect()
    )
    for text, row in zip(texts, rows, strict=True):
        expected_ids = library.encode(text or "", add_special_tokens=False).ids
        assert (unpack_token_ids(row.token_ids), row.n_tokens) == (
            expected_ids,
            len(expected_ids),
        )
        assert (
            row.decoded
            == row.again
            == library.decode(expected_ids, skip_special_tokens=False)
        )
        assert (row.n_shared_chunks > 10) == (shared_text in (text or ""))


def test_texts_are_shuffled_only_once(spark, request):
    request.getfixturevalue("settings")({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    encoded_df = bpe.encode(documents(spark, [prose(1, 900)] * 2), bpe.load_tokenizer())
    assert get_final_plan(encoded_df).count("ArrowEvalPython") == 1


def test_rejects_tokenizer_that_can_merge_across_words(spark):
    definition = json.dumps(json.loads(bpe.load_tokenizer()) | {"pre_tokenizer": None})
    with pytest.raises(ValueError, match="before each word"):
        bpe.encode(documents(spark, []), definition)
