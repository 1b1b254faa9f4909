import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from martwright.llm.bpe import load_tokenizer
from martwright.llm.corpus import BENCHMARK, DOCUMENTS
from martwright.sources.scratch import materialize
from martwright.sources.tables import create_local_df
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support import assert_rows, write_tables

BENCHMARK_ITEM = " ".join(prose("item", 30).replace(",", "").replace(".", "").split())


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, fitted_once
):
    languages = {doc_id: "bb" if doc_id >= 15 else "aa" for doc_id in range(30)}
    clean_texts = {
        doc_id: prose(doc_id, 1500 if doc_id == 0 else 120, lang)
        for doc_id, lang in languages.items()
    }
    # The email address is synthetic test data.
    dirty_texts = {
        40: "1234 5678",
        41: f"{clean_texts[0]} kata",
        42: clean_texts[1],
        43: f"{prose(43)} {BENCHMARK_ITEM} {prose(44)}",
        45: BENCHMARK_ITEM,
        46: f"{prose(46)} jo@mail.example",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": languages.get(doc_id)}
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    data_dir = write_tables(
        tmp_path, {DOCUMENTS: rows, BENCHMARK: [{"item_id": 1, "text": BENCHMARK_ITEM}]}
    )

    expected_texts = clean_texts | {
        43: f"{prose(43)} [REMOVED] {prose(44)}",
        46: f"{prose(46)} [EMAIL]",
    }
    tokenizer = Tokenizer.from_str(load_tokenizer())
    expected_ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in expected_texts.items()
    }
    result_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "token_ids")
    assert_rows(
        result_df,
        [
            (doc_id, np.array(token_ids, "<u4").tobytes())
            for doc_id, token_ids in expected_ids.items()
        ],
    )


def test_every_stage_handles_edge_cases_and_extra_columns(spark, tmp_path, fitted_once):
    data_dir = write_tables(
        tmp_path, {BENCHMARK: [{"item_id": 1, "text": BENCHMARK_ITEM}]}
    )
    texts = [*enumerate(EDGE_CASE_TEXTS), (None, prose(1)), *[(20, prose(2))] * 2]
    rows = [
        (doc_id, text, "aa" if doc_id is None else None, None, None, "extra")
        for doc_id, text in texts
    ]
    docs_df = materialize(
        create_local_df(spark, rows, f"{DOCUMENTS.ddl}, language string")
    )
    row_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        assert name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes
        row_counts[name] = len(result_df.collect())
    # Four texts have no letters. Three have no words and so form one duplicate cluster, and one row is an exact duplicate.
    assert list(row_counts.values()) == [len(rows) - 4, len(rows) - 3, *[len(rows)] * 3]


def test_empty_corpus_produces_no_tokens(spark, tmp_path, fitted_once):
    assert_rows(
        corpus_pipeline.run(
            spark, write_tables(tmp_path, {DOCUMENTS: [], BENCHMARK: []})
        ),
        [],
    )
