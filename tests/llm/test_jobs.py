"""End-to-end corpus job tests covering reference implementations, held-out accuracy and edge cases."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

from martwright.llm import (
    bpe,
    jobs,
    language,
    toxicity,
)
from martwright.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from martwright.llm.duckdb_sql import BENCHMARK_OVERLAP
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support import assert_matches_sql, assert_rows, read_rows, write_tables

JOBS = [
    jobs.secret_scan,
    jobs.near_duplicates,
    jobs.quality_verdicts,
    jobs.token_digests,
    jobs.quality_scores,
    jobs.url_verdicts,
    jobs.personal_data_scan,
    jobs.benchmark_overlap,
    jobs.language_predictions,
    jobs.toxicity_scores,
]


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, DOCUMENTS)}


def compute_accuracy(rows, data_dir, table, label_col, prediction_col, only=None):
    """Return the accuracy over rows present in ``table``, restricted to the label ``only`` if given."""
    labels = {
        row["doc_id"]: row[label_col]
        for row in read_rows(data_dir, table)
        if only in (None, row[label_col])
    }
    return np.mean(
        [
            row[prediction_col] == labels[row.doc_id]
            for row in rows
            if row.doc_id in labels
        ]
    )


@pytest.mark.parametrize(
    ("job", "search", "kinds"),
    [
        (jobs.secret_scan, plain.secret_spans, ["assign", "access", "hex"]),
        (
            jobs.personal_data_scan,
            plain.personal_spans,
            ["email", "ip", "card", "phone"],
        ),
    ],
    ids=["secrets", "personal"],
)
def test_span_reports(spark, sample_dir, texts, fitted_once, job, search, kinds):
    rows_by_id = {row[0]: row for row in job(spark, sample_dir).collect()}
    assert rows_by_id.keys() == texts.keys()
    for doc_id, row in rows_by_id.items():
        spans = search(texts[doc_id])
        assert [row[f"n_{kind}"] for kind in kinds] == [
            [span[0] for span in spans].count(k) for k in kinds
        ]
        assert row.base_sha256 == plain.sha256(plain.format_spans(spans))
        assert (
            set(plain.format_spans(spans).split(",")) <= set(row.spans.split(","))
            or not spans
        )


def test_near_duplicates(spark, sample_dir, texts):
    fingerprints = {doc_id: plain.fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in plain.cluster_fingerprints(fingerprints).items()
    ]
    assert_rows(jobs.near_duplicates(spark, sample_dir), expected)


def test_quality_verdicts(spark, sample_dir, texts):
    rows = jobs.quality_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: plain.text_counts(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 20 or 100 * row[5] > 30 * row.n_words)
        for row in rows
    )
    base_passed_rows = [row for row in rows if not row.base_failed]
    assert (
        compute_accuracy(
            base_passed_rows, sample_dir, LABELS, "quality", "kept", only=1
        )
        >= 0.95
    )
    assert (
        compute_accuracy(
            base_passed_rows, sample_dir, LABELS, "quality", "kept", only=0
        )
        >= 0.5
    )


def test_token_digests(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_str(bpe.load_tokenizer())
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = map(
            plain.sha256, (np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False))
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(jobs.token_digests(spark, sample_dir).drop("n_shared_chunks"), expected)


def test_url_verdicts(spark, sample_dir):
    rows_by_id = {
        row.page_id: row for row in jobs.url_verdicts(spark, sample_dir).collect()
    }
    for page in read_rows(sample_dir, PAGES):
        *expected, verdict = plain.match_url_rules(page["url"], jobs.URL_RULES)
        row = rows_by_id[page["page_id"]]
        assert list(row[1:4]) == expected and row.verdict == (
            verdict or ("block" if row.mined_rule else "allow")
        )
    assert any(row.mined_rule and not row.rule for row in rows_by_id.values())


def test_benchmark_overlap(spark, sample_dir, texts):
    ngrams = plain.build_benchmark_ngrams(
        row.values() for row in read_rows(sample_dir, BENCHMARK)
    )
    expected = []
    for doc_id, text in texts.items():
        n_words, n_hit, item_ids = plain.overlap(text, ngrams)
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                plain.sha256(",".join(item_ids)),
                n_hit > 0,
            )
        )
    result_df = jobs.benchmark_overlap(spark, sample_dir)
    assert_rows(result_df, expected)
    assert_matches_sql(result_df, sample_dir, BENCHMARK_OVERLAP)


@pytest.mark.parametrize(
    ("job", "table", "truth", "predicted", "least"),
    [
        (jobs.quality_scores, LABELS, "quality", "predicted", {0: 0.9, 1: 0.98}),
        (jobs.toxicity_scores, LABELS, "toxic", "predicted", {0: 0.98, 1: 0.8}),
        (jobs.language_predictions, DOCUMENTS, "lang", "lang_pred", {None: 0.98}),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_accuracy(spark, data_root, job, table, truth, predicted, least):
    data_dir = str(data_root / "sf0.1")
    held_out_rows = [row for row in job(spark, data_dir).collect() if row.held_out]
    for label, min_accuracy in least.items():
        assert (
            compute_accuracy(held_out_rows, data_dir, table, truth, predicted, label)
            >= min_accuracy
        )


@pytest.mark.parametrize("size", ["odd", "empty"])
def test_every_job_returns_one_row_per_input_row(spark, tmp_path, fitted_once, size):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(1)),
        (None, None),
        *[(20, prose(2))] * 2,
        (20, prose(3)),
    ]
    rows = rows if size == "odd" else []
    tables = {
        DOCUMENTS: [
            {"doc_id": key, "text": text, "lang": "aa" if key else None}
            for key, text in rows
        ],
        LABELS: [
            {"doc_id": key, "quality": key and 1, "toxic": key and key % 2}
            for key, _ in rows
        ],
        BENCHMARK: [{"item_id": key, "text": text} for key, text in rows],
        PAGES: [
            {"page_id": key, "url": text and f"http://{text}"} for key, text in rows
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda job: job(spark, data_dir).toArrow(), JOBS))
    for job, result in zip(JOBS, results):
        assert sorted(result[0].to_pylist(), key=str) == sorted(
            (key for key, _ in rows), key=str
        ), job
        nullable_cols = {
            "doc_id",
            "page_id",
            "component_id",
            "rule",
            "mined_rule",
            "confidence",
            "max_guess_bits",
        }
        assert not any(
            result[name].null_count for name in set(result.column_names) - nullable_cols
        ), job
