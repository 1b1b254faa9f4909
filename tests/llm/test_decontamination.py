import random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from martwright.llm.corpus import BENCHMARK
from martwright.llm.decontamination import (
    BenchmarkMatcher,
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from martwright.sources.tables import create_local_df
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_by_doc_id, prose
from tests.support import assert_rows

TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from("aAbé"), max_size=25).map(" ".join),
    max_size=6,
)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS, TEXTS, strategies.integers(1, 10), strategies.sampled_from([0.5, 1.0]))
def test_automaton_matches_brute_force_ngram_lookup(items, texts, min_words, fraction):
    thresholds = MatchThresholds(min_words, fraction)
    matcher = BenchmarkMatcher(
        list(map(str, range(len(items)))), pa.array(items, pa.string()), thresholds
    )
    ngrams = plain.build_benchmark_ngrams(enumerate(items), thresholds.window)
    for text, result in zip(texts, matcher(pa.array(texts, pa.string())), strict=True):
        n_hit = sum(end - start for start, end in result["word_spans"])
        assert (result["n_words"], n_hit, result["item_ids"]) == plain.overlap(
            text, ngrams
        )


@pytest.mark.parametrize("shard_chars", [10**6, 200])
def test_handles_edge_cases_with_single_or_multiple_shards(spark, shard_chars):
    rng = random.Random(4)
    items = [(n, " ".join(rng.choices("ab", k=18))) for n in range(12)]
    items += [(None, "two words"), (2, "X"), (2, "X"), (20, None), (21, "?!")]
    texts = [*EDGE_CASE_TEXTS, *(", ".join(rng.choices("aB", k=60)) for _ in range(40))]
    benchmark_df = create_local_df(spark, items, BENCHMARK.ddl)
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, shard_chars=shard_chars
    )
    ngrams = plain.build_benchmark_ngrams(items)
    for text, row in zip(
        texts, collect_by_doc_id(result_df, "contamination"), strict=True
    ):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == plain.overlap(
            text, ngrams
        )


def test_redacts_matches_and_drops_heavily_contaminated_documents(spark):
    item = "One two three four five six seven eight nine ten eleven"
    clean_text = prose(1)
    texts = [
        f"😀 é {item.upper()}! {clean_text} {item}",
        f"See: {item}",
        clean_text,
        None,
        item[:-11],
    ]
    result_df = decontaminate(
        documents(spark, texts), create_local_df(spark, [(1, item)], BENCHMARK.ddl)
    )
    assert_rows(
        result_df,
        [
            (0, f"😀 é [REMOVED]! {clean_text} [REMOVED]"),
            (2, clean_text),
            (3, None),
            (4, texts[4]),
        ],
    )
