"""Benchmark decontamination with a generalised suffix automaton over the words of the test items.

The automaton accepts every word n-gram of every item. Streaming a document through it gives the
length of the longest match ending at each word, in time linear in the document length regardless of
benchmark size. If the benchmark fits in one automaton, the corpus is scanned once with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from martwright.llm.batches import DIGITS, LOWER_CASE, NON_ASCII, Words, make_text_udf
from martwright.llm.corpus import temp_column_name
from martwright.llm.spans import count_covered_positions, replaced
from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize

# About 200,000 words per shard; the resulting automaton uses roughly 150 MB per task.
SHARD_CHARS = 1_200_000

_SPANS_SCHEMA = "array<struct<start int, end int>>"
_MATCH_SCHEMA = f"struct<n_words long, word_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}, item_ids array<string>>"


@dataclass(frozen=True)
class MatchThresholds:
    """A match counts once it has ``min_words`` words or covers ``min_item_share`` of its item."""

    min_words: int = 10
    min_item_share: float = 1.0

    def window(self, item_words: int) -> int:
        return max(1, min(self.min_words, math.ceil(self.min_item_share * item_words)))


def _extract_normalized_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and tokenize into runs of digits, letters and non-ASCII characters."""
    return Words.of(pc.ascii_lower(texts), LOWER_CASE | DIGITS | NON_ASCII)


class SuffixAutomaton:
    """A generalised suffix automaton that accepts every substring of the added sequences.

    Each state represents substrings with the same end positions. ``longest`` is the length of its
    longest substring, ``moves`` holds its transitions, and ``link`` is its suffix link: the state of
    the longest suffix that has more end positions.
    """

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]

    def add(self, symbols: Sequence[int]) -> None:
        last = 0
        for symbol in symbols:
            if symbol in self.moves[last]:
                last = self._exact_successor(last, symbol)
                continue
            state = last
            last = self._new_state({}, 0, self.longest[last] + 1)
            while state >= 0 and symbol not in self.moves[state]:
                self.moves[state][symbol] = last
                state = self.link[state]
            if state >= 0:
                self.link[last] = self._exact_successor(state, symbol)

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state reached on ``symbol``, cloning it if it also represents longer substrings."""
        target = self.moves[state][symbol]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._new_state(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def matches(
        self, symbols: Sequence[int], min_length: int, max_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) for matches of at least ``min_length``, capped at ``max_length``."""
        transitions = self.moves
        link = self.link
        longest = self.longest
        state = length = 0
        for end, symbol in enumerate(symbols, 1):
            while state and symbol not in transitions[state]:
                state = link[state]
                length = longest[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            if length > max_length:
                length = max_length
                if longest[link[state]] == max_length:
                    state = link[state]
            if length >= min_length:
                yield end, state, length


class BenchmarkMatcher:
    """Matches texts against a benchmark by mapping automaton states to the item windows they complete."""

    def __init__(
        self,
        item_ids: Sequence[str | None],
        texts: pa.Array,
        thresholds: MatchThresholds,
    ) -> None:
        words = _extract_normalized_words(texts)
        vocabulary, codes = words.coded()
        self.symbols = {
            word: symbol for symbol, word in enumerate(vocabulary.to_pylist())
        }
        items = [
            codes[start:end].tolist()
            for start, end in zip(words.first, words.first[1:])
        ]
        self.automaton = SuffixAutomaton()
        for item in items:
            self.automaton.add(item)

        self.windows: dict[int, dict[int, list[str | None]]] = {}
        for item_id, item in zip(item_ids, items):
            width = thresholds.window(len(item))
            for state in {
                state for _, state, _ in self.automaton.matches(item, width, width)
            }:
                self.windows.setdefault(state, {}).setdefault(width, []).append(item_id)
        widths = [thresholds.window(len(item)) for item in items if item] or [1]
        self.narrowest = min(widths)
        self.widest = max(widths)

    def _windows_in(self, symbols: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, width) for every occurrence of a window."""
        for end, state, length in self.automaton.matches(
            symbols, self.narrowest, self.widest
        ):
            while state:
                for width in self.windows.get(state, ()):
                    if width <= length:
                        yield end, state, width
                state = self.automaton.link[state]

    def _known_runs(
        self, words: Words, symbols: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start, end) for each segment long enough to contain a window.

        Out-of-vocabulary words reset the automaton, so texts can be split there and short segments skipped.
        """
        oov_indices = np.flatnonzero(symbols < 0)
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[np.concatenate([words.first, oov_indices, oov_indices + 1])] = True
        boundaries = np.flatnonzero(is_boundary)
        candidates = np.flatnonzero(np.diff(boundaries) >= self.narrowest)
        text_indices = (
            np.searchsorted(words.first, boundaries[candidates], side="right") - 1
        )
        return zip(
            text_indices.tolist(),
            boundaries[candidates].tolist(),
            boundaries[candidates + 1].tolist(),
        )

    def __call__(self, texts: pa.Array) -> list[dict]:
        words = _extract_normalized_words(texts)
        vocabulary, codes = words.coded()
        symbols = np.array(
            [self.symbols.get(word, -1) for word in vocabulary.to_pylist()], int
        )[codes]
        matches = [([], set()) for _ in range(len(texts))]
        for text_index, segment_start, segment_end in self._known_runs(words, symbols):
            word_spans, windows = matches[text_index]
            for end, state, width in self._windows_in(
                symbols[segment_start:segment_end].tolist()
            ):
                windows.add((state, width))
                start = segment_start + end - width
                while word_spans and start <= word_spans[-1][1]:
                    start = min(start, word_spans.pop()[0])
                word_spans.append((start, segment_start + end))
        return [
            self._report(words, text_index, *match)
            for text_index, match in enumerate(matches)
        ]

    def _report(
        self, words: Words, text_index: int, word_spans: list, windows: set
    ) -> dict:
        word_start, word_end = words.first[text_index : text_index + 2].tolist()
        spans = []
        byte_offset = words.text_starts[text_index]
        char_offset = 0
        for start, end in word_spans:
            bounds = []
            for bound in (words.starts[start], words.ends[end - 1]):
                char_offset += len(words.data[byte_offset:bound].tobytes().decode())
                byte_offset = bound
                bounds.append(char_offset)
            spans.append(tuple(bounds))
        item_ids = {
            item_id
            for state, width in windows
            for item_id in self.windows[state][width]
        }
        return {
            "n_words": word_end - word_start,
            "word_spans": [
                (start - word_start, end - word_start) for start, end in word_spans
            ],
            "spans": spans,
            "item_ids": sorted(item_ids - {None}),
        }


def _build_matchers(
    benchmark: DataFrame, thresholds: MatchThresholds, shard_chars: int
) -> Iterator[BenchmarkMatcher]:
    """Yield one matcher per shard of about ``shard_chars``, sizing the benchmark before collecting it."""
    items = benchmark.selectExpr("CAST(item_id AS string) AS item_id", "text").dropna(
        subset="text"
    )
    items = items.distinct()
    n_shards = max(
        1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / shard_chars)
    )
    for shard in range(n_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        ).toArrow()
        yield BenchmarkMatcher(
            shard_items["item_id"].to_pylist(),
            shard_items["text"].combine_chunks(),
            thresholds,
        )


def _find_matches_by_text(
    docs: DataFrame, text: str, matcher: BenchmarkMatcher
) -> DataFrame:
    """Scan the corpus once and materialize results for the few matching texts, keyed by ``digest``."""
    matches = make_text_udf(matcher, _MATCH_SCHEMA)(text).alias("found")
    scanned = docs.select(sha2(text, 256).alias("digest"), matches)
    return materialize(scanned.filter("size(found.spans) > 0"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    text: str = "text",
    output: str = "contamination",
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """Add a struct column ``output`` with ``n_words``, ``n_hit``, ``spans`` and sorted ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``n_hit`` counts the words in matches that
    meet ``thresholds``; ``spans`` cover those words, use code point offsets and may overlap. Null texts
    and items have no words. Items with a null id still match but are not listed, and ids are
    deduplicated. To bound memory use, a benchmark larger than ``shard_chars`` characters is matched in
    several passes, with the same result.
    """
    matches_col = temp_column_name()
    digest_col = temp_column_name()
    extra_matches_col = temp_column_name()
    matchers = _build_matchers(benchmark, thresholds, shard_chars)
    matched = docs.withColumn(
        matches_col, array(make_text_udf(next(matchers), _MATCH_SCHEMA)(text))
    )
    if shard_matches := [
        _find_matches_by_text(docs, text, matcher) for matcher in matchers
    ]:
        extra_matches = (
            reduce(DataFrame.union, shard_matches)
            .groupBy("digest")
            .agg(collect_set("found"))
        )
        matched = matched.withColumn(digest_col, sha2(text, 256))
        matched = skew_join(
            matched,
            extra_matches.toDF(digest_col, extra_matches_col),
            [digest_col],
            "left",
        )
        matched = matched.withColumn(
            matches_col, coalesce(concat(matches_col, extra_matches_col), matches_col)
        )
    matches = col(matches_col)
    result = struct(
        matches[0]["n_words"].alias("n_words"),
        count_covered_positions(flatten(matches["word_spans"])).alias("n_hit"),
        flatten(matches["spans"]).alias("spans"),
        sort_array(array_distinct(flatten(matches["item_ids"]))).alias("item_ids"),
    )
    return matched.withColumn(output, result).drop(
        matches_col, digest_col, extra_matches_col
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    max_overlap_ratio: float = 0.5,
    marker: str = "[REMOVED]",
    text: str = "text",
) -> DataFrame:
    """Remove benchmark passages and drop documents whose word overlap exceeds ``max_overlap_ratio``.

    Each passage is replaced with ``marker`` so that the surrounding words cannot form a new match.
    Texts without matches (including nulls) and all other columns are unchanged.
    """
    contamination_col = temp_column_name()
    contamination = col(contamination_col)
    return (
        find_contamination(docs, benchmark, thresholds, text, contamination_col)
        .filter(contamination["n_hit"] <= max_overlap_ratio * contamination["n_words"])
        .withColumn(
            text, replaced(col(text), contamination["spans"], lambda _: lit(marker))
        )
        .drop(contamination_col)
    )
