"""Password strength estimation, in bits, by minimum-cost segmentation into patterns.

Dictionary words, dates, repeats and keyboard walks are matched, each costing the logarithm of the
number of guesses it takes. Dynamic programming finds the minimum-cost segmentation of the whole
value, with a brute-force cost for each unmatched character (after Wheeler, USENIX Security 2016).
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, product
from math import comb, inf, log2
from typing import NamedTuple

# Common passwords and placeholder words, most likely first.
COMMON_PASSWORDS = """
    password 123456 qwerty admin welcome letmein secret changeme default example test login master
    abc123 iloveyou monkey dragon football baseball sunshine princess shadow superman trustno1 hunter
    root user guest pass token key api your my here none null true false todo redacted placeholder
    sample dummy string value change me insert enter required optional invalid incorrect expired
""".split()

# The four rows of a US keyboard layout, unshifted and shifted.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")

# Maps leetspeak characters back to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("@4301!$57", "aaeoiisst")

# Characters that separate the words of a phrase or enclose a placeholder.
SEPARATORS = " _-.<>[]{}"
_SEPARATOR_BITS = 2

_KEY_POSITIONS = {
    key: (row, column)
    for rows in (KEYBOARD_ROWS, SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_AND_MONTH = f"(?:{_DAY}[-/._]?{_MONTH}|{_MONTH}[-/._]?{_DAY})"
# Date formats, each paired with the number of dates it can represent.
_DATES = (
    (re.compile(f"(?=({_YEAR}))"), 200),
    (re.compile(f"(?=({_DAY_AND_MONTH}[-/._]?[0-9]{{2}}))"), 2 * 366 * 100),
    (re.compile(f"(?=({_DAY_AND_MONTH}[-/._]?{_YEAR}))"), 2 * 366 * 200),
    (re.compile(f"(?=({_YEAR}[-/._]?{_MONTH}[-/._]?{_DAY}))"), 366 * 200),
)
_REPEAT = re.compile(r"(.{1,32}?)\1+", re.DOTALL)
# Character classes and their sizes. Brute force searches every class that a value uses.
_ALPHABETS = (("[0-9]", 10), ("[a-z]", 26), ("[A-Z]", 26), ("[^0-9A-Za-z]", 33))
# Per-match cost of encoding which of the five pattern types comes next.
MATCH_PENALTY_BITS = log2(5)


class PatternMatch(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


def bits_per_character(value: str) -> float:
    return log2(
        sum(size for char_class, size in _ALPHABETS if re.search(char_class, value))
        or 1
    )


class PasswordStrengthModel:
    """Estimates strength using ``COMMON_PASSWORDS`` followed by lowercase ``words``, most likely first."""

    def __init__(self, words: Iterable[str] = ()) -> None:
        ranked_words = dict.fromkeys(chain(COMMON_PASSWORDS, words))
        self._ranks = {word: rank for rank, word in enumerate(ranked_words, 2)}
        self._lengths = sorted(set(map(len, ranked_words)))

    def bits(self, value: str) -> float:
        return sum(match.bits + MATCH_PENALTY_BITS for match in self.cheapest(value))

    def cheapest(self, value: str) -> list[PatternMatch]:
        """Return the minimum-cost segmentation of ``value``, counting ``MATCH_PENALTY_BITS`` per match."""
        matches_by_end = defaultdict(list)
        for match in self.pieces(value):
            matches_by_end[match.end].append(match)
        char_bits = bits_per_character(value)
        cost = [0.0]
        backpointers = [None]
        run_start = 0
        min_base_cost = inf
        for end in range(1, len(value) + 1):
            # Brute force has a constant per-character cost, so only the best start so far is needed.
            if (base_cost := cost[end - 1] - char_bits * (end - 1)) < min_base_cost:
                run_start, min_base_cost = end - 1, base_cost
            brute_force = PatternMatch(
                "brute_force", run_start, end, char_bits * (end - run_start)
            )
            best = min(
                [*matches_by_end[end], brute_force],
                key=lambda match: cost[match.start] + match.bits,
            )
            cost.append(cost[best.start] + best.bits + MATCH_PENALTY_BITS)
            backpointers.append(best)
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return segments[::-1]

    def pieces(self, value: str) -> Iterator[PatternMatch]:
        """Yield every word, date, repeat and keyboard walk in ``value``. Matches may overlap."""
        return chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[PatternMatch]:
        lowered = "".join(character.lower()[0] for character in value)
        for variant, leet_bits in {
            lowered.translate(LEET_SUBSTITUTIONS): 1,
            lowered: 0,
        }.items():
            for length in self._lengths:
                for start in range(len(value) - length + 1):
                    if rank := self._ranks.get(variant[start : start + length]):
                        bits = (
                            log2(rank)
                            + leet_bits
                            + _case_bits(value[start : start + length])
                        )
                        yield from _iter_separator_variants(
                            value, PatternMatch("word", start, start + length, bits)
                        )

    def _repeats(self, value: str) -> Iterator[PatternMatch]:
        for repeat in _REPEAT.finditer(value):
            unit = repeat[1]
            unit_bits = (
                self.bits(unit) - MATCH_PENALTY_BITS
                if len(unit) > 1
                else bits_per_character(value)
            )
            yield PatternMatch(
                "repeat", *repeat.span(), unit_bits + log2(len(repeat[0]) / len(unit))
            )


def _iter_separator_variants(value: str, match: PatternMatch) -> Iterator[PatternMatch]:
    """Yield the word match with and without adjacent separators, adding ``_SEPARATOR_BITS`` for each."""
    has_leading = match.start > 0 and value[match.start - 1] in SEPARATORS
    has_trailing = match.end < len(value) and value[match.end] in SEPARATORS
    for left, right in product(range(1 + has_leading), range(1 + has_trailing)):
        bits = match.bits + _SEPARATOR_BITS * (left + right)
        yield PatternMatch("word", match.start - left, match.end + right, bits)


def _case_bits(word: str) -> float:
    n_upper = sum(map(str.isupper, word))
    if not n_upper:
        return 0
    return 1 if word.isupper() or word.istitle() else 1 + log2(comb(len(word), n_upper))


def _match_dates(value: str) -> Iterator[PatternMatch]:
    for pattern, n_dates in _DATES:
        for match in pattern.finditer(value):
            yield PatternMatch(
                "date",
                *match.span(1),
                log2(n_dates if match[1].isdigit() else 4 * n_dates),
            )


def _match_keyboard_walks(value: str) -> Iterator[PatternMatch]:
    """Yield walks of three or more adjacent keys, scored by starting key, length and number of turns."""
    start, turns, direction = 0, 0, None
    for i in range(1, len(value)):
        current = _KEY_POSITIONS.get(value[i])
        previous = _KEY_POSITIONS.get(value[i - 1])
        step = (
            current
            and previous
            and (current[0] - previous[0], current[1] - previous[1])
        )
        if step not in _ADJACENT_KEY_OFFSETS:
            start, turns, direction = i, 0, None
            continue
        turns = turns + (step != direction)
        direction = step
        if (length := i + 1 - start) >= 3:
            bits = log2(len(_KEY_POSITIONS) * length) + turns * log2(
                len(_ADJACENT_KEY_OFFSETS)
            )
            yield PatternMatch("keyboard_walk", start, i + 1, bits)
