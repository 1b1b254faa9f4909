"""All keys and passwords in this module are synthetic test data."""

import random
from functools import cache

import pytest
from hypothesis import given, settings, strategies
from martwright.llm.guessing import (
    MATCH_PENALTY_BITS,
    PasswordStrengthModel,
    bits_per_character,
)

MODEL = PasswordStrengthModel(["summer", "horse"])


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("Summer2019", ["word", "date"]),
        ("24.12.1987horse", ["date", "word"]),
        ("xkxkxkxkxk", ["repeat"]),
        ("zxcvbnm,./", ["keyboard_walk"]),
        ("horseR7#q!dfghjkl", ["word", "brute_force", "keyboard_walk"]),
        ("", []),
    ],
)
def test_segments_passwords_into_expected_patterns(value, patterns):
    assert [match.pattern for match in MODEL.cheapest(value)] == patterns


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sampled_from(["pass", "word", "1999", "asdf", "aa", "Q", "7", "İ"]),
        max_size=6,
    )
)
def test_finds_minimum_cost_segmentation(parts):
    password = "".join(parts)
    matches = list(MODEL.pieces(password))
    char_bits = bits_per_character(password)

    @cache
    def compute_min_bits(start):
        candidates = [
            (end, char_bits * (end - start))
            for end in range(start + 1, len(password) + 1)
        ]
        candidates += [
            (match.end, match.bits) for match in matches if match.start == start
        ]
        return min(
            (
                bits + MATCH_PENALTY_BITS + compute_min_bits(end)
                for end, bits in candidates
            ),
            default=0,
        )

    assert MODEL.bits(password) == pytest.approx(compute_min_bits(0))
