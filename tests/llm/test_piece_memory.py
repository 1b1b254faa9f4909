import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from martwright.llm.piece_memory import TOKEN_ID, TokenCache


def binary(values):
    return pa.array(values, pa.large_binary())


def packed(ids):
    return np.array(ids, TOKEN_ID).tobytes()


@pytest.mark.parametrize("highest_id", [255, 65_534, 65_535, 200_000])
def test_caches_only_entries_within_size_limits(highest_id):
    cacheable = {
        b"a": [0],
        b"a\x00": [highest_id, 0],
        b" ": [],
        b"x" * 16: [highest_id] * 8,
    }
    oversized = {b"x" * 17: [1], b"many": [1] * 9}
    cache = TokenCache(highest_id)
    cache.remember(
        binary([*cacheable, *oversized]),
        binary(map(packed, (cacheable | oversized).values())),
    )
    cached = cache.recall(
        binary([*cacheable, *oversized, b"\x00", b"x" * 15, b"a\x00\x00"])
    )
    assert cached.to_pylist() == [*map(packed, cacheable.values()), *[None] * 5]


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.text("a\x00é", min_size=1, max_size=12))
    )
)
def test_cache_eviction_never_returns_wrong_token_ids(batches):
    cache = TokenCache(highest_id=50_000, size_bytes=128)
    ids_by_key = {}
    for keys in batches:
        values = [
            ids_by_key.setdefault(key, packed([len(ids_by_key)] * (len(key) % 10)))
            for key in keys
        ]
        cache.remember(binary(keys), binary(values))
        cached = cache.recall(binary(list(ids_by_key))).to_pylist()
        assert all(
            actual in (None, expected)
            for actual, expected in zip(cached, ids_by_key.values(), strict=True)
        )
