"""A fixed-size, array-backed cache of token ids for words and other short pieces of text.

A Python dict needs about 170 bytes per entry and one call per lookup. An entry here takes 32 bytes
(48 with more than 65,535 token ids), and lookups are vectorized over a whole batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from martwright.llm.batches import mixed, lengths_to_offsets, to_utf8_buffer

TOKEN_ID = np.dtype("<u4")

_MAX_BYTES = 16
_MAX_IDS = 8
_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class TokenCache:
    """A two-way set-associative cache: each hash bucket holds its two most recently inserted pieces.

    Entries store the full key, so hash collisions cannot cause false hits. Pieces must be non-empty
    UTF-8; those longer than 16 bytes or 8 tokens are not cached.
    """

    def __init__(self, highest_id: int, size_bytes: int = 48 << 20) -> None:
        # Store each id plus one, reserving 0 for padding.
        ids_field = ("ids", np.min_scalar_type(highest_id + 1), _MAX_IDS)
        row_dtype = np.dtype([("head", np.uint64), ("tail", np.uint64), ids_field])
        self._pairs = max(1, size_bytes // (2 * row_dtype.itemsize))
        self._rows = np.zeros(2 * self._pairs, row_dtype)

    def _placed(self, pieces: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each piece's bucket start, its two 8-byte key halves, and whether it fits in the key."""
        data, offsets = to_utf8_buffer(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # 0xFF never occurs in UTF-8, so inverted bytes cannot be confused with zero padding.
        inverted = np.pad(~data, (0, _MAX_BYTES))
        uint64_windows = np.ndarray(len(data) + 8, "<u8", inverted, strides=(1,))
        heads = uint64_windows[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
        tails = uint64_windows[starts + 8] & _PREFIX_MASKS.take(
            lengths - 8, mode="clip"
        )
        bucket_starts = 2 * (mixed(heads, tails) % np.uint64(self._pairs)).view(
            np.int64
        )
        return bucket_starts, heads, tails, lengths <= _MAX_BYTES

    def recall(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as a binary value, or null on a cache miss."""
        bucket_starts, heads, tails, fits_key = self._placed(pieces)
        rows = self._rows.take(bucket_starts)
        first_slot_misses = np.flatnonzero(
            (rows["head"] != heads) | (rows["tail"] != tails)
        )
        rows[first_slot_misses] = self._rows.take(bucket_starts[first_slot_misses] + 1)
        is_hit = fits_key & (rows["head"] == heads) & (rows["tail"] == tails)
        stored_ids = rows["ids"].ravel()
        has_id = stored_ids != 0
        offsets = (
            lengths_to_offsets(np.bitwise_count(has_id.view(np.uint64)))
            * TOKEN_ID.itemsize
        )
        ids = (stored_ids.compress(has_id) - 1).astype(TOKEN_ID)
        buffers = np.packbits(is_hit, bitorder="little"), offsets, ids
        return pa.Array.from_buffers(
            pa.large_binary(), len(pieces), list(map(pa.py_buffer, buffers))
        )

    def remember(self, pieces: pa.Array, token_ids: pa.Array) -> None:
        """Cache each piece's binary ``token_ids``, evicting the older entry in its bucket."""
        bucket_starts, heads, tails, fits_key = self._placed(pieces)
        data, offsets = to_utf8_buffer(token_ids)
        starts = offsets // TOKEN_ID.itemsize
        counts = np.diff(offsets) // TOKEN_ID.itemsize
        cacheable = np.flatnonzero(fits_key & (counts <= _MAX_IDS))
        bucket_starts, first_per_bucket = np.unique(
            bucket_starts[cacheable], return_index=True
        )
        selected = cacheable[first_per_bucket]

        rows = np.zeros(len(selected), self._rows.dtype)
        rows["head"], rows["tail"] = heads[selected], tails[selected]
        row_indices, positions = np.nonzero(
            np.arange(_MAX_IDS) < counts[selected, None]
        )
        rows["ids"][row_indices, positions] = (
            data.view(TOKEN_ID)[starts[selected][row_indices] + positions] + 1
        )
        self._rows[bucket_starts + 1] = self._rows.take(bucket_starts)
        self._rows[bucket_starts] = rows
