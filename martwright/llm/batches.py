"""Helpers for running text UDFs on size-bounded Arrow batches and splitting batches into words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays take about 40x the text size, so this keeps a task well under 100 MB.
SLICE_BYTES = 1 << 20

# Odd hash constants with pseudorandom bits; the first is 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def make_text_udf(
    batch_fn: Callable, return_ddl: str, filtered: bool = True
) -> Callable[[Column | str], Column]:
    """Create a UDF from ``batch_fn``, which maps an Arrow array of texts to their results.

    ``batch_fn`` never receives nulls, and gets about ``SLICE_BYTES`` of whole texts per call. Set
    ``filtered`` if rows may be filtered on the result. This marks the UDF non-deterministic, as
    Spark would otherwise push the filter down and evaluate the UDF twice.
    """
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_slices(batch):
                yield pa.array(batch_fn(texts), arrow_type)

    udf = arrow_udf(process_batches, result_type)
    if filtered:
        udf = udf.asNondeterministic()
    return lambda text: udf(coalesce(text, lit("")))


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a string or binary array into consecutive slices of about ``slice_bytes`` bytes."""
    _, offsets = to_utf8_buffer(values)
    slice_starts = np.unique(offsets[:-1] // slice_bytes, return_index=True)[1].tolist()
    for start, end in zip(slice_starts, [*slice_starts[1:], len(values)]):
        yield values.slice(start, end - start)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table that marks the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


NON_ASCII = np.arange(256) >= 128
NOT_BLANK = ~byte_class(b" \t\n\v\f\r")
LOWER_CASE = byte_class(b"abcdefghijklmnopqrstuvwxyz")
UPPER_CASE = byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = byte_class(b"0123456789")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mixed(*arrays: np.ndarray) -> np.ndarray:
    """Compute a well-distributed, element-wise 64-bit hash of aligned unsigned integer arrays."""
    state = _GOLDEN_RATIO_64
    for array in arrays:
        state = (state ^ array.astype(np.uint64, copy=False)) * _MIX_MULTIPLIER
        state ^= state >> np.uint64(31)
    return state


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch of texts. Text i has words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    text_starts: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_BLANK) -> "Words":
        """Split each text into words, defined as maximal runs of ``word_bytes``."""
        data, offsets = to_utf8_buffer(texts)
        in_word = word_bytes.take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, offsets, in_word, starts, ends, np.searchsorted(starts, offsets)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        buffers = lengths_to_offsets(self.ends - self.starts), self.data[self.inside]
        words = pa.LargeStringArray.from_buffers(
            len(self.starts), *map(pa.py_buffer, buffers)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
