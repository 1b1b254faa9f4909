"""BPE encoding and decoding, with chunks shared across the corpus encoded only once.

Texts are split by content-defined chunking with a rolling hash, so a passage produces the same
chunks wherever it appears. Duplicate chunks are identified by digest, encoded once, and joined back
to the documents. A chunk boundary may fall inside a word, so a window around each boundary is
re-encoded and widened until its tokens match the chunks at both ends.

The result is identical to encoding each full text with the ``tokenizers`` library. Token IDs are
stored as little-endian unsigned 32-bit integers in a binary column, the layout trainers memory-map.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, count, pairwise
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    length,
    lit,
    xxhash64,
)
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from martwright.llm.batches import (
    byte_class,
    mixed,
    iter_slices,
    make_text_udf,
    to_utf8_buffer,
)
from martwright.llm.piece_memory import TOKEN_ID, TokenCache
from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize

_DIGEST_BYTES = 16

# No supported tokenizer merges across a word start: a space after a visible byte and before a letter
# or digit. Lead bytes C2 and E1 to E3 are excluded because other Unicode whitespace starts with them.
# Supported tokenizers also never merge a letter with the punctuation (.,;:!?) that follows it.
_WORD_START_BYTES = (ascii_letters + digits).encode() + bytes(
    [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_OPENER, _IS_LETTER, _IS_STOP = map(
    byte_class, (_WORD_START_BYTES, ascii_letters.encode(), b".,;:!?")
)
_WORD_START = rb" (?<=[^\x00-\x20] )(?=[" + _WORD_START_BYTES + b"])"
_NEXT_WORD = re.compile(_WORD_START)
_LAST_WORD = re.compile(rb"(?s:.*)" + _WORD_START)
_PROBE_TEXT = "It's 42 of the  élan,\n New York 東京 3.14 in a row... Yes!\nNo? a:b; U.S. ".encode()

_GEAR_TABLE = (mixed(np.arange(256)) >> np.uint64(48)).astype(np.uint16)
# Encoding needs about 200x the text size in working memory.
_SLICE_BYTES = 1 << 18


def load_tokenizer(
    filename: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Read the JSON from a ``tokenizers`` file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def split_into_chunks(texts: pa.Array, mean_bytes: int) -> list[list[bytes]]:
    """Split each text where a gear hash of the last 16 bytes falls below a threshold.

    Splits occur only at character boundaries and after a new word has started, so a run of one
    character or a text without spaces remains a single chunk.
    """
    data, offsets = to_utf8_buffer(texts)
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    cut_points = np.flatnonzero(hashes < max(1, 2**16 // mean_bytes))
    cut_points = cut_points[data[cut_points] & 0xC0 != 0x80]
    lo_indices = np.searchsorted(cut_points, offsets[:-1] + 16)
    hi_indices = np.searchsorted(cut_points, offsets[1:])

    content = data.tobytes()
    cut_points = cut_points.tolist()
    chunks_by_doc = []
    for (start, end), lo, hi in zip(pairwise(offsets.tolist()), lo_indices, hi_indices):
        bounds = [start]
        for cut_point in cut_points[lo:hi]:
            if _NEXT_WORD.search(content, start + 1, cut_point):
                bounds.append(cut_point)
            start = cut_point
        chunks_by_doc.append(
            [content[a:b] for a, b in pairwise([*bounds, end]) if a < b]
        )
    return chunks_by_doc


def _pieces(fragments: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split fragments at boundaries that no BPE merge can cross.

    Return the pieces and the index of each fragment's first piece.
    """
    data, offsets = to_utf8_buffer(fragments)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = _IS_LETTER.take(data[:-1]) & _IS_STOP.take(data[1:])
    is_start[1:-2] |= (
        (data[:-2] > 0x20) & (data[1:-1] == 0x20) & _IS_OPENER.take(data[2:])
    )
    is_start[offsets] = True
    bounds = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    return pieces, bounds.searchsorted(offsets)


def _iter_boundary_windows(
    text: bytes, boundary: int, limit: int
) -> Iterator[tuple[int, int]]:
    """Yield expanding byte ranges around a chunk boundary.

    The first covers the split word and its neighbours; each later one adds a word on both sides.
    """
    start = end = boundary
    for radius in count():
        start = match.end() - 1 if (match := _LAST_WORD.match(text, 0, start)) else 0
        end = (
            match.start()
            if (match := _NEXT_WORD.search(text, end + 1, limit))
            else limit
        )
        if radius:
            yield start, end


def _iter_initial_boundary_pieces(chunks: Sequence[bytes]) -> Iterator[bytes]:
    """Yield the smallest window at each chunk boundary and its two halves, for batch encoding."""
    text = b"".join(chunks)
    for boundary, limit in pairwise(accumulate(map(len, chunks))):
        start, end = next(_iter_boundary_windows(text, boundary, limit))
        yield from (text[start:boundary], text[start:end], text[boundary:end])


class CachingTokenizer:
    """A tokenizer that caches the token IDs of the words and other pieces it has encoded."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = TokenCache(max(self._tokenizer.get_vocab().values()))
        self._tokens: pa.Array | None = None

    def encode(self, fragments: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 fragment independently, using cached token IDs where available."""
        pieces, piece_offsets = _pieces(pa.array(fragments, pa.large_binary()))
        piece_ids = self._memory.recall(pieces)
        if piece_ids.null_count:
            cache_misses = pieces.filter(piece_ids.is_null()).dictionary_encode()
            new_ids = pa.array(
                self.encode_directly(cache_misses.dictionary.to_pylist()),
                pa.large_binary(),
            )
            self._memory.remember(cache_misses.dictionary, new_ids)
            piece_ids = pc.replace_with_mask(
                piece_ids, piece_ids.is_null(), new_ids.take(cache_misses.indices)
            )
        ids, offsets = to_utf8_buffer(piece_ids)
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(offsets[piece_offsets].tolist())
        ]

    def encode_directly(self, fragments: Sequence[bytes]) -> list[bytes]:
        texts = [fragment.decode() for fragment in fragments]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID).tobytes()
        bounds = (
            np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
            * TOKEN_ID.itemsize
        )
        return [ids[start:end] for start, end in pairwise(bounds.tolist())]

    def stitch(
        self, chunks: Sequence[bytes], ids_by_fragment: Mapping[bytes, bytes]
    ) -> bytes:
        """Return the token IDs of the concatenated chunks.

        ``ids_by_fragment`` must contain every chunk and may also contain boundary windows.
        """
        text = b"".join(chunks)
        ids = bytearray()
        offset = 0
        for chunk in chunks:
            chunk_ids = ids_by_fragment[chunk]
            if offset:
                left, window, right = self._repair(
                    text, offset, ids, chunk, ids_by_fragment
                )
                del ids[len(ids) - len(left) :]
                chunk_ids = window + chunk_ids[len(right) :]
            ids += chunk_ids
            offset += len(chunk)
        return bytes(ids)

    def _repair(
        self,
        text: bytes,
        boundary: int,
        prefix_ids: bytearray,
        chunk: bytes,
        ids_by_fragment: Mapping[bytes, bytes],
    ) -> list[bytes]:
        """Return the IDs left of a boundary, the IDs that replace both sides, and the IDs right of it.

        The window grows by one word on each side until its separately encoded halves match the
        chunks' tokens and encoding the full window leaves its outermost tokens unchanged.
        """
        chunk_ids = ids_by_fragment[chunk]
        limit = boundary + len(chunk)
        id_size = TOKEN_ID.itemsize
        for start, end in _iter_boundary_windows(text, boundary, limit):
            fragments = text[start:boundary], text[start:end], text[boundary:end]
            if None in (fragment_ids := list(map(ids_by_fragment.get, fragments))):
                fragment_ids = self.encode_directly(fragments)
            left, window, right = fragment_ids
            left_matches = (
                start == 0
                or prefix_ids.endswith(left)
                and window[:id_size] == left[:id_size]
            )
            right_matches = (
                end == limit
                or chunk_ids.startswith(right)
                and window[-id_size:] == right[-id_size:]
            )
            if left_matches and right_matches:
                return fragment_ids

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each binary value of token IDs to text, including special tokens."""
        data, offsets = to_utf8_buffer(token_ids)
        ids, offsets = data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize
        if self._tokenizer.decoder is not None:
            sequences = [ids[start:end].tolist() for start, end in pairwise(offsets)]
            return pa.array(
                [self._tokenizer.decode(seq, False) for seq in sequences], pa.string()
            )
        # Without a decoder the library joins tokens with spaces, which Arrow does much faster.
        if self._tokens is None:
            vocab_ids = range(self._tokenizer.get_vocab_size())
            self._tokens = pa.array(
                map(self._tokenizer.id_to_token, vocab_ids), pa.string()
            )
        tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self._tokens.take(ids)
        )
        return pc.binary_join(tokens, " ")


def _check_supported(definition: str) -> None:
    """Raise ValueError if a word's token IDs could be non-deterministic or depend on nearby words."""
    config = json.loads(definition)
    codec = CachingTokenizer(definition)
    has_cross_word_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"][0].isalnum()
        or " " in token["content"]
        for token in config["added_tokens"]
    )
    probe_mismatch = codec.encode([_PROBE_TEXT]) != codec.encode_directly([_PROBE_TEXT])
    if (
        has_cross_word_tokens
        or probe_mismatch
        or config["model"].get("dropout")
        or not config["pre_tokenizer"]
    ):
        raise ValueError(
            "the tokenizer must be deterministic and split its input before each word"
        )


def _decompress_all(compressed: Iterable[bytes]) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, compressed))


def _compress_all(values: Iterable[bytes]) -> list[bytes]:
    return list(map(zstandard.ZstdCompressor().compress, values))


def _compress_texts(texts: pa.Array) -> list[bytes]:
    return _compress_all(texts.cast(pa.large_binary()).to_pylist())


def _chunk_join_key(chunk: bytes) -> int:
    """Return the first 64 bits of a chunk's digest as a join key.

    Collisions are safe because the full digest is checked after the join.
    """
    return int.from_bytes(xxh3_128_digest(chunk)[:8], "big", signed=True)


@dataclass(frozen=True)
class _BatchProcessor:
    """Processes document batches on executors. An ``entry`` is a chunk's digest and compressed IDs.

    ``memory`` is a broadcast of an empty dictionary, used as a per-worker cache. A worker reuses its
    copy across tasks, which avoids reloading the tokenizer and re-encoding common words.
    """

    definition: str
    memory: Broadcast
    mean_chunk_bytes: int
    with_decoded: bool

    @property
    def codec(self) -> CachingTokenizer:
        if not self.memory.value:
            self.memory.value["codec"] = CachingTokenizer(self.definition)
        return self.memory.value["codec"]

    def routes(self, texts: pa.Array) -> list[list[int]]:
        return [
            sorted(set(map(_chunk_join_key, chunks)))
            for chunks in split_into_chunks(texts, self.mean_chunk_bytes)
        ]

    def _chunked(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for batch in batches:
            # Slice by uncompressed text size, since the compressed size is a poor estimate of it.
            sizes = np.array(
                [
                    zstandard.frame_content_size(frame.as_py())
                    for frame in batch["packed"]
                ],
                int,
            )
            slice_starts = np.unique(
                (np.cumsum(sizes) - sizes) // _SLICE_BYTES, return_index=True
            )[1]
            for start, end in pairwise([*slice_starts.tolist(), len(batch)]):
                rows = batch.slice(start, end - start)
                texts = pa.array(
                    _decompress_all(rows["packed"].to_pylist()), pa.large_binary()
                )
                yield rows, split_into_chunks(texts, self.mean_chunk_bytes)

    def encode_shared(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode the shared chunks assigned to each source document."""
        for rows, chunks_by_doc in self._chunked(batches):
            codec = self.codec
            chunks_by_key = {
                _chunk_join_key(chunk): chunk
                for chunk in chain.from_iterable(chunks_by_doc)
            }
            join_keys = pa.array(
                chunks_by_key.keys() & rows["supplies"].flatten().to_pylist(),
                pa.int64(),
            )
            chunks = [chunks_by_key[join_key] for join_key in join_keys.to_pylist()]
            entries = map(
                bytes.__add__,
                map(xxh3_128_digest, chunks),
                _compress_all(codec.encode(chunks)),
            )
            yield pa.record_batch(
                {"route": join_keys, "entry": pa.array(entries, pa.binary())}
            )

    def encode_documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Encode each document's unshared chunks and merge them with the pre-encoded shared chunks."""
        for rows, chunks_by_doc in self._chunked(batches):
            codec = self.codec
            entries = rows["entries"].flatten().unique().to_pylist()
            shared_ids = _decompress_all(entry[_DIGEST_BYTES:] for entry in entries)
            ids_by_digest = {
                entry[:_DIGEST_BYTES]: ids for entry, ids in zip(entries, shared_ids)
            }
            ids_by_fragment = {
                chunk: ids_by_digest.get(xxh3_128_digest(chunk))
                for chunks in chunks_by_doc
                for chunk in chunks
            }
            to_encode = [chunk for chunk, ids in ids_by_fragment.items() if ids is None]
            to_encode += chain.from_iterable(
                map(_iter_initial_boundary_pieces, chunks_by_doc)
            )
            ids_by_fragment.update(zip(to_encode, codec.encode(to_encode)))
            ids = pa.array(
                [codec.stitch(chunks, ids_by_fragment) for chunks in chunks_by_doc],
                pa.binary(),
            )
            n_shared_chunks = pc.list_value_length(rows["entries"]).fill_null(0)
            result = {
                "key": rows["key"],
                "token_ids": ids,
                "n_shared_chunks": n_shared_chunks,
            }
            yield pa.record_batch(
                result | ({"decoded": codec.decode(ids)} if self.with_decoded else {})
            )


def encode(
    docs: DataFrame,
    definition: str,
    key_col: str = "doc_id",
    text_col: str = "text",
    mean_chunk_bytes: int = 1024,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``key_col``, ``n_tokens``, ``token_ids`` and ``n_shared_chunks``.

    ``definition`` comes from ``load_tokenizer``. No special tokens are added, nothing is truncated
    or padded, and a null text has no tokens. Keys may be null or duplicated; other input columns are
    ignored. ``with_decoded`` adds the decoded text in the same pass.

    Texts are compressed and shuffled once, partitioned by document, so duplicate texts are spread
    across tasks. Nothing is collected to the driver, and skewed join partitions can be split, even
    for a chunk shared by a third of the corpus.
    """
    _check_supported(definition)
    worker_cache = docs.sparkSession.sparkContext.broadcast({})
    processor = _BatchProcessor(
        definition, worker_cache, mean_chunk_bytes, with_decoded
    )
    row_hash = xxhash64(key_col, text_col).alias("row")

    chunk_keys_df = docs.select(
        row_hash,
        make_text_udf(processor.routes, "array<long>")(text_col).alias("routes"),
    )
    doc_chunks_df = materialize(
        chunk_keys_df.select("row", explode("routes").alias("route"))
    )
    chunk_counts_df = doc_chunks_df.groupBy("route").agg(
        F.min("row").alias("row"), F.count("*").alias("uses")
    )
    assignments_df = (
        chunk_counts_df.filter("uses > 1")
        .groupBy("row")
        .agg(collect_list("route").alias("supplies"))
    )

    # Both joins on ``compressed_df`` reuse the same shuffle.
    compress_udf = make_text_udf(_compress_texts, "binary", filtered=False)
    compressed_df = docs.select(
        row_hash, col(key_col).alias("key"), compress_udf(text_col).alias("packed")
    )
    source_docs_df = skew_join(compressed_df, assignments_df, ["row"])
    shared_chunks_df = source_docs_df.mapInArrow(
        processor.encode_shared, "route long, entry binary"
    )
    matched_chunks_df = skew_join(doc_chunks_df, shared_chunks_df, ["route"])
    entries_df = matched_chunks_df.groupBy("row").agg(
        collect_set("entry").alias("entries")
    )
    docs_with_entries_df = skew_join(compressed_df, entries_df, ["row"], "left")
    schema = f"key {dict(compressed_df.dtypes)['key']}, token_ids binary, n_shared_chunks int"
    encoded_df = docs_with_entries_df.mapInArrow(
        processor.encode_documents, schema + ", decoded string" * with_decoded
    )
    n_tokens = (length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens")
    return encoded_df.select(
        col("key").alias(key_col), n_tokens, *encoded_df.columns[1:]
    )


def decode(token_ids: Column, definition: str) -> Column:
    """Decode a ``token_ids`` column to text, including special tokens. Null gives an empty string."""

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = CachingTokenizer(definition)
        return (codec.decode(ids) for batch in batches for ids in iter_slices(batch))

    return decode_batches(coalesce(token_ids, lit(b"")))
