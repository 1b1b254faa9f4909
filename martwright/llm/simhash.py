"""Near-duplicate detection using SimHash fingerprints and a segment-popcount embedding.

Each fingerprint is split into segments and embedded as a point whose coordinates are their popcounts.
Flipping one bit changes one coordinate by 1, so the Manhattan distance of two points never exceeds the
Hamming distance of their fingerprints, and a range join on the points has no false negatives.

The range join uses grids. The coordinates are assigned round-robin to groups; points within distance d
agree on all but d groups, so they share a cell in one of the unit grids spanned by that many groups.
Pairs within a cell are filtered by Manhattan distance, then verified by Hamming distance.

Only distinct fingerprints are joined, skewed cells are split into tiles that run in separate tasks,
and each task emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    greatest,
    isnull,
    least,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from martwright.llm.batches import Words, lengths_to_offsets, make_text_udf
from martwright.llm.corpus import temp_column_name
from martwright.operators.components import connected_components, union_pairs
from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize

SEED = 42


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the unsigned 64-bit SimHash of each text.

    Only A-Z is lower-cased, and every shingle contributes its XXH64 hash, including duplicates. A
    text shorter than a shingle is treated as one shingle, and a text without words has fingerprint 0.
    """
    words = Words.of(pc.ascii_lower(texts))
    lengths = words.ends - words.starts
    text_bytes = np.insert(
        words.data[words.inside], np.cumsum(lengths), ord(" ")
    ).tobytes()
    word_offsets = lengths_to_offsets(lengths + 1)

    n_words = np.diff(words.first)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    first_word_indices = np.arange(shingle_offsets[-1]) + np.repeat(
        (words.first - shingle_offsets)[:-1], n_shingles
    )
    ends = word_offsets[first_word_indices + np.repeat(widths, n_shingles)] - 1
    shingle_bounds = zip(word_offsets[first_word_indices].tolist(), ends.tolist())
    hashes = np.array(
        [xxh64_intdigest(text_bytes[start:end], SEED) for start, end in shingle_bounds],
        np.uint64,
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    non_empty_indices = np.flatnonzero(n_shingles)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat(
            (hashes >> bit) & np.uint64(1), shingle_offsets[non_empty_indices]
        )
        fingerprints[non_empty_indices] |= (
            bit_counts > n_shingles[non_empty_indices] // 2
        ).astype(np.uint64) << bit
    return fingerprints


@dataclass(frozen=True)
class PopcountGrids:
    """Popcount embedding and grids for the range join. Only ``max_distance`` affects the result.

    A larger ``shared_groups`` gives more grids with smaller cells. The defaults give 20 grids in
    which two unrelated fingerprints share a cell about once in five million. A tile holds about
    ``2 * block_size`` fingerprints at most.
    """

    max_distance: int = 3
    segment_bits: int = 2
    shared_groups: int = 3
    block_size: int = 512

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8):
            raise ValueError("segment_bits must be 2, 4 or 8")
        if not 0 <= self.max_distance < self._groups <= 64 // self.segment_bits:
            raise ValueError(
                "there must be a segment for each of max_distance + shared_groups groups"
            )

    @property
    def _groups(self) -> int:
        return self.max_distance + self.shared_groups

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Replace every segment of each fingerprint with its popcount."""
        low_bit_mask = np.uint64(
            sum(1 << shift for shift in range(0, 64, self.segment_bits))
        )
        return sum(
            (fingerprints >> np.uint64(bit)) & low_bit_mask
            for bit in range(self.segment_bits)
        )

    def cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's cell in every grid."""
        segment_masks = [
            (2**self.segment_bits - 1) << shift
            for shift in range(0, 64, self.segment_bits)
        ]
        group_masks = [
            sum(segment_masks[group :: self._groups]) for group in range(self._groups)
        ]
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            points = self.embed(fingerprints.view(np.uint64))
            for grid_mask in map(
                np.uint64, map(sum, combinations(group_masks, self.shared_groups))
            ):
                # A popcount never sets every bit of its segment, so cell IDs cannot collide across grids.
                cells = (points | ~grid_mask).view(np.int64)
                yield pa.record_batch({"cell": cells, "fingerprint": fingerprints})

    def _byte_distances(self) -> np.ndarray:
        """Build a lookup table of Manhattan distances between any two bytes of embedded points."""
        shifts = np.arange(0, 8, self.segment_bits)
        coordinates = (np.arange(256)[:, None] >> shifts) & (2**self.segment_bits - 1)
        return np.abs(coordinates[:, None] - coordinates).sum(axis=2).astype(np.uint8)

    def forests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the edges of a spanning forest of the near-duplicate pairs in each batch of tiles."""
        byte_distances = self._byte_distances()
        for batch in batches:
            tile_sizes = pc.list_value_length(batch["members"]).to_numpy()
            fingerprints = batch["members"].flatten().to_numpy().view(np.uint64)
            points = self.embed(fingerprints).view(np.uint8).reshape(-1, 8)
            nodes, node_indices = np.unique(
                fingerprints.view(np.int64), return_inverse=True
            )
            roots = np.arange(len(nodes))
            tile_end = np.repeat(np.cumsum(tile_sizes), tile_sizes)
            left = np.arange(len(fingerprints))
            for lag in count(1):
                left = left[left + lag < tile_end[left]]
                if not len(left):
                    break
                manhattan = byte_distances[points[left], points[left + lag]].sum(axis=1)
                candidates = left[manhattan <= self.max_distance]
                matches = candidates[
                    np.bitwise_count(
                        fingerprints[candidates] ^ fingerprints[candidates + lag]
                    )
                    <= self.max_distance
                ]
                roots = union_pairs(
                    roots, node_indices[matches], node_indices[matches + lag]
                )
            is_child = roots != np.arange(len(nodes))
            yield pa.record_batch({"a": nodes[is_child], "b": nodes[roots[is_child]]})


def link_fingerprints(
    distinct_fingerprints: DataFrame, grids: PopcountGrids = PopcountGrids()
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each near-duplicate group of distinct bigint ``fingerprint`` values."""
    cells = distinct_fingerprints.select("fingerprint").mapInArrow(
        grids.cells, "cell bigint, fingerprint bigint"
    )
    shared_cells = cells.groupBy("cell").count().filter("count > 1")
    shared_cells = shared_cells.select(
        "cell", ceil(col("count") / grids.block_size).alias("blocks")
    )
    blocks = skew_join(cells, shared_cells, ["cell"]).selectExpr(
        "cell",
        "fingerprint",
        "pmod(xxhash64(fingerprint), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tiles = blocks.groupBy("cell", least("own", "other"), greatest("own", "other"))
    members = tiles.agg(collect_list("fingerprint").alias("members")).select("members")
    # A retried task may produce a different forest, so materialize to stop a shuffle mixing attempts.
    return materialize(members.mapInArrow(grids.forests, "a bigint, b bigint"))


def _assign_duplicate_groups(
    docs: DataFrame, key: Column, text: str, shingle_words: int, grids: PopcountGrids
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (the minimum key in its group)."""
    simhash_udf = make_text_udf(
        lambda texts: compute_simhashes(texts, shingle_words).view(np.int64), "long"
    )
    fingerprints = materialize(
        docs.select(key.alias("key"), simhash_udf(text).alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("least"))
    )
    components = connected_components(link_fingerprints(distinct_fingerprints, grids))
    members = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    representatives = members.groupBy("component").agg(F.min("least").alias("leader"))
    member_assignments = skew_join(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    all_assignments = distinct_fingerprints.join(
        member_assignments, "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "least").alias("leader"))
    return skew_join(fingerprints, all_assignments, ["fingerprint"])


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    grids: PopcountGrids = PopcountGrids(),
) -> DataFrame:
    """Return ``key``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Fingerprints match if their Hamming distance is at most ``grids.max_distance``, and ``component_id``
    is the minimum key in the connected component. Null and blank texts have fingerprint 0 and are
    matched like any other. ``component_id`` is null only if all keys in the group are null. Other
    input columns are ignored.
    """
    return _assign_duplicate_groups(docs, col(key), text, shingle_words, grids).select(
        col("key").alias(key),
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    grids: PopcountGrids = PopcountGrids(),
) -> DataFrame:
    """Deduplicate each near-duplicate group to the single row with the minimum key, keeping all columns.

    Null keys sort last, and ties are broken by a hash of the text.
    """
    dedup_key = struct(
        isnull(key).alias("unnamed"),
        col(key).alias("key"),
        xxhash64(text).alias("digest"),
    )
    dedup_col = temp_column_name()
    duplicate_counts = materialize(
        _assign_duplicate_groups(docs, dedup_key, text, shingle_words, grids)
        .groupBy(col("key").alias(dedup_col), expr("key = leader").alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    keys_to_drop = duplicate_counts.filter("NOT stays").select(dedup_col)
    deduplicated = skew_join(
        docs.withColumn(dedup_col, dedup_key), keys_to_drop, [dedup_col], "left_anti"
    )
    # dropDuplicates shuffles the full texts, so skip it when the remaining keys are already unique.
    if not duplicate_counts.filter("stays").isEmpty():
        deduplicated = deduplicated.dropDuplicates([dedup_col])
    return deduplicated.drop(dedup_col)
