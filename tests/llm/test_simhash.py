import random

import pyarrow as pa
import pytest

from martwright.llm.simhash import (
    PopcountGrids,
    drop_near_duplicates,
    compute_simhashes,
    link_fingerprints,
)
from martwright.sources.tables import create_local_df
from tests.llm import plain
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support import assert_rows, collect_rows


def test_fingerprints_match_reference_majority_vote():
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + [prose(n, n) for n in (3, 4, 5, 50, 5000)]
        + [""]
    )
    assert compute_simhashes(pa.array(texts), 3).tolist() == list(
        map(plain.fingerprint, texts)
    )
    assert compute_simhashes(pa.array(["", " "]), 3).tolist() == [0, 0]


@pytest.mark.parametrize(
    "grids",
    [
        PopcountGrids(),
        PopcountGrids(block_size=4),
        PopcountGrids(2, segment_bits=8, shared_groups=2),
    ],
    ids=["default", "tiled", "bytes"],
)
def test_grid_blocking_matches_reference_clusters(spark, grids):
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(500):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed_to_unsigned = {value - (value >> 63 << 64): value for value in fingerprints}
    edges_df = link_fingerprints(
        create_local_df(spark, zip(signed_to_unsigned), "fingerprint bigint"), grids
    )
    assert plain.find_connected_components(
        signed_to_unsigned, collect_rows(edges_df)
    ) == plain.cluster_fingerprints(signed_to_unsigned, grids.max_distance)


def test_dense_tile_emits_spanning_forest_instead_of_all_pairs():
    fingerprints = [1 << a | 1 << b for a in range(24) for b in range(a)]
    (edges,) = PopcountGrids().forests([pa.record_batch({"members": [fingerprints]})])
    assert len(edges) == len(fingerprints) - 1


def test_keeps_one_row_per_duplicate_cluster(spark):
    long_text = prose(1, 3000)
    duplicate_text = prose(2)
    unique_text = prose(3)
    rows = [
        (5, long_text),
        (3, long_text.upper() + " more"),
        (None, long_text),
        (7, duplicate_text),
        (7, duplicate_text),
        (None, unique_text),
    ]
    rows += [(8, None), (9, ""), (3, prose(4))]
    docs_df = create_local_df(
        spark,
        [(*row, "x", "y") for row in rows],
        "doc_id long, text string, key string, stays string",
    )
    expected = [rows[1], (7, duplicate_text), (None, unique_text), (8, None), rows[-1]]
    assert_rows(drop_near_duplicates(docs_df), [(*row, "x", "y") for row in expected])
