"""Sequence clustering with a mixture of first-order Markov chains (Cadez et al., 2000).

A sequence is represented by its state transition counts, with its first state counted as a transition
from null. The model is fitted by expectation-maximization (EM) over the distinct sequences. In each
pass, all tasks see the same model and return transition counts, which are summed into the next model,
so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    lit,
    sort_array,
    struct,
)

from martwright.functions import alias_columns
from martwright.operators.joins import skew_join
from martwright.session import runs_in_tasks
from martwright.sources.scratch import coalesce_if_small, materialize
from martwright.sources.tables import create_local_df

# Pseudocount for transitions unseen in a cluster, so that any new sequence can be scored.
_EPSILON = 1e-9

# Source state id of a sequence's initial transition.
_START_STATE = 0

# Hard EM stops once _CONVERGED_SHARE of the sequences keep their cluster. If that never happens,
# it falls back to a model that reached _REQUIRED_SHARE.
_CONVERGED_SHARE = 0.99
_REQUIRED_SHARE = 0.95

# The minimum cluster share is enforced when there are at least this many distinct sequences.
_MANY_SEQUENCES = 1_000


class ClusterConvergenceError(RuntimeError):
    """Raised when fitting finds no model whose clusters are stable and large enough."""


@dataclass(frozen=True)
class MarkovMixture:
    """A fitted model: ``counts[cell, cluster]`` is the cluster's count of transition ``steps[cell]``.

    The last cell has no entry in ``steps``. It represents transitions unseen during training.
    """

    steps: list[tuple[str | None, str]]
    counts: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        cells = zip([*self.steps, (None, None)], self.counts.tolist(), strict=True)
        return create_local_df(
            spark,
            [
                (cell, *transition, counts)
                for cell, (transition, counts) in enumerate(cells)
            ],
            "cell int, from_state string, to_state string, cluster_counts array<double>",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> MarkovMixture:
        cells = sorted(table.collect(), key=lambda row: row.cell)
        transitions = [(row.from_state, row.to_state) for row in cells[:-1]]
        return cls(transitions, np.array([row.cluster_counts for row in cells]))

    def assign(self, transitions: DataFrame, sequence_col: str) -> DataFrame:
        """Return the ``sequence_length`` and most likely ``cluster_id`` of each sequence."""
        log_probs = _log_probabilities(
            self.counts, _get_source_state_ids(self.steps), _EPSILON
        )

        @arrow_udf("int")
        @runs_in_tasks
        def predict_cluster(cells: pa.Array) -> pa.Array:
            return pa.array(
                _SequenceBatch(cells).score(log_probs).argmax(axis=1), pa.int32()
            )

        encoded = _encode_sequences(transitions, sequence_col, self.steps)
        return encoded.select(
            sequence_col,
            "sequence_length",
            predict_cluster("cells").alias("cluster_id"),
        )


def fit_markov_mixture(
    transitions: DataFrame,
    sequence_col: str,
    clusters: int,
    min_share: float = 0.02,
    seed: int = 0,
    soft_passes: int = 10,
    max_hard_passes: int = 60,
    max_kinds: int = 2_000_000,
) -> MarkovMixture:
    """Fit ``clusters`` chains from one row per transition: sequence id, ``from_state`` and ``to_state``.

    Soft EM finds the initial structure. Hard EM then runs until nearly every sequence scores highest
    in its assigned cluster. A cluster that falls below ``min_share`` of the sequences is reseeded,
    as in k-means.

    Raises ``ClusterConvergenceError`` if the clusters remain unstable or too small. The model has a cell
    per distinct transition and must fit in a task, so more than ``max_kinds`` raises ``ValueError``.
    """
    distinct = transitions.select("from_state", "to_state").distinct()
    if distinct.count() > max_kinds:
        raise ValueError(f"there are more than {max_kinds} kinds of step")
    vocabulary = [
        tuple(row) for row in distinct.orderBy("from_state", "to_state").collect()
    ]
    patterns = (
        _encode_sequences(transitions, sequence_col, vocabulary)
        .groupBy("cells")
        .agg(F.count("*").alias("weight"))
    )
    patterns = coalesce_if_small(materialize(patterns))
    origins = _get_source_state_ids(vocabulary)

    counts = np.random.default_rng(seed).uniform(0.5, 1.5, (len(origins), clusters))
    for _ in range(soft_passes):
        counts = _sum_batch_counts(
            patterns, partial(_soft_counts, counts, origins), counts.shape
        )
    return MarkovMixture(
        vocabulary, _run_hard_em(counts, patterns, origins, min_share, max_hard_passes)
    )


def _encode_sequences(
    transitions: DataFrame, sequence_col: str, vocabulary: list[tuple[str | None, str]]
) -> DataFrame:
    """Return one row per sequence, with sparse counts in ``cells``: at most one entry per model cell."""
    cells = create_local_df(
        transitions.sparkSession,
        [(list(transition), cell) for cell, transition in enumerate(vocabulary)],
        "step array<string>, cell int",
    )
    observed = transitions.select(
        sequence_col, array("from_state", "to_state").alias("step")
    )
    return (
        skew_join(observed, cells, ["step"], "left")
        .groupBy(sequence_col, coalesce("cell", lit(len(vocabulary))).alias("cell"))
        .agg(F.count("*").alias("times"))
        .groupBy(sequence_col)
        .agg(
            *alias_columns(
                sequence_length=F.sum("times").cast("int"),
                cells=sort_array(collect_list(struct("cell", "times"))),
            )
        )
    )


def _get_source_state_ids(vocabulary: list[tuple[str | None, str]]) -> np.ndarray:
    """Return the integer id of each cell's source state."""
    state_ids: dict[str | None, int] = {None: _START_STATE}
    origins = [state_ids.setdefault(state, len(state_ids)) for state, _ in vocabulary]
    return np.array([*origins, len(state_ids)])


def _run_hard_em(
    model: np.ndarray,
    patterns: DataFrame,
    origins: np.ndarray,
    min_share: float,
    max_passes: int,
) -> np.ndarray:
    """Reassign sequences and recompute counts until the cluster assignments converge."""
    required_min_share = min_share if patterns.count() >= _MANY_SEQUENCES else 0
    previous_model = model
    is_candidate = False
    fallback_model = None
    for iteration in range(max_passes):
        count_batch = partial(_hard_counts, previous_model, model, origins)
        totals = _sum_batch_counts(
            patterns, count_batch, (len(model) + 2, model.shape[1])
        )
        counts = totals[:-2]
        num_unchanged = totals[-2].sum()
        sizes = totals[-1]
        if is_candidate and num_unchanged >= _CONVERGED_SHARE * sizes.sum():
            return previous_model
        if is_candidate and num_unchanged >= _REQUIRED_SHARE * sizes.sum():
            fallback_model = previous_model
        # Reseeding can prevent convergence on small inputs, so stop halfway when it is optional.
        reseed_threshold = (
            min_share if 2 * iteration < max_passes else required_min_share
        )
        previous_model = model
        model = _reseed_small_clusters(
            counts, np.flatnonzero(origins == _START_STATE), reseed_threshold
        )
        is_candidate = (
            np.array_equal(model, counts)
            and sizes.min() >= required_min_share * sizes.sum()
        )
    if fallback_model is None:
        raise ClusterConvergenceError(
            f"the sequence clusters had not settled after {max_passes} passes"
        )
    return fallback_model


def _reseed_small_clusters(
    counts: np.ndarray, initial_cells: np.ndarray, min_share: float
) -> np.ndarray:
    """Move whole initial transitions to clusters below ``min_share``, unless a donor would end up below it."""
    counts = counts.copy()
    sizes = counts[initial_cells].sum(axis=0)
    min_size = min_share * sizes.sum()
    for cell in initial_cells:
        if sizes.min() >= min_size:
            break
        reassigned = np.eye(len(sizes))[sizes.argmin()] * counts[cell].sum()
        new_sizes = sizes - counts[cell] + reassigned
        if (new_sizes >= np.minimum(sizes, min_size)).all():
            counts[cell], sizes = reassigned, new_sizes
    return counts


def _sum_batch_counts(
    patterns: DataFrame, count_batch: Callable, shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``count_batch`` to each batch of patterns and sum the resulting matrices."""

    @runs_in_tasks
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += count_batch(
                _SequenceBatch(batch["cells"]), batch["weight"].to_numpy()
            )
        (nonzero_indices,) = total.ravel().nonzero()
        yield pa.record_batch(
            {"entry": nonzero_indices, "amount": total.ravel()[nonzero_indices]}
        )

    partial_sums = patterns.mapInArrow(sum_partition, "entry bigint, amount double")
    indices, values = partial_sums.groupBy("entry").sum("amount").toArrow().columns
    summed = np.zeros(shape)
    summed.flat[indices.to_numpy()] = values.to_numpy()
    return summed


class _SequenceBatch:
    """A batch of encoded sequences as a sparse matrix of sequences by cells."""

    def __init__(self, cells: pa.ListArray) -> None:
        self.size = len(cells)
        self.sequence = cells.value_parent_indices().to_numpy()
        self.cell, self.times = (
            field.to_numpy() for field in cells.flatten().flatten()
        )
        self.lengths = np.bincount(self.sequence, self.times, self.size)

    def score(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each sequence and cluster."""
        return self._sum_by(self.sequence, log_probs[self.cell], self.size)

    def count(self, memberships: np.ndarray, cells: int) -> np.ndarray:
        """Return transition counts per cluster, weighted by each sequence's cluster memberships."""
        return self._sum_by(self.cell, memberships[self.sequence], cells)

    def _sum_by(self, groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack(
            [np.bincount(groups, column * self.times, size) for column in values.T],
            axis=1,
        )


def _log_probabilities(
    counts: np.ndarray, origins: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return log-probabilities given the source state. Initial transitions include the cluster prior."""
    smoothed = counts + smoothing
    outgoing_totals = np.zeros((origins.max() + 1, counts.shape[1]))
    np.add.at(outgoing_totals, origins, smoothed)
    outgoing_totals[_START_STATE] = outgoing_totals[_START_STATE].sum()
    # Penalize an unseen initial transition more than any typical run of unseen later transitions.
    smoothed[(origins == _START_STATE)[:, None] & (counts == 0)] = np.finfo(float).tiny
    return np.log(smoothed) - np.log(np.maximum(outgoing_totals, 1.0))[origins]


def _soft_counts(
    counts: np.ndarray,
    origins: np.ndarray,
    sequences: _SequenceBatch,
    weights: np.ndarray,
) -> np.ndarray:
    """Return transition counts weighted by cluster posterior and normalized by sequence length."""
    scores = sequences.score(_log_probabilities(counts, origins, smoothing=0.01))
    relative_probs = np.exp(scores - scores.max(axis=1, keepdims=True))
    scale = weights / sequences.lengths / relative_probs.sum(axis=1)
    return sequences.count(relative_probs * scale[:, None], len(counts))


def _hard_counts(
    earlier: np.ndarray,
    counts: np.ndarray,
    origins: np.ndarray,
    sequences: _SequenceBatch,
    weights: np.ndarray,
) -> np.ndarray:
    """Return hard-assigned transition counts, plus two rows: unchanged assignments and cluster sizes."""
    previous_labels, labels = (
        sequences.score(_log_probabilities(model, origins, _EPSILON)).argmax(axis=1)
        for model in (earlier, counts)
    )
    memberships = np.eye(counts.shape[1])[labels] * weights[:, None]
    unchanged_counts = memberships[previous_labels == labels].sum(axis=0)
    return np.vstack(
        [
            sequences.count(memberships, len(counts)),
            unchanged_counts,
            memberships.sum(axis=0),
        ]
    )
