"""Bulk updates, upserts and incremental aggregates."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from martwright.functions import ColumnOrName, as_column
from martwright.operators.joins import skew_join
from martwright.operators.ordering import first_per_key
from martwright.sources.keyed import BucketedTable
from martwright.sources.published import PublishedTable
from martwright.sources.scratch import intermediates, materialize

log = logging.getLogger(__name__)


def update_from(
    target: DataFrame, source: DataFrame, target_key: ColumnOrName, source_key: str
) -> DataFrame:
    """Update matching rows with the non-key columns of ``source``, and flag them as ``updated``.

    ``source`` must have one row per key. Its values overwrite the target's even when they are null.
    """
    value_cols = [column for column in source.columns if column != source_key]
    changes = source.select(
        col(source_key).alias("_key"), struct(*value_cols).alias("_new")
    )
    is_updated = col("_new").isNotNull()
    values = {
        name: when(is_updated, col("_new")[name]).otherwise(col(name))
        for name in value_cols
    }
    return (
        skew_join(
            target.withColumn("_key", as_column(target_key)), changes, ["_key"], "left"
        )
        .withColumns({**values, "updated": is_updated})
        .drop("_key", "_new")
    )


class GuardedUpdateResult(NamedTuple):
    expected_rows: int
    matched_rows: int
    committed: bool


def commit_if_row_count_matches(
    table: PublishedTable, updated: DataFrame, expected_rows: int | None
) -> GuardedUpdateResult:
    """Publish the result of ``update_from`` only if it updates exactly ``expected_rows`` rows.

    The count reads only the key columns and runs first, so a rejected update writes nothing. The
    update's inputs must be stored tables, so that the count and the write see the same rows. If
    ``expected_rows`` is None, it defaults to the matched row count.
    """
    matched_rows = updated.filter("updated").count()
    expected_rows = matched_rows if expected_rows is None else expected_rows
    result = GuardedUpdateResult(
        expected_rows, matched_rows, matched_rows == expected_rows
    )
    if result.committed:
        table.replace(updated)
    log.log(
        logging.INFO if result.committed else logging.WARNING,
        "%s: %s",
        table.path,
        result,
    )
    return result


def deduplicate_new_records(
    incoming: DataFrame, key: str, *tables: PublishedTable
) -> DataFrame:
    """Return one row per incoming ``key`` not yet in ``tables``. Rows sharing a key are assumed identical."""
    if key_dfs := [table.read().select(key) for table in tables if table.exists]:
        # Ids mostly increase over time, so a range filter lets Parquet skip nearly all of a long history.
        min_key, max_key = incoming.agg(F.min(key), F.max(key)).first()
        existing_keys = reduce(DataFrame.union, key_dfs).filter(
            col(key).between(min_key, max_key)
        )
        incoming = skew_join(incoming, existing_keys, [key], "left_anti")
    return incoming.dropDuplicates([key])


def get_newer_revisions(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str], revision_col: str
) -> DataFrame:
    """Return each key's latest incoming revision, unless ``existing`` has the same or a higher one.

    The ``replaced`` struct holds the key's latest existing row, or null for a new key. ``existing`` is
    shuffled, so it should be prefiltered to roughly the incoming keys.
    """
    latest_first = [desc(revision_col)]
    latest_incoming = first_per_key(incoming, keys, latest_first)
    value_cols = [column for column in existing.columns if column not in keys]
    latest_existing = first_per_key(existing, keys, latest_first).select(
        *keys, struct(*value_cols).alias("replaced")
    )
    return latest_incoming.join(latest_existing, list(keys), "left").filter(
        col("replaced").isNull() | (col(revision_col) > col("replaced")[revision_col])
    )


def apply_deltas(
    totals: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add signed ``deltas`` to ``totals``. All non-key columns are summed and keep their data type."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in totals.dtypes
        if name not in keys
    ]
    return totals.unionByName(deltas).groupBy(*keys).agg(*sums).select(*totals.columns)


def _collect_partition_values(df: DataFrame) -> list[int | None]:
    """Collect the distinct partition values to the driver."""
    return [value for (value,) in df.distinct().collect()]


def merge_aggregates(
    table: PublishedTable,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    **notes: Any,
) -> None:
    """Replace the groups affected by ``changes`` with ``combine(their existing rows, changes)``.

    Only the affected partitions are rewritten, and when ``changes`` is small, their unchanged rows are
    never shuffled. Key matching is null-safe. A missing table is created directly from ``changes``.
    """
    if not table.exists:
        table.replace(changes, **notes)
        return
    with intermediates():
        changes = materialize(changes)
        if affected_partitions := _collect_partition_values(
            changes.select(table.partition_by)
        ):
            existing = table.read_partitions(affected_partitions)
            changed_groups = changes.select(struct(*keys).alias("_group"))
            is_changed = struct(*keys) == col("_group")
            combined = combine(
                existing.join(changed_groups, is_changed, "left_semi"), changes
            )
            unchanged = existing.join(changed_groups, is_changed, "left_anti")
            table.replace_partitions(
                unchanged.unionByName(table.arranged(combined)),
                affected_partitions,
                **notes,
            )


def upsert_revisions(
    table: PublishedTable,
    index: BucketedTable,
    incoming: DataFrame,
    keys: Sequence[str],
    revision_col: str,
) -> None:
    """Upsert into a partitioned table in one commit, keeping the highest revision of each key.

    ``index`` maps each value of one key column to the partitions it has appeared in, so a batch reads
    only those. It is written before the table: a failure between the writes can leave an extra index
    entry, but never a missing one.

    Only partitions that gain or lose a row are rewritten. The replaced keys are materialized first, so
    when there are few, Spark broadcasts them and the unchanged rows are never shuffled.
    """
    partition_col = table.partition_by

    def update_index(df: DataFrame) -> None:
        index.append(df.select(index.key, partition_col).distinct())

    if not table.exists:
        update_index(incoming)
        table.replace(first_per_key(incoming, keys, [desc(revision_col)]))
        return
    if not index.table.exists:
        update_index(table.read())
    with intermediates():
        incoming_keys = materialize(incoming.select(*keys).distinct())
        candidate_partitions = _collect_partition_values(
            index.rows_for(incoming_keys.select(index.key)).select(partition_col)
        )
        existing = table.read_partitions(candidate_partitions).select(
            *keys, revision_col, partition_col
        )
        existing = existing.join(incoming_keys, list(keys), "left_semi")
        changes = materialize(
            get_newer_revisions(incoming, existing, keys, revision_col)
        )
        replaced = changes.filter("replaced IS NOT NULL").select(
            *keys, f"replaced.{partition_col}"
        )
        replaced = materialize(replaced)
        if affected_partitions := _collect_partition_values(
            changes.select(partition_col).union(replaced.select(partition_col))
        ):
            unchanged = table.read_partitions(affected_partitions).join(
                replaced, list(keys), "left_anti"
            )
            merged = unchanged.unionByName(table.arranged(changes.drop("replaced")))
            update_index(changes)
            table.replace_partitions(
                merged.select(*incoming.columns), affected_partitions
            )
