"""Write file streams to published tables with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypedDict

from pyspark.sql import DataFrame

from martwright.operators.updates import deduplicate_new_records
from martwright.sources.files import Folder
from martwright.sources.published import OutputFolder, PublishedTable
from martwright.sources.scratch import intermediates, materialize


class BatchProgress(TypedDict):
    """Identifies a micro-batch. Each new checkpoint has its own stream ID and resets the batch ID."""

    stream_id: str
    batch_id: int


BatchHandler = Callable[[DataFrame, BatchProgress], None]


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and batch size settings for a stream.

    By default the stream processes all available files and stops; the next run resumes from the
    checkpoint. With a ``poll_interval`` such as ``"1 minute"`` it runs until it is stopped.
    """

    files_per_batch: int | None = None
    poll_interval: str | None = None


def is_new_batch(table: PublishedTable, progress: BatchProgress) -> bool:
    """Return whether this batch has yet to be committed to ``table``.

    Every write to the table must record its ``progress``. Raises if the table was written under a
    different checkpoint, because there is then no way to tell which input files it already contains.
    """
    last_commit = {"stream_id": progress["stream_id"], "batch_id": -1} | table.notes
    if (
        progress["stream_id"] != last_commit["stream_id"]
        or progress["batch_id"] < last_commit["batch_id"]
    ):
        raise RuntimeError(
            f"the checkpoint that {table.path} was written under is lost; "
            "restore it, or start again in a new output folder"
        )
    return progress["batch_id"] > last_commit["batch_id"]


def deduplicate_by_key(
    key: str, processed_keys: PublishedTable, handler: BatchHandler
) -> BatchHandler:
    """Wrap ``handler`` so that it receives each ``key`` once, despite duplicate or late deliveries.

    Keys are tracked in the ``processed_keys`` table. Streaming ``dropDuplicates`` would keep them all
    in executor state indefinitely, and would shuffle every duplicate of a key to a single task.
    """

    def handle_new_records(batch_df: DataFrame, progress: BatchProgress) -> None:
        if is_new_batch(processed_keys, progress):
            new_df = materialize(deduplicate_new_records(batch_df, key, processed_keys))
            handler(new_df, progress)
            processed_keys.append(new_df.select(key), **progress)

    return handle_new_records


def run_stream(
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    output: OutputFolder,
    pace: TriggerOptions,
) -> None:
    """Call ``handler`` on every micro-batch of ``stream_df``, checkpointing in the output folder.

    The last batch may be replayed after a restart, so ``handler`` must be idempotent.
    """
    checkpoint = Folder(output.spark, f"{output.path}/checkpoints/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(checkpoint.read_text("metadata"))["id"]
        with intermediates():
            handler(batch_df, BatchProgress(stream_id=stream_id, batch_id=batch_id))

    writer = stream_df.writeStream.foreachBatch(process_batch)
    if pace.poll_interval:
        writer = writer.trigger(processingTime=pace.poll_interval)
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start(checkpointLocation=checkpoint.url)
    try:
        query.awaitTermination()
    finally:
        query.stop()
