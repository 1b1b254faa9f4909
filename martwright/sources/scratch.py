"""Intermediate results, materialized in the shared folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import resolve_hadoop_path

# Below this size, a shuffle costs more than processing the data in a single task.
_TINY_BYTES = 1 << 20

_scope: ContextVar[list[_IntermediateResult] | None] = ContextVar(
    "intermediates", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/martwright-{label}-{uuid.uuid4().hex}"


class _IntermediateResult:
    """A temporary Parquet folder created by this object; the only data the package ever deletes."""

    def __init__(self, df: DataFrame) -> None:
        self.url = new_scratch_path(df.sparkSession, "intermediate")
        df.write.parquet(self.url)
        self._system, self._path = resolve_hadoop_path(df.sparkSession, self.url)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This truncates lineage, keeps nondeterministic values stable across task retries, and gives
    downstream joins accurate size statistics. The files are deleted when the application or the
    enclosing ``intermediates`` block exits.
    """
    result = _IntermediateResult(df)
    if (scope := _scope.get()) is not None:
        scope.append(result)
    return df.sparkSession.read.schema(df.schema).parquet(result.url)


def fits_single_task(df: DataFrame) -> bool:
    """Return whether the estimated size of a file-backed DataFrame is small enough for one task."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < _TINY_BYTES


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small file-backed DataFrame to one partition so that aggregations need no shuffle."""
    return df.coalesce(1) if fits_single_task(df) else df


@contextmanager
def intermediates() -> Iterator[None]:
    """On exit, delete the files that ``materialize`` wrote inside the block."""
    results: list[_IntermediateResult] = []
    token = _scope.set(results)
    try:
        yield
    finally:
        _scope.reset(token)
        for result in results:
            result.remove()
