"""Versioned Parquet tables with atomic commits.

Spark writes each change to a new folder, which is then committed by a numbered manifest listing the
folders that make up the table::

    <table>/write_id=<id>/[<partition>=<value>/]*.parquet
    <table>/_versions/00000003.json

A job that stops before writing the manifest leaves the table unchanged. Files are never overwritten
or deleted, so concurrent readers are unaffected. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.session import run_concurrently
from martwright.sources.files import Folder
from martwright.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Naming each write folder like a partition lets Spark discover the actual partitions beneath it.
_WRITE_ID_PREFIX = "write_id="

# The folder name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _get_latest_version(manifest_dir: Folder) -> int:
    filenames = [name for name in manifest_dir.names() if name.endswith(".json")]
    return int(filenames[-1].removesuffix(".json")) if filenames else 0


def _read_state(manifest_dir: Folder, version: int) -> dict[str, Any]:
    if not version:
        return {"folders": [], "notes": {}}
    return json.loads(manifest_dir.read_text(f"{version:08d}.json"))


def _find_unreferenced_folders(parent: Folder, state: dict[str, Any]) -> list[str]:
    referenced = {folder.split("/")[0] for folder in state["folders"]}
    write_folders = [
        name for name in parent.names() if name.startswith(_WRITE_ID_PREFIX)
    ]
    return [f"{parent.url}/{name}" for name in write_folders if name not in referenced]


class PublishedTable:
    """A table as of its latest version, optionally partitioned by one integer column.

    New files in a partition are sorted by ``sort_by`` to enable data skipping.

    ``notes`` are small metadata values committed with the data, such as the last batch applied.
    Each write merges its keyword arguments into the existing notes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = Folder(spark, f"{self.path}/_versions")
        self.version = _get_latest_version(self._versions)
        self._state = _read_state(self._versions, self.version)
        self.partition_by = self._state.get("partition_by", partition_by)
        self.sort_by = self._state.get("sort_by", list(sort_by))

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self._state["notes"]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._open(self._state["folders"])

    def read_partitions(self, partition_values: Collection[int | None]) -> DataFrame:
        """Read the given partitions of the current snapshot without listing the others."""
        return self._open(self._folders_of(partition_values))

    def read_since(self, version: int) -> DataFrame:
        """Read the current rows written after ``version`` without listing older folders."""
        old_folders = set(_read_state(self._versions, version)["folders"])
        return self._open(
            [folder for folder in self._state["folders"] if folder not in old_folders]
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files and split skewed partitions, then apply ``sort_by``."""
        if not self.partition_by:
            return df
        rebalanced_df = df.hint("rebalance", self.partition_by)
        if not self.sort_by:
            return rebalanced_df
        return rebalanced_df.sortWithinPartitions(self.partition_by, *self.sort_by)

    def replace(self, df: DataFrame, **notes: Any) -> PublishedTable:
        return self._write(self.arranged(df), [], notes)

    def replace_as_arranged(self, df: DataFrame, **notes: Any) -> PublishedTable:
        """Overwrite the table without a shuffle. Expects ``df`` sorted by partition and ``sort_by``."""
        return self._write(df, [], notes)

    def append(self, df: DataFrame, **notes: Any) -> PublishedTable:
        return self._write(self.arranged(df), self._state["folders"], notes)

    def replace_partitions(
        self, df: DataFrame, partition_values: Collection[int | None], **notes: Any
    ) -> PublishedTable:
        """Overwrite the given partitions with ``df`` without rewriting the others.

        ``df`` is not repartitioned, so call ``arranged`` on any rows not read from this table.
        """
        replaced_folders = set(self._folders_of(partition_values))
        retained_folders = [
            folder
            for folder in self._state["folders"]
            if folder not in replaced_folders
        ]
        return self._write(df, retained_folders, notes)

    def compact(self) -> PublishedTable:
        """Compact the small files left by repeated appends into evenly sized files."""
        df = self.read()
        return self.replace(df if self.partition_by else df.hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed writes, to delete while the table is idle."""
        return _find_unreferenced_folders(Folder(self.spark, self.path), self._state)

    def _folders_of(self, partition_values: Collection[int | None]) -> list[str]:
        suffixes = tuple(
            f"/{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partition_values
        )
        return [
            folder for folder in self._state["folders"] if folder.endswith(suffixes)
        ]

    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return StructType.fromJson(self._state["schema"])

    def _open(self, folders: list[str]) -> DataFrame:
        schema = self._schema()
        reader = self.spark.read.schema(schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not (self.partition_by and paths):
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.path).parquet(*paths).select(*schema.names)
        )

    def _write(
        self, df: DataFrame, retained_folders: list[str], notes: dict[str, Any]
    ) -> PublishedTable:
        if (
            retained_folders
            and df.schema.simpleString() != self._schema().simpleString()
        ):
            raise ValueError(f"the new rows do not have the columns of {self.path}")
        folder = f"{_WRITE_ID_PREFIX}{uuid.uuid4().hex}"
        target_path = f"{self.path}/{folder}"
        if self.partition_by:
            df.write.partitionBy(self.partition_by).parquet(target_path)
            names = Folder(self.spark, target_path).names()
            new_folders = [
                f"{folder}/{name}"
                for name in names
                if name.startswith(self.partition_by)
            ]
        else:
            df.write.parquet(target_path)
            new_folders = [folder]
        state = {
            "schema": df.schema.jsonValue(),
            "partition_by": self.partition_by,
            "sort_by": self.sort_by,
            "folders": retained_folders + new_folders,
            "notes": {**self.notes, **notes},
        }
        self._versions.create_text(f"{self.version + 1:08d}.json", json.dumps(state))
        self.version, self._state = self.version + 1, state
        log.info("published version %d of %s", self.version, self.path)
        return self


class OutputFolder:
    """The root folder for a job's output tables. Defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_scratch_path(spark, "output")

    def table(
        self, name: str, partition_by: str | None = None, sort_by: Sequence[str] = ()
    ) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.path}/{name}", partition_by, sort_by)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the new snapshot."""
        return self.table(name).replace(df).read()

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite independent tables concurrently and return the new snapshots by name."""
        write_tasks = (partial(self.publish, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def create_views(self) -> None:
        """Register the current version of each table as a temporary view of the same name."""
        for name in Folder(self.spark, self.path).names():
            if (table := self.table(name)).exists:
                table.read().createOrReplaceTempView(name)


class PublishedTableSet:
    """A group of tables replaced in one atomic commit to keep them mutually consistent."""

    def __init__(self, output: OutputFolder, name: str) -> None:
        self._spark = output.spark
        self._path = f"{output.path}/{name}"
        self._editions = Folder(self._spark, f"{self._path}/_editions")

    def current(self) -> OutputFolder:
        """Return the latest committed snapshot of the tables. Later replacements do not affect it."""
        if not (folders := self._latest()["folders"]):
            raise FileNotFoundError(f"nothing has been published at {self._path}")
        return OutputFolder(self._spark, f"{self._path}/{folders[0]}")

    @contextmanager
    def replacing(self) -> Iterator[OutputFolder]:
        """Yield an empty staging folder and commit its tables if the block exits without an error."""
        version = _get_latest_version(self._editions) + 1
        folder = f"{_WRITE_ID_PREFIX}{uuid.uuid4().hex}"
        yield OutputFolder(self._spark, f"{self._path}/{folder}")
        self._editions.create_text(
            f"{version:08d}.json", json.dumps({"folders": [folder]})
        )

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed writes, to delete while the tables are idle."""
        return _find_unreferenced_folders(
            Folder(self._spark, self._path), self._latest()
        )

    def _latest(self) -> dict[str, Any]:
        return _read_state(self._editions, _get_latest_version(self._editions))
