"""Read and write small files through the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, url: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``url``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(url)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, url: str) -> None:
        self.url = url
        self._system, self._path = resolve_hadoop_path(spark, url)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._path.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file; fail if it already exists."""
        target_path = self._path.suffix(f"/{name}")
        temp_path = self._path.suffix(f"/_draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())
