"""Tables that change in one step, whatever stops in the middle.

A table root holds data folders, each written once under a new name, and
numbered version files that say which folders make up the table.  A change
writes its data first and then adds the next version file with one rename: a
run that stops before the rename leaves the table as it was, and a repeated run
starts again from the last version.  Nothing depends on run ids, on the order
of attempts or on how the session overwrites partitions.  Readers keep what
they opened, since data folders are never changed; folders of older versions
stay until they are cleared away outside.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSIONS = "versions"


class VersionedTable:
    """The versions of one table root; each is a dictionary of names and folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    @property
    def _fs(self):
        return self._path(VERSIONS).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def number(self) -> int:
        """The newest version, or 0 before the first."""
        folder = self._path(VERSIONS)
        if not self._fs.exists(folder):
            return 0
        names = [status.getPath().getName() for status in self._fs.listStatus(folder)]
        return max((int(name.removesuffix(".json")) for name in names if name.endswith(".json")), default=0)

    def content(self, number: int | None = None) -> dict:
        """What a version holds, the newest by default; empty before the first."""
        number = self.number() if number is None else number
        if not number:
            return {}
        stream = self._fs.open(self._path(f"{VERSIONS}/{number:010d}.json"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def commit(self, content: dict, after: int) -> int:
        """Make ``content`` the version that follows ``after``; fails if another run was faster."""
        draft = self._path(f"{VERSIONS}/{uuid.uuid4().hex}.draft")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(json.dumps(content).encode()))
        stream.close()
        target = self._path(f"{VERSIONS}/{after + 1:010d}.json")
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"{self.root} was changed by another run; run this one again")
        return after + 1

    def write(self, df: DataFrame, partition_column: str | None = None) -> str:
        """Write a new data folder; returns its name under the root."""
        name = f"data/{uuid.uuid4().hex}"
        writer = df.write.partitionBy(partition_column) if partition_column else df.write
        writer.parquet(f"{self.root}/{name}")
        return name

    def partitions(self, name: str) -> dict[str, str]:
        """Partition values of a data folder and their folders."""
        folders = [status.getPath().getName() for status in self._fs.listStatus(self._path(name)) if status.isDirectory()]
        return {folder.split("=", 1)[1]: f"{name}/{folder}" for folder in folders if "=" in folder}

    def read(self, names: list[str], schema) -> DataFrame:
        """Data folders as one table; no folders give an empty one."""
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{name}" for name in names])
