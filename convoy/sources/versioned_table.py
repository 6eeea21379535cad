"""A table replaced as a whole: readers see all old rows or all new ones, never a mix.

Every change writes a complete new version into a folder of its own.  Spark
puts its ``_SUCCESS`` mark there last, and the newest marked version is the
table; so a write that stops half way changes nothing.  Earlier versions stay,
for readers still at work on them.  One job at a time may write.

Meant for tables small enough to rewrite: reports, tags, vehicles.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"v\d{8}")


class VersionedTable:
    """A table at ``path`` (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> dict[str, bool]:
        """Version folders and whether each is complete; fails on a folder that holds other data."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        root = hadoop.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        names = [n for n in names if n[0] not in "._"]
        if not all(map(_VERSION.fullmatch, names)):
            raise ValueError(f"{self.path} holds something other than a versioned table")
        return {n: fs.exists(hadoop.Path(root, f"{n}/_SUCCESS")) for n in names}

    def exists(self) -> bool:
        return any(self._versions().values())

    def read(self) -> DataFrame:
        """The newest complete version; later changes don't affect the result."""
        complete = [n for n, done in self._versions().items() if done]
        if not complete:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.spark.read.parquet(f"{self.path}/{max(complete)}")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows``, which may derive from the table itself, its whole content."""
        last = max(self._versions(), default="v0")
        (rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
         .parquet(f"{self.path}/v{int(last[1:]) + 1:08d}"))
        return self.read()
