"""Helpers for Hadoop file system paths and the cluster's shared scratch storage."""

from __future__ import annotations

import math
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


class Location:
    """A file or folder on any Hadoop file system. Intended for metadata; use Spark to read and write data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def version(self) -> str:
        """Return a fingerprint of the size and modification time, or an empty string if the path is missing."""
        return f"{self.size()} bytes at {self.modified_at()}" if self.exists() else ""

    def matching(self, pattern: str) -> list[Location]:
        """Return the locations under this folder that match a glob pattern."""
        statuses = self._files.globStatus((self / pattern)._path) or []
        return [
            Location(self.spark, status.getPath().toString()) for status in statuses
        ]

    def child_names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def claim(self) -> bool:
        """Create an empty file at this path; return False if it already exists."""
        return self._files.createNewFile(self._path)

    def read_text(self) -> str:
        """Read a small text file; return an empty string if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._path)) as stream:
            stream.write(text.encode())

    def _remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def get_shared_dir(spark: SparkSession) -> str:
    """The library's corner of ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder. Spark ML
    cuts the lineage of its iterations in the same place.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not root and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="touchline-"))
    root = root or sc.getCheckpointDir()
    return f"{root.rstrip('/')}/touchline"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss, supports column pruning and gives the optimizer
    accurate size statistics. It is deleted when the application exits.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    frame.write.parquet(path)
    Location(spark, path)._remove_at_exit()
    return spark.read.schema(frame.schema).parquet(path)


def compute_partition_count(size: int, min_partitions: int) -> int:
    """Return the number of roughly 128 MB partitions needed for ``size`` bytes, at least ``min_partitions``."""
    return max(min_partitions, math.ceil(size / TARGET_PARTITION_BYTES))
