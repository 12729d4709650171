"""Read raw landing zone files as rows of ``file_path``, ``body``, ``landed_at`` and ``n_bytes``.

Files are either stored individually under ``matches/``, ``events/``, ``lineups/`` and ``live/``, or
packed into Parquet tables to avoid the small files problem. Jobs get the same schema from both layouts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from touchline.functions.clock import to_utc_ntz
from touchline.sources.storage import Location
from touchline.sources.tables import SourceTable, build_stream_reader

PACKED_FILE_SCHEMA = "file_path string, body string, landed_at timestamp_ntz"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SCHEME_AND_HOST = r"^[^/:]+:(//[^/]*)?"


@dataclass(frozen=True)
class RawFileSource:
    """A raw file source that reads the packed table ``name`` if it exists, otherwise the files in ``folder``."""

    name: str
    folder: str

    @property
    def _packed(self) -> SourceTable:
        return SourceTable(self.name, PACKED_FILE_SCHEMA)

    def _is_packed(self, spark: SparkSession, data_dir: str) -> bool:
        return self._packed.locate(spark, data_dir).exists()

    def locate(self, spark: SparkSession, data_dir: str) -> Location:
        packed = self._packed.locate(spark, data_dir)
        return (
            packed if packed.exists() else Location(spark, f"{data_dir}/{self.folder}")
        )

    def size(self, spark: SparkSession, data_dir: str) -> int:
        """Return the total stored size of all files in bytes."""
        return self.locate(spark, data_dir).size()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the current files as a batch. Unpacked hidden files are included with an empty body."""
        if self._is_packed(spark, data_dir):
            return _with_size(self._packed.read(spark, data_dir))
        folder = self.locate(spark, data_dir)
        scanned = _scan(spark.read, folder)
        return self._as_landed(
            scanned.unionByName(_find_skipped_files(scanned, folder)), folder
        )

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream files as they arrive. For a packed table, ``files_per_batch`` counts Parquet files."""
        if self._is_packed(spark, data_dir):
            return _with_size(self._packed.stream(spark, data_dir, files_per_batch))
        folder = self.locate(spark, data_dir)
        return self._as_landed(
            _scan(
                build_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch), folder
            ),
            folder,
        )

    def _as_landed(self, files: DataFrame, folder: Location) -> DataFrame:
        relative_path = F.substr("path", F.lit(len(folder.full_path()) + 1))
        return files.select(
            F.concat(F.lit(self.folder), relative_path).alias("file_path"),
            F.col("content").cast("string").alias("body"),
            to_utc_ntz("modificationTime").alias("landed_at"),
            F.col("length").alias("n_bytes"),
        )


def _scan(reader: DataFrameReader | DataStreamReader, folder: Location) -> DataFrame:
    return (
        reader.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder.path)
    )


def _find_skipped_files(scanned: DataFrame, folder: Location) -> DataFrame:
    """Find the files a scan skips: empty files and those whose file or folder name starts with ``_`` or ``.``.

    Empty files come from Spark's parallel file listing, and hidden files from one glob per directory
    level. Only these few files need individual metadata lookups.
    """
    spark = folder.spark
    listed_paths = [unquote(urlsplit(uri).path) for uri in scanned.inputFiles()]
    root = re.sub(_SCHEME_AND_HOST, "", folder.full_path())
    non_empty_files = scanned.select(
        F.regexp_replace("path", _SCHEME_AND_HOST, "").alias("path")
    )
    empty_files = spark.createDataFrame(zip(listed_paths), "path string").join(
        non_empty_files, "path", "left_anti"
    )
    to_visit = [folder / row.path[len(root) + 1 :] for row in empty_files.collect()]
    for depth in range(
        max((path.count("/") - root.count("/") for path in listed_paths), default=1) + 1
    ):
        to_visit += folder.matching("*/" * depth + "[_.]*")

    files = {}
    while to_visit:
        entry = to_visit.pop()
        if entry.is_file():
            files[entry.full_path()] = (
                datetime.fromtimestamp(entry.modified_at() / 1000, timezone.utc),
                entry.size(),
            )
        else:
            to_visit += entry.matching("*")
    return spark.createDataFrame(
        [(path, *metadata, b"") for path, metadata in files.items()],
        _BINARY_FILE_SCHEMA,
    )


def _with_size(files: DataFrame) -> DataFrame:
    return files.withColumn("n_bytes", F.octet_length("body").cast("bigint"))


MATCH_FILES = RawFileSource("match_files", "matches")
EVENT_FILES = RawFileSource("event_files", "events")
LINEUP_FILES = RawFileSource("lineup_files", "lineups")
FEED_FILES = RawFileSource("feed_files", "live")
