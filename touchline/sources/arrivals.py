"""Track which files of an input table an incremental job has not yet processed.

Tracking files rather than row timestamps also captures late-arriving data.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline.sources.storage import Location
from touchline.sources.tables import SourceTable

_FILE_METADATA_COLUMNS = ["path", "length", "modificationTime"]


class FileChangeTracker:
    """Compare a table's files with the manifest that the last successful run saved in ``state``.

    The comparison reads only file metadata.

    Attributes:
        all_rows: All rows in the table.
        new_rows: Rows from files that are not in the manifest.
        any_new: Whether any file is missing from the manifest.
        only_added: Whether every file in the manifest still exists unchanged, so no rows were removed.
    """

    def __init__(self, source: SourceTable, data_dir: str, state: Location):
        spark = state.spark
        self._list = state / "handled_files"
        self._list_is_valid = state / "handled_files_valid"
        # List files before reading the table, so a file that arrives in between is not marked as processed.
        listing = spark.read.format("binaryFile").load(
            source.locate(spark, data_dir).path
        )
        self._files = listing.select(*_FILE_METADATA_COLUMNS)
        self.all_rows = self.new_rows = source.read(spark, data_dir)
        self.any_new, self.only_added = True, False
        if self._list_is_valid.read_text():
            manifest = spark.read.parquet(self._list.path).withColumn(
                "was_there", F.lit(True)
            )
            joined = self._files.withColumn("is_there", F.lit(True)).join(
                manifest, _FILE_METADATA_COLUMNS, "full"
            )
            changed_files = joined.filter(
                "is_there IS NULL OR was_there IS NULL"
            ).collect()
            new_paths = [file.path for file in changed_files if file.is_there]
            self.new_rows = source.usable(
                spark.read.schema(source.schema).parquet(*new_paths)
            )
            self.any_new = bool(new_paths)
            self.only_added = len(new_paths) == len(changed_files)

    @property
    def unchanged(self) -> bool:
        """Whether the table is unchanged since the last successful run."""
        return self.only_added and not self.any_new

    def forget(self) -> None:
        """Invalidate the manifest, so that a run after an interruption treats every file as new."""
        self._list_is_valid.write_text("")

    def mark_handled(self) -> None:
        """Commit the manifest. If a run fails before this call, the next run reprocesses the same files."""
        self.forget()
        self._files.coalesce(1).write.mode("overwrite").parquet(self._list.path)
        self._list_is_valid.write_text("yes")
