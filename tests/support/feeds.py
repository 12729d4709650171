"""Helpers for simulating incremental file arrival and crashes in streaming jobs."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.rows import to_arrow_table

# Arrival timestamp column for each streaming source table.
ARRIVAL_TIME_COLUMNS = {"live_feed": "ingestion_ts", "feed_files": "landed_at"}


class FeedSimulator:
    """Copy a source directory's static tables, then populate the streaming tables one file at a time."""

    def __init__(self, source_dir: str, target_dir: Path):
        self.data_dir = str(target_dir)
        self._source = Path(source_dir)
        self._files = 0
        streaming_dirs = [f"{table}.parquet" for table in ARRIVAL_TIME_COLUMNS]
        shutil.copytree(source_dir, target_dir, ignore=lambda *_: streaming_dirs)
        for name in streaming_dirs:
            (target_dir / name).mkdir()

    def deliver(self, *deliveries: dict) -> None:
        """Write the deliveries to ``live_feed`` as a single file."""
        self._land("live_feed", to_arrow_table("live_feed", list(deliveries)))

    def deliver_part(self, part_index: int, num_parts: int) -> None:
        """Split each streaming source table into ``num_parts`` equal slices in arrival order and write one slice."""
        for table, arrival_column in ARRIVAL_TIME_COLUMNS.items():
            rows = pq.read_table(self._source / f"{table}.parquet").sort_by(
                arrival_column
            )
            self._land(
                table,
                rows[
                    len(rows)
                    * part_index
                    // num_parts : len(rows)
                    * (part_index + 1)
                    // num_parts
                ],
            )

    def _land(self, table: str, rows: pa.Table) -> None:
        self._files += 1
        staging_path = Path(self.data_dir, "unfinished")
        pq.write_table(rows, staging_path)
        # Spark processes files in modification time order.
        os.utime(staging_path, (self._files, self._files))
        staging_path.rename(
            Path(self.data_dir, f"{table}.parquet", f"{self._files}.parquet")
        )


def delete_last_commits(warehouse_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commit_dirs = list(Path(warehouse_dir).glob("_state/*/checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(file.name) for file in commit_dir.iterdir() if file.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
