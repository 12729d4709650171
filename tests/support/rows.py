"""Input row factories with defaults, so that a test specifies only the relevant columns.

All teams, players and matches are synthetic.
"""

from __future__ import annotations

import itertools
import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.sources.landing import (
    EVENT_FILES,
    FEED_FILES,
    LINEUP_FILES,
    MATCH_FILES,
    PACKED_FILE_SCHEMA,
)
from touchline.sources.tables import EVENTS, LEAGUES, LINEUPS, LIVE_FEED, RECORDS

SCHEMAS = {
    **{
        table.name: table.schema
        for table in (EVENTS, RECORDS, LINEUPS, LIVE_FEED, LEAGUES)
    },
    **{
        source.name: PACKED_FILE_SCHEMA
        for source in (MATCH_FILES, EVENT_FILES, LINEUP_FILES, FEED_FILES)
    },
}

# 30 minutes before the daylight-saving gap in the test session's time zone.
KICK_OFF = datetime(2025, 3, 9, 1, 30)

_id_counter = itertools.count()


def event(kind: str | None = "Carry", payload: dict | None = None, **overrides) -> dict:
    return {
        "event_id": f"event-{next(_id_counter)}",
        "match_id": 1,
        "event_index": 1,
        "match_period": 1,
        "match_minute": 10,
        "event_type_id": 1,
        "event_type_name": kind,
        "team_id": 1,
        "team_name": "Team 1",
        "player_id": 11,
        "player_name": "Ada Example",
        "location_x": 100.0,
        "location_y": 40.0,
        "raw_json": json.dumps(payload or {}),
        "ingestion_ts": datetime(2020, 1, 1),
        **overrides,
    }


def shot(xg: float | str | None = 0.1, outcome: str = "Off T", **overrides) -> dict:
    return event(
        "Shot", {"shot": {"xg": xg, "outcome": {"name": outcome}}}, **overrides
    )


def make_pass(start: tuple[float, float], end: tuple[float, ...], **overrides) -> dict:
    return event(
        "Pass",
        {"pass": {"end_location": end}},
        location_x=start[0],
        location_y=start[1],
        **overrides,
    )


def make_feed_event(
    event_row: dict, happened: float = 0, arrived: float | None = None
) -> dict:
    """Build a live feed row; event time (``happened``) and ingestion time (``arrived``) are minutes after kick-off."""
    return {
        **event_row,
        "event_ts": KICK_OFF + timedelta(minutes=happened),
        "ingestion_ts": KICK_OFF
        + timedelta(minutes=happened if arrived is None else arrived),
    }


def record(
    match_id: int = 1,
    teams: tuple[int, int] = (1, 2),
    score: tuple = (1, 0),
    **overrides,
) -> dict:
    return {
        "match_id": match_id,
        "match_date": "2020-01-01",
        "competition_id": 1,
        "season_id": 1,
        "home_team_id": teams[0],
        "home_team_name": f"Team {teams[0]}",
        "away_team_id": teams[1],
        "away_team_name": f"Team {teams[1]}",
        "home_score": score[0],
        "away_score": score[1],
        "last_updated": "2020-01-02T00:00:00",
        **overrides,
    }


def make_lineup_entry(
    match_id: int,
    team_id: int,
    player_id: int,
    position: str = "Center Forward",
    **overrides,
) -> dict:
    return {
        "match_id": match_id,
        "team_id": team_id,
        "team_name": f"Team {team_id}",
        "player_id": player_id,
        "player_name": f"Player {player_id}",
        "positions_json": json.dumps([{"position": position, "from": "00:00"}]),
        "raw_json": "{}",
        "ingestion_ts": datetime(2020, 1, 1),
        **overrides,
    }


def make_raw_file(path: str, body: str | list, minute: int = 0) -> dict:
    """Build a raw file row; a list body is serialized as multi-line JSON."""
    text = (
        body
        if isinstance(body, str)
        else json.dumps(body, indent=1, ensure_ascii=False)
    )
    return {
        "file_path": path,
        "body": text,
        "landed_at": KICK_OFF + timedelta(minutes=minute),
    }


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` as Parquet; unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in {*SCHEMAS, *tables}:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> Path:
    """Append a Parquet part file to a table's directory."""
    path = data_dir / f"{table_name}.parquet" / f"{next(_id_counter)}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(to_arrow_table(table_name, rows), path)
    return path


def make_unreadable(path: Path) -> None:
    """Zero out a file, preserving its size and timestamps, so that reading it fails but listing it does not."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
