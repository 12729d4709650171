"""Source table definitions and schemas.

A data directory stores each table as ``NAME.parquet``, either a single file or a directory of files.
A warehouse can also be used as a data directory, with its bronze tables replacing the archive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from touchline.sources.storage import Location


def build_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader for new files, oldest first. With no limit, one batch reads all pending files."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@dataclass(frozen=True)
class SourceTable:
    """A Parquet source with an explicit schema, which avoids a Spark schema inference job."""

    name: str
    schema: str
    warehouse_folder: str | None = None
    required: tuple[str, ...] = ()

    def locate(self, spark: SparkSession, data_dir: str) -> Location:
        location = Location(spark, f"{data_dir}/{self.name}.parquet")
        if self.warehouse_folder and not location.exists():
            warehouse_location = Location(spark, f"{data_dir}/{self.warehouse_folder}")
            if warehouse_location.exists():
                return warehouse_location
        return location

    def size(self, spark: SparkSession, data_dir: str) -> int:
        """Return the table's storage size in bytes."""
        return self.locate(spark, data_dir).size()

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter out rows with a null ``required`` column; bronze retains rows that failed to parse."""
        return df.filter(
            " AND ".join(f"{column} IS NOT NULL" for column in self.required) or "true"
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return spark.read.schema(self.schema).parquet()

    def read_all(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all rows without filtering."""
        return spark.read.schema(self.schema).parquet(self.locate(spark, data_dir).path)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the rows whose ``required`` columns are all non-null."""
        return self.usable(self.read_all(spark, data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream."""
        location = self.locate(spark, data_dir)
        # File streams require a directory or a glob, so match a single file with a glob.
        path = (
            f"{data_dir}/{{{self.name}.parquet}}"
            if location.is_file()
            else location.path
        )
        return build_stream_reader(spark, self.schema, files_per_batch).parquet(path)


EVENTS = SourceTable(
    "match_events",
    """
    event_id string, match_id bigint, event_index int, match_period int, match_minute int,
    match_second int, period_clock string, event_type_id bigint, event_type_name string,
    team_id bigint, team_name string, player_id bigint, player_name string,
    location_x double, location_y double, raw_json string, ingestion_ts timestamp_ntz
    """,
    "bronze/events",
)

RECORDS = SourceTable(
    "match_records",
    """
    match_id bigint, match_date string, kick_off string, competition_id bigint, season_id bigint,
    competition struct<competition_id: bigint, competition_name: string, country_name: string>,
    competition_stage struct<id: bigint, name: string>,
    home_team_id bigint, home_team_name string, away_team_id bigint, away_team_name string,
    home_score bigint, away_score bigint, match_status string, match_week bigint,
    stadium struct<id: bigint, name: string>, referee struct<id: bigint, name: string>,
    last_updated string
    """,
    "bronze/matches",
    required=("match_id", "match_date", "last_updated", "home_team_id", "away_team_id"),
)

LINEUPS = SourceTable(
    "match_lineups",
    """
    match_id bigint, team_id bigint, team_name string, player_id bigint, player_name string,
    player_nickname string, jersey_number int, country_id bigint, country_name string,
    cards_json string, positions_json string, raw_json string, ingestion_ts timestamp_ntz
    """,
    "bronze/lineups",
    required=("team_id", "player_id"),
)

LIVE_FEED = SourceTable(
    "live_feed",
    """
    event_id string, match_id bigint, event_index int, match_period int, match_minute int,
    match_second int, period_clock string, event_type_name string, team_id bigint,
    team_name string, player_id bigint, player_name string, location_x double, location_y double,
    raw_json string, event_ts timestamp_ntz, ingestion_ts timestamp_ntz
    """,
)

LEAGUES = SourceTable(
    "league_teams", "team_id bigint, team_name string, league string, league_order int"
)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived match events."""
    return EVENTS.read(spark, data_dir)
