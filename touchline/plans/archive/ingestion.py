"""Ingest raw JSON files into the typed bronze tables.

Each file is accepted or rejected as a whole: its path must match the expected pattern and its body
must be a single JSON array of objects. Invalid files are quarantined in a separate table. Nothing is
dropped from a valid file: a value that does not match its column type becomes null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import (
    prevent_filter_pushdown,
    is_valid_json,
    merge_json_objects,
    parse_json,
    drop_json_fields,
)
from touchline.registry import entry_point
from touchline.sources.landing import (
    EVENT_FILES,
    LINEUP_FILES,
    MATCH_FILES,
    RawFileSource,
)
from touchline.sources.storage import materialize
from touchline.sources.warehouse import Table, Warehouse

# Raw fields that are extracted into columns. Declaring a field as string keeps an object or array as JSON.
_ENTITY_SCHEMA = "struct<id: bigint, name: string>"
RAW_MATCH_SCHEMA = f"""
    match_id bigint, match_date string, kick_off string, home_score bigint, away_score bigint,
    match_status string, match_week bigint, last_updated string,
    competition struct<competition_id: bigint, competition_name: string, country_name: string>,
    home_team struct<home_team_id: bigint, home_team_name: string, country: {_ENTITY_SCHEMA}>,
    away_team struct<away_team_id: bigint, away_team_name: string, country: {_ENTITY_SCHEMA}>,
    competition_stage {_ENTITY_SCHEMA}, stadium {_ENTITY_SCHEMA}, referee {_ENTITY_SCHEMA}
"""
RAW_EVENT_SCHEMA = f"""
    id string, index int, period int, minute int, second int, timestamp string,
    type {_ENTITY_SCHEMA}, team {_ENTITY_SCHEMA}, player {_ENTITY_SCHEMA}, location array<double>
"""
RAW_LINEUP_SCHEMA = "team_id bigint, team_name string, lineup array<string>"
RAW_PLAYER_SCHEMA = f"""
    player_id bigint, player_name string, player_nickname string, jersey_number int,
    country {_ENTITY_SCHEMA}, cards string, positions string
"""


def _to_raw_json(json_col: str, *added_columns: str) -> Column:
    """Serialize a record's non-null fields, including unknown ones. Added columns override same-named fields."""
    source_fields = drop_json_fields(F.col(json_col), added_columns)
    return merge_json_objects(source_fields, F.to_json(F.struct(*added_columns))).alias(
        "raw_json"
    )


def _parse_record(json_col: str, schema: str) -> Column:
    """Parse JSON from a file that has already passed validation."""
    return parse_json(json_col, schema, known_valid=True)


def _json_array_or_null(json_col: str) -> Column:
    return F.when(F.col(json_col).startswith("["), F.col(json_col))


def bronze_matches(records: DataFrame) -> DataFrame:
    """Return one row per delivered match version, keeping nested structs and adding flat columns for both teams."""
    return records.withColumn("raw", _parse_record("record", RAW_MATCH_SCHEMA)).select(
        "raw.*",
        "competition_id",
        "season_id",
        "raw.home_team.home_team_id",
        "raw.home_team.home_team_name",
        "raw.away_team.away_team_id",
        "raw.away_team.away_team_name",
        _to_raw_json("record"),
    )


def bronze_events(records: DataFrame) -> DataFrame:
    """Flatten each event into one row, keeping the full payload in ``raw_json`` to preserve unknown fields."""
    parsed = records.select(
        "match_id",
        _parse_record("record", RAW_EVENT_SCHEMA).alias("raw"),
        _to_raw_json("record", "match_id"),
    )
    return parsed.selectExpr(
        "raw.id AS event_id",
        "match_id",
        "raw.index AS event_index",
        "raw.period AS match_period",
        "raw.minute AS match_minute",
        "raw.second AS match_second",
        "raw.timestamp AS period_clock",
        "raw.type.id AS event_type_id",
        "raw.type.name AS event_type_name",
        "raw.team.id AS team_id",
        "raw.team.name AS team_name",
        "raw.player.id AS player_id",
        "raw.player.name AS player_name",
        "get(raw.location, 0) AS location_x",
        "get(raw.location, 1) AS location_y",
        "raw_json",
    )


def bronze_lineups(records: DataFrame) -> DataFrame:
    """Explode each team's lineup into one row per player."""
    team_columns = ["match_id", "team_id", "team_name"]
    lineups = records.select(
        "match_id", F.inline(F.array(_parse_record("record", RAW_LINEUP_SCHEMA)))
    )
    players = lineups.select(*team_columns, F.explode("lineup").alias("player"))
    return players.withColumn("raw", _parse_record("player", RAW_PLAYER_SCHEMA)).select(
        *team_columns,
        "raw.player_id",
        "raw.player_name",
        "raw.player_nickname",
        "raw.jersey_number",
        F.col("raw.country.id").alias("country_id"),
        F.col("raw.country.name").alias("country_name"),
        _json_array_or_null("raw.cards").alias("cards_json"),
        _json_array_or_null("raw.positions").alias("positions_json"),
        _to_raw_json("player", *team_columns),
    )


@dataclass(frozen=True)
class BronzeLoad:
    """Loader for one raw file source and its bronze table. File paths follow ``folder/<path_ids>.json``."""

    files: RawFileSource
    path_ids: tuple[str, ...]
    flatten: Callable[[DataFrame], DataFrame]
    table: Table

    @property
    def rejects(self) -> Table:
        return Table(
            f"bronze.rejected_{self.files.name}",
            "bronze",
            f"Files left out of {self.table.name}",
        )

    @property
    def _path_pattern(self) -> str:
        return f"^{self.files.folder}" + "/([0-9]+)" * len(self.path_ids) + r"\.json\z"

    def with_reason(self, files: DataFrame) -> DataFrame:
        """Validate each file and add its rejection ``reason``, which is null for valid files."""
        # Parsing records as empty structs skips their contents, which is far cheaper than deserializing them.
        is_valid = F.forall(
            parse_json("body", "array<struct<unused: string>>"),
            lambda record: record.isNotNull(),
        )
        reason = (
            F.when(~F.col("file_path").rlike(self._path_pattern), "unexpected_path")
            .when(is_valid, None)
            .when(~is_valid_json("body"), "malformed_json")
            .when(F.col("body").rlike(r"^\s*\["), "not_all_objects")
            .otherwise("not_an_array")
        )
        return files.withColumn("reason", prevent_filter_pushdown(reason))

    def records(self, valid_files: DataFrame) -> DataFrame:
        """Explode files into one row per object, with its JSON text as ``record`` and the ids from the file path."""
        id_columns = (
            F.regexp_extract("file_path", self._path_pattern, group)
            .try_cast("bigint")
            .alias(name)
            for group, name in enumerate(self.path_ids, start=1)
        )
        files_with_ids = valid_files.select(*id_columns, "body")
        return files_with_ids.select(
            *self.path_ids,
            F.explode(_parse_record("body", "array<string>")).alias("record"),
        )

    def accepted(self, files: DataFrame) -> DataFrame:
        """Return the files that pass validation."""
        return self.with_reason(files).filter("reason IS NULL").select(*files.columns)

    def rejected(self, files: DataFrame) -> DataFrame:
        """Return the files that fail validation, with their full contents and rejection reason."""
        return (
            self.with_reason(files)
            .filter("reason IS NOT NULL")
            .select(*files.columns, "reason")
        )

    def run(self, warehouse: Warehouse, data_dir: str) -> DataFrame:
        """Overwrite the rejected-files table, then overwrite the bronze table and return it as written.

        Each file is validated only once: valid files are selected by an anti join against the rejected files.
        """
        files = self.files.read(warehouse.spark, data_dir)
        rejected_files = warehouse.replace(
            self.rejects, self.rejected(files), stamp="ingestion_ts"
        )
        valid_files = files.join(
            materialize(rejected_files.select("file_path")), "file_path", "left_anti"
        )
        return warehouse.replace(
            self.table, self.flatten(self.records(valid_files)), stamp="ingestion_ts"
        )


MATCHES_LOAD = BronzeLoad(
    MATCH_FILES,
    ("competition_id", "season_id"),
    bronze_matches,
    Table(
        "bronze.matches",
        "bronze",
        "Every delivered version of every match",
        checks=(
            "count(DISTINCT match_id) AS matches",
            "count(DISTINCT competition_id) AS competitions",
            "count(DISTINCT season_id) AS seasons",
        ),
    ),
)
EVENTS_LOAD = BronzeLoad(
    EVENT_FILES,
    ("match_id",),
    bronze_events,
    Table(
        "bronze.events",
        "bronze",
        "Match events, flat, each with its whole payload",
        checks=(
            "count(*) AS events",
            "count(DISTINCT match_id) AS matches",
            "count(DISTINCT event_type_name) AS event_types",
        ),
    ),
)
LINEUPS_LOAD = BronzeLoad(
    LINEUP_FILES,
    ("match_id",),
    bronze_lineups,
    Table(
        "bronze.lineups",
        "bronze",
        "Team sheets, one row per listed player",
        checks=(
            "count(*) AS listings",
            "count(DISTINCT match_id) AS matches",
            "count(DISTINCT team_id) AS teams",
            "count(DISTINCT player_id) AS players",
            "count(DISTINCT country_id) AS countries",
        ),
    ),
)
BRONZE_LOADS = (MATCHES_LOAD, EVENTS_LOAD, LINEUPS_LOAD)


@entry_point
def ingest_matches_bronze(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``bronze.matches`` from the season files and return it with its structs flattened.

    Every delivered version of a match keeps its row; choosing the current one is left to the readers.
    Competition and season come from the file's path, whatever its body says.
    """
    return MATCHES_LOAD.run(Warehouse(spark, warehouse_dir), data_dir).selectExpr(
        "match_id",
        "match_date",
        "kick_off",
        "competition_id",
        "season_id",
        "competition.competition_name",
        "competition_stage.name AS stage_name",
        "home_team_id",
        "home_team_name",
        "away_team_id",
        "away_team_name",
        "home_score",
        "away_score",
        "match_status",
        "match_week",
        "stadium.name AS stadium_name",
        "referee.name AS referee_name",
        "last_updated",
    )


@entry_point
def ingest_events_bronze(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``bronze.events`` from the per-match event files.

    The common fields become typed columns and the match id comes from the file's name. ``raw_json``
    keeps the whole event, so a field that matters later needs no new load.
    """
    return EVENTS_LOAD.run(Warehouse(spark, warehouse_dir), data_dir)


@entry_point
def ingest_lineups_bronze(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``bronze.lineups`` from the per-match team sheets.

    There is one row per listed player, unused substitutes and repeats included. Cards and positions
    stay JSON arrays.
    """
    return LINEUPS_LOAD.run(Warehouse(spark, warehouse_dir), data_dir)
