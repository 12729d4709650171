"""Full refresh of the warehouse from the raw files."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.ml.states import TRAINING_STATES, write_training_states
from touchline.operators.joins import union_by_name
from touchline.plans.archive.ingestion import (
    BRONZE_LOADS,
    EVENTS_LOAD,
    LINEUPS_LOAD,
    MATCHES_LOAD,
)
from touchline.plans.players.careers import CAREER_STATS, write_careers
from touchline.plans.players.matchups import PLAYER_VS_TEAM, write_matchups
from touchline.plans.teams.form import TEAM_FORM, write_team_form
from touchline.plans.teams.head_to_head import H2H_RECORDS, write_head_to_head
from touchline.plans.teams.results import get_played_matches, to_team_results
from touchline.registry import entry_point
from touchline.session import run_concurrently
from touchline.sources.tables import EVENTS, LINEUPS, RECORDS
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@entry_point
def rebuild_warehouse_from_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the bronze tables, then the downstream silver and training tables, and return their row counts.

    Every table is fully overwritten, so an interrupted run is safe to retry.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bronze_jobs = {
        load.table: partial(load.run, warehouse, data_dir) for load in BRONZE_LOADS
    }
    written_tables = dict(
        zip(bronze_jobs, run_concurrently(spark, bronze_jobs.values()))
    )

    match_records = RECORDS.usable(written_tables[MATCHES_LOAD.table])
    lineups = LINEUPS.usable(written_tables[LINEUPS_LOAD.table])
    events = warehouse.read(EVENTS_LOAD.table, EVENTS.schema)
    team_results = to_team_results(get_played_matches(match_records))
    downstream_jobs = {
        CAREER_STATS: partial(write_careers, warehouse, events),
        TEAM_FORM: partial(write_team_form, warehouse, team_results),
        H2H_RECORDS: partial(write_head_to_head, warehouse, team_results),
        PLAYER_VS_TEAM: partial(write_matchups, warehouse, events, lineups),
        TRAINING_STATES: partial(
            write_training_states, warehouse, match_records, events
        ),
    }
    written_tables.update(
        zip(downstream_jobs, run_concurrently(spark, downstream_jobs.values()))
    )

    for table in written_tables:
        log.info("%s: %s", table.name, warehouse.describe(table))
    return union_by_name(
        df.agg(F.lit(table.name).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in written_tables.items()
    )
