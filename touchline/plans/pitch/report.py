"""Run the full pitch analysis for each match and write the gold tables used by dashboards."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.pitch.heatmaps import count_touches_per_cell
from touchline.plans.pitch.passing import PassNetworks
from touchline.plans.pitch.shots import build_shot_map, match_summaries
from touchline.plans.teams.results import current_matches
from touchline.registry import entry_point
from touchline.session import run_concurrently
from touchline.sources.tables import RECORDS, read_events
from touchline.sources.warehouse import Table, Warehouse

TOUCH_HEATMAPS = Table(
    "gold.touch_heatmaps", "gold", "Touches per match, player and hexagonal cell"
)
NETWORK_NODES = Table(
    "gold.pass_network_nodes", "gold", "Key passers per match and team"
)
NETWORK_EDGES = Table(
    "gold.pass_network_edges", "gold", "Strong passing links per match and team"
)
SHOT_MAPS = Table(
    "gold.shot_maps", "gold", "Shots on a shared pitch, the away team's mirrored"
)
MATCH_SUMMARIES = Table(
    "gold.match_summaries", "gold", "Shots, goals and xG of both sides of each match"
)


class PitchReport(NamedTuple):
    """Output tables of a pitch analysis, read back after writing."""

    cells: DataFrame
    nodes: DataFrame
    links: DataFrame
    summaries: DataFrame


def of_match(df: DataFrame, match_id: int | None) -> DataFrame:
    """Filter to one match using predicate pushdown, or return all rows if ``match_id`` is None."""
    return df if match_id is None else df.filter(F.col("match_id") == match_id)


def write_pitch_report(
    writer: Callable[[Table, DataFrame], DataFrame],
    events: DataFrame,
    matches: DataFrame,
    include_shootout: bool = True,
) -> PitchReport:
    """Build the pitch report tables concurrently and persist each with ``writer``."""

    def write_heatmaps() -> DataFrame:
        return writer(
            TOUCH_HEATMAPS, count_touches_per_cell(events, ["match_id", "player_id"])
        )

    def write_networks() -> tuple[DataFrame, DataFrame]:
        networks = PassNetworks.of(
            events.filter("team_id IS NOT NULL"),
            store_nodes=partial(writer, NETWORK_NODES),
        )
        return networks.nodes, writer(NETWORK_EDGES, networks.links())

    def write_shot_tables() -> DataFrame:
        shots = writer(SHOT_MAPS, build_shot_map(events, matches, include_shootout))
        return writer(MATCH_SUMMARIES, match_summaries(events, shots, matches))

    cells, network_dfs, summaries = run_concurrently(
        events.sparkSession, [write_heatmaps, write_networks, write_shot_tables]
    )
    return PitchReport(cells, *network_dfs, summaries)


@entry_point
def match_pitch_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    include_shootout: bool = True,
    match_id: int | None = None,
) -> DataFrame:
    """Write heatmaps, pass networks, shot maps and summaries for one or all matches, and return the summaries.

    Each summary contains both teams' shots, goals and xG. ``higher_xg_team`` is the home team only if its xG is
    strictly greater.
    """
    events = of_match(read_events(spark, data_dir), match_id)
    matches = current_matches(of_match(RECORDS.read(spark, data_dir), match_id))
    return write_pitch_report(
        Warehouse(spark, warehouse_dir).replace, events, matches, include_shootout
    ).summaries
