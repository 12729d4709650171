"""Player career splits by venue, competition and most recent matches.

These jobs inner join to match records, so events without a match record are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.ranking import top_k_per_group
from touchline.plans.players.careers import aggregate_appearances
from touchline.plans.teams.form import FORM_MATCHES, LONG_FORM_MATCHES
from touchline.plans.teams.results import current_matches
from touchline.registry import entry_point
from touchline.sources.tables import RECORDS, read_events


def _attacking_aggregations() -> list[Column]:
    match_count = F.count_distinct("match_id")
    totals = (
        F.sum(metric).alias(metric) for metric in ("shots", "goals", "xg", "assists")
    )
    return [
        match_count.alias("matches"),
        *totals,
        (F.sum("goals") / match_count).alias("goals_per_match"),
    ]


@entry_point
def player_career_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's shots, goals, xG and assists by competition and by venue.

    This shows who scores only at home or only in one competition. A row has either a
    ``competition_id`` or a ``venue``; the other is null.
    """
    grouping_sets = [["player_id", "competition_id"], ["player_id", "venue"]]
    return (
        aggregate_appearances(read_events(spark, data_dir), "team_id")
        .join(current_matches(RECORDS.read(spark, data_dir)), "match_id")
        .withColumn(
            "venue",
            F.expr(
                "CASE team_id WHEN home_team_id THEN 'home' WHEN away_team_id THEN 'away' END"
            ),
        )
        .filter("venue IS NOT NULL")
        .groupingSets(grouping_sets, "player_id", "competition_id", "venue")
        .agg(*_attacking_aggregations())
    )


@entry_point
def player_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's last five and last ten matches for comparison with their career stats.

    Returns one row per player and ``span`` (5 or 10).
    """
    appearances = aggregate_appearances(read_events(spark, data_dir)).join(
        current_matches(RECORDS.read(spark, data_dir)), "match_id"
    )
    return (
        top_k_per_group(
            appearances,
            ["player_id"],
            [F.desc("match_date"), F.desc("match_id")],
            LONG_FORM_MATCHES,
        )
        .withColumn("span", F.explode(F.lit([FORM_MATCHES, LONG_FORM_MATCHES])))
        .filter("rank_no <= span")
        .groupBy("player_id", "span")
        .agg(
            F.min("match_date").alias("first_match_date"),
            F.max("match_date").alias("last_match_date"),
            *_attacking_aggregations(),
        )
    )
