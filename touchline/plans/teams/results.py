"""Derive team results, the team directory and competition match counts from raw match records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.ranking import latest_per_key
from touchline.operators.sequences import with_global_row_number
from touchline.registry import entry_point
from touchline.sources.storage import materialize
from touchline.sources.tables import LEAGUES, RECORDS

UNLISTED_LEAGUE = "Other"

# Sort order for results. A team can play twice on one date; the higher match id counts as more recent.
CHRONOLOGICAL_ORDER = ["match_date", "match_id", "venue"]


def current_matches(records: DataFrame) -> DataFrame:
    """Deduplicate records to the latest version of each match, played or not."""
    return latest_per_key(records, ["match_id"], "last_updated")


def materialize_current_matches(records: DataFrame) -> DataFrame:
    """Materialize the date, teams and score of the current matches for plans that read them repeatedly."""
    team_columns = (
        f"{venue}_{field}"
        for venue in ("home", "away")
        for field in ("team_id", "team_name", "score")
    )
    return materialize(
        current_matches(records).select("match_id", "match_date", *team_columns)
    )


def filter_matches_with_result(matches: DataFrame) -> DataFrame:
    """Keep matches where both scores are non-null, which also excludes annulled matches."""
    return matches.filter("home_score IS NOT NULL AND away_score IS NOT NULL")


def get_played_matches(records: DataFrame) -> DataFrame:
    """Return the matches whose latest version has a result."""
    return filter_matches_with_result(current_matches(records))


def _side_struct_sql(venue: str, opponent_venue: str) -> str:
    return f"""struct(
        '{venue}' AS venue, {venue}_team_id AS team_id, {venue}_team_name AS team_name,
        {opponent_venue}_team_id AS opponent_id, {opponent_venue}_team_name AS opponent_name,
        {venue}_score AS goals_for, {opponent_venue}_score AS goals_against)"""


def to_team_results(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per team, with ``result`` W, D or L (null if unplayed)."""
    both_sides_sql = f"inline(array({_side_struct_sql('home', 'away')}, {_side_struct_sql('away', 'home')}))"
    return matches.selectExpr("match_id", "match_date", both_sides_sql).selectExpr(
        "*",
        """CASE WHEN goals_for > goals_against THEN 'W'
                WHEN goals_for = goals_against THEN 'D'
                WHEN goals_for < goals_against THEN 'L' END AS result""",
    )


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one result row per team for every played match in ``data_dir``."""
    return to_team_results(get_played_matches(RECORDS.read(spark, data_dir)))


def newest_first() -> list[Column]:
    """Return sort expressions that order results from newest to oldest."""
    return [F.desc(column) for column in CHRONOLOGICAL_ORDER]


def latest_match_value(column: str) -> Column:
    """Return an aggregate expression for the value of ``column`` in the most recent match."""
    return F.max_by(column, F.struct(*CHRONOLOGICAL_ORDER))


@entry_point
def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every team under each name it has used, with its league and match count.

    Only played matches are counted. Teams missing from the league table default to 'Other'.
    """
    match_counts = (
        read_results(spark, data_dir)
        .groupBy("team_id", "team_name")
        .agg(F.count("*").alias("n_matches"))
    )
    leagues = LEAGUES.read(spark, data_dir).select("team_id", "league")
    return (
        match_counts.join(leagues, "team_id", "left")
        .fillna({"league": UNLISTED_LEAGUE})
        .select("team_id", "team_name", "league", "n_matches")
    )


@entry_point
def competition_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank competitions, grouped by name and country, by match count.

    Each match is counted once, using its latest record, whether or not it has been played.
    """
    counts = (
        current_matches(RECORDS.read(spark, data_dir))
        .groupBy("competition.competition_name", "competition.country_name")
        .agg(F.count("*").alias("match_count"))
    )
    order_by = [
        F.desc("match_count"),
        F.asc_nulls_last("competition_name"),
        F.asc_nulls_last("country_name"),
    ]
    return with_global_row_number(counts, order_by).selectExpr(
        "int(rank_no) AS rank_no", *counts.columns
    )
