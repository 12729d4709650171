"""Additional features for the win model: in-play statistics, head-to-head records and lineups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.events import (
    is_in_possession,
    with_pass_details,
    with_shot_details,
)
from touchline.ml.states import FEATURES, LAST_MINUTE, build_labelled_states
from touchline.operators.joins import lookup, union_by_name
from touchline.operators.sequences import collect_trailing_items
from touchline.plans.players.careers import aggregate_appearances
from touchline.plans.players.roles import is_starter
from touchline.plans.teams.form import FORM_MATCHES, with_form_points
from touchline.plans.teams.results import (
    materialize_current_matches,
    to_team_results,
    filter_matches_with_result,
)
from touchline.registry import entry_point
from touchline.sources.storage import materialize
from touchline.sources.tables import LINEUPS, RECORDS, read_events
from touchline.sources.warehouse import Table, Warehouse

EXTENDED_STATES = Table(
    "ml.extended_match_states",
    "gold",
    "Match states with the run of play and past meetings",
)
LINEUP_FEATURES = Table(
    "ml.lineup_features",
    "gold",
    "The starters' record and the key scorer, per match and team",
)

REGULAR_MINUTES = 90
MOMENTUM_WINDOW_MINUTES = 5

_VENUES = ("home", "away")
_ACTION_AGGREGATIONS = {
    "attempts": "count_if(is_shot)",
    "on_target": "count_if(is_on_target)",
    "chances": "sum(coalesce(xg, 0))",
    "passes": "count_if(is_pass)",
    "completed": "count_if(is_pass AND NOT is_failed_pass)",
    "pressures": "count_if(event_type_name = 'Pressure')",
    "on_the_ball": "count_if(in_possession)",
}
_H2H_RESULT_CODES = {"h2h_home_wins": "W", "h2h_draws": "D", "h2h_away_wins": "L"}


def with_h2h_features(played_matches: DataFrame) -> DataFrame:
    """Add head-to-head result counts from earlier dates. The window input has one row per team pair and date."""
    join_keys = ["home_team_id", "away_team_id", "match_date"]
    prior_window = (
        Window.partitionBy(*join_keys[:2])
        .orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    h2h_counts = (
        to_team_results(played_matches)
        .withColumnsRenamed({"team_id": join_keys[0], "opponent_id": join_keys[1]})
        .filter("venue = 'home' OR home_team_id != away_team_id")
        .groupBy(*join_keys)
        .agg(
            *(
                F.count_if(F.col("result") == result).alias(name)
                for name, result in _H2H_RESULT_CODES.items()
            )
        )
        .select(
            *join_keys,
            *(
                F.zeroifnull(F.sum(name).over(prior_window)).alias(name)
                for name in _H2H_RESULT_CODES
            ),
        )
    )
    return lookup(played_matches, h2h_counts, join_keys)


def _aggregate_actions_per_minute(
    played_matches: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate each side's actions into at most two rows per match and minute."""
    enriched_events = with_pass_details(
        with_shot_details(events.filter(F.col("match_minute") <= LAST_MINUTE))
    )
    venue_exprs = (
        f"IF(team_id = {venue}_team_id, {name}, 0) AS {venue}_{name}"
        for venue in _VENUES
        for name in _ACTION_AGGREGATIONS
    )
    return (
        enriched_events.withColumn("in_possession", is_in_possession())
        .groupBy(
            "match_id",
            "team_id",
            F.greatest("match_minute", F.lit(-2 * MOMENTUM_WINDOW_MINUTES)).alias(
                "match_minute"
            ),
        )
        .agg(
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _ACTION_AGGREGATIONS.items()
            )
        )
        .join(played_matches, "match_id")
        .filter("team_id IN (home_team_id, away_team_id)")
        .selectExpr("match_id", "match_minute", *venue_exprs)
    )


def build_extended_states(records: DataFrame, events: DataFrame) -> DataFrame:
    """Build training states with shots on target, passing, possession, momentum and head-to-head features."""
    played_matches = filter_matches_with_result(materialize_current_matches(records))
    states = build_labelled_states(
        with_h2h_features(with_form_points(played_matches, played_matches)), events
    )
    timeline = union_by_name(
        [states, _aggregate_actions_per_minute(played_matches, events)]
    )

    def window_sum_sql(
        expr: str, start_preceding: int | str = "UNBOUNDED", end_preceding: int = 0
    ) -> str:
        frame = (
            f"RANGE BETWEEN {start_preceding} PRECEDING AND {end_preceding} PRECEDING"
        )
        return f"coalesce(sum({expr}) OVER (PARTITION BY match_id ORDER BY match_minute {frame}), 0)"

    feature_templates = {
        "shots_on_target": window_sum_sql("{0}_on_target"),
        "pass_completion_pct": f"zeroifnull(try_divide(100D * {window_sum_sql('{0}_completed')}, {window_sum_sql('{0}_passes')}))",
        "shots_last5": window_sum_sql("{0}_attempts", MOMENTUM_WINDOW_MINUTES - 1),
        "xg_last5": window_sum_sql("{0}_chances", MOMENTUM_WINDOW_MINUTES - 1),
        "xg_prev5": window_sum_sql(
            "{0}_chances", 2 * MOMENTUM_WINDOW_MINUTES - 1, MOMENTUM_WINDOW_MINUTES
        ),
        "pressures_last5": window_sum_sql("{0}_pressures", MOMENTUM_WINDOW_MINUTES - 1),
    }
    possession_pct = f"try_divide(100D * {window_sum_sql('home_on_the_ball')}, {window_sum_sql('home_on_the_ball + away_on_the_ball')})"
    return timeline.selectExpr(
        "match_id",
        *FEATURES,
        f"greatest({REGULAR_MINUTES} - match_minute, 0) AS minutes_remaining",
        "home_xg_so_far - away_xg_so_far AS xg_diff",
        *(
            f"{template.format(venue)} AS {venue}_{name}"
            for name, template in feature_templates.items()
            for venue in _VENUES
        ),
        f"coalesce({possession_pct}, 50) AS home_possession_pct",
        *_H2H_RESULT_CODES,
        "final_outcome",
    ).filter("final_outcome IS NOT NULL")


def lineup_features(
    lineups: DataFrame, events: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute lineup features per recorded match and team, using player statistics from before the match date."""
    match_dates = materialize_current_matches(records).select("match_id", "match_date")
    lineup_players = lineups.groupBy("match_id", "team_id", "player_id").agg(
        F.max(is_starter()).alias("starts")
    )
    lineup_players = materialize(lineup_players.join(match_dates, "match_id"))
    appearances = aggregate_appearances(events, "team_id").select(
        "match_id", "team_id", "player_id", "goals", "xg"
    )
    appearances = materialize(appearances.join(match_dates, "match_id"))

    key_player_starts = "max(IF(player_id = key_player_id, starts, NULL))"
    return (
        lookup(
            lineup_players,
            _compute_prior_player_stats(lineup_players.filter("starts"), appearances),
            ["player_id", "match_date"],
        )
        .join(
            _get_recent_top_scorers(lineup_players, appearances),
            ["team_id", "match_date"],
            "left",
        )
        .groupBy("match_id", "team_id")
        .agg(
            F.count_if("starts").alias("n_starters"),
            *(
                F.expr(f"sum(IF(starts, {name}, 0)) AS prior_{name}")
                for name in ("matches", "goals", "xg")
            ),
            F.max("key_player_id").alias("key_player_id"),
            F.expr(
                f"""CASE WHEN {key_player_starts} THEN 'starter' WHEN NOT {key_player_starts} THEN 'bench'
                         WHEN count(key_player_id) > 0 THEN 'absent' END AS key_player_status"""
            ),
        )
    )


def _compute_prior_player_stats(
    starters: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Sum each player's matches, goals and xG before each date. The window input has one row per player and date."""
    group_keys = ["player_id", "match_date"]
    prior_window = (
        Window.partitionBy("player_id")
        .orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name([appearances, starters.select(*group_keys)])
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.sum("goals").alias("goals"),
            F.sum("xg").alias("xg"),
        )
        .select(
            *group_keys,
            *(
                F.zeroifnull(F.sum(name).over(prior_window)).alias(name)
                for name in ("matches", "goals", "xg")
            ),
        )
    )


def _get_recent_top_scorers(
    lineup_players: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Return the top scorer per team and date, over the team's last five matches before that date."""
    team_matches = lineup_players.select("team_id", "match_date", "match_id").distinct()
    prior_match_ids = F.lag("recent").over(
        Window.partitionBy("team_id").orderBy("match_date")
    )
    return (
        collect_trailing_items(
            team_matches,
            ["team_id"],
            "match_date",
            [F.desc("match_id")],
            "match_id",
            FORM_MATCHES,
        )
        .withColumn("earlier", prior_match_ids)
        .select("team_id", "match_date", F.explode("earlier").alias("match_id"))
        .join(
            appearances.filter("goals > 0").drop("match_date"), ["match_id", "team_id"]
        )
        .groupBy("team_id", "match_date", "player_id")
        .agg(F.sum("goals").alias("goals"))
        .groupBy("team_id", "match_date")
        .agg(F.expr("min_by(player_id, struct(-goals, player_id)) AS key_player_id"))
    )


@entry_point
def build_extended_match_states(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``ml.extended_match_states``: the training states with in-play and head-to-head features.

    ``last5`` features cover a state's minute and the four before it, and ``prev5`` the five before those.
    Pass completion defaults to 0 without passes, and possession to 50 until either side has had the ball.
    """
    states = build_extended_states(
        RECORDS.read(spark, data_dir), read_events(spark, data_dir)
    )
    return Warehouse(spark, warehouse_dir).replace(EXTENDED_STATES, states)


@entry_point
def build_lineup_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``ml.lineup_features``: the starters' prior statistics and the key player's lineup status.

    Statistics use only earlier dates to avoid target leakage. The key player has the most goals in the
    team's last five matches, with ties broken by lowest id. The status is 'starter', 'bench' or 'absent'.
    """
    lineups = LINEUPS.read(spark, data_dir)
    records = RECORDS.read(spark, data_dir)
    features = lineup_features(lineups, read_events(spark, data_dir), records)
    return Warehouse(spark, warehouse_dir).replace(LINEUP_FEATURES, features)
