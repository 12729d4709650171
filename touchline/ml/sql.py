"""DuckDB SQL that computes the match states and related features from the input tables."""

from touchline.functions.sql import json_text, round_half_up, valid_json
from touchline.plans.players.sql import detailed
from touchline.plans.teams.sql import matches


def _form_points_sql(venue: str) -> str:
    return f"""(
        SELECT coalesce(sum(CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END), 0)::BIGINT
        FROM (
            SELECT result FROM results r WHERE r.team_id = m.{venue}_team_id AND r.match_date < m.match_date
            ORDER BY r.match_date DESC, r.match_id DESC, venue DESC LIMIT 5
        )
    ) AS {venue}_form_pts"""


def match_states_sql(fixtures: str, events: str) -> str:
    """Build SQL for the states of ``fixtures`` (``played`` or ``current_matches``) using a range join on the minute."""
    is_home = "team_id = home_team_id"
    is_away = "team_id = away_team_id"
    return f"""
WITH {matches()}, {detailed(events)},
spine AS (
    SELECT *, unnest(range(96))::INT AS until
    FROM (SELECT *, {_form_points_sql("home")}, {_form_points_sql("away")} FROM {fixtures} m)
),
incidents AS (
    SELECT match_id, team_id, match_minute, is_shot, is_goal, shot_xg,
           event_type_name = 'Foul Committed' AND {json_text("foul_committed.card.name")} = 'Red Card' AS is_red
    FROM detailed WHERE is_shot OR is_red
)
SELECT spine.match_id, until AS match_minute,
       count(*) FILTER (is_goal AND {is_home}) - count(*) FILTER (is_goal AND {is_away}) AS current_score_diff,
       coalesce(sum(shot_xg) FILTER ({is_home}), 0) AS home_xg_so_far,
       coalesce(sum(shot_xg) FILTER ({is_away}), 0) AS away_xg_so_far,
       count(*) FILTER (is_shot AND {is_home}) AS home_shots, count(*) FILTER (is_shot AND {is_away}) AS away_shots,
       count(*) FILTER (is_red AND {is_home}) AS home_red_cards, count(*) FILTER (is_red AND {is_away}) AS away_red_cards,
       home_form_pts, away_form_pts,
       CASE sign(home_score - away_score) WHEN 1 THEN 'home_win' WHEN 0 THEN 'draw' ELSE 'away_win' END
           AS final_outcome
FROM spine LEFT JOIN incidents e ON e.match_id = spine.match_id AND e.match_minute <= until
GROUP BY ALL
"""


TRAINING_STATES = match_states_sql("played", "match_events")

CLASS_PROFILE = f"""
SELECT final_outcome, count(*) AS samples, {round_half_up("avg(current_score_diff)", 2)} AS avg_score_diff,
       {round_half_up("avg(home_xg_so_far)", 2)} AS avg_home_xg, {round_half_up("avg(away_xg_so_far)", 2)} AS avg_away_xg
FROM ({TRAINING_STATES}) GROUP BY final_outcome
"""

_IN_PLAY_AGGREGATIONS = {
    "shots_on_target": "count(*) FILTER ({0} AND outcome IN ('Goal', 'Saved'))",
    "pass_completion_pct": "coalesce(avg(100 * arrived::INT) FILTER ({0} AND event_type_name = 'Pass'), 0)",
    "shots_last5": "count(*) FILTER ({0} AND is_shot AND age < 5)",
    "xg_last5": "coalesce(fsum(shot_xg) FILTER ({0} AND age < 5), 0)",
    "xg_prev5": "coalesce(fsum(shot_xg) FILTER ({0} AND age BETWEEN 5 AND 9), 0)",
    "pressures_last5": "count(*) FILTER ({0} AND event_type_name = 'Pressure' AND age < 5)",
}
_HOME_AWAY_AGGREGATIONS = ", ".join(
    f"{template.format(f'team_id = {venue}_team_id')} AS {venue}_{name}"
    for name, template in _IN_PLAY_AGGREGATIONS.items()
    for venue in ("home", "away")
)

EXTENDED_STATES = f"""
WITH {matches()}, {detailed()},
states AS ({TRAINING_STATES}),
actions AS (
    SELECT match_id, team_id, match_minute, event_type_name, is_shot, outcome, shot_xg,
           {json_text("pass.outcome")} IS NULL AS arrived, team_name = {json_text("possession_team.name")} AS has_ball
    FROM detailed
),
run_of_play AS (
    SELECT match_id, match_minute, {_HOME_AWAY_AGGREGATIONS},
           count(*) FILTER (has_ball AND team_id = home_team_id) AS home_ball,
           count(*) FILTER (has_ball AND team_id = away_team_id) AS away_ball
    FROM (
        SELECT s.match_id, s.match_minute, home_team_id, away_team_id, s.match_minute - e.match_minute AS age,
               e.* EXCLUDE (match_id, match_minute)
        FROM states s JOIN played USING (match_id)
        LEFT JOIN actions e ON e.match_id = s.match_id AND e.match_minute <= s.match_minute
    )
    GROUP BY ALL
),
meetings AS (
    SELECT m.match_id, count(*) FILTER (result = 'W') AS h2h_home_wins, count(*) FILTER (result = 'D') AS h2h_draws,
           count(*) FILTER (result = 'L') AS h2h_away_wins
    FROM played m LEFT JOIN (FROM results WHERE venue = 'home' OR team_id != opponent_id) r
      ON team_id = home_team_id AND opponent_id = away_team_id AND r.match_date < m.match_date
    GROUP BY ALL
)
SELECT states.* EXCLUDE (final_outcome), greatest(90 - match_minute, 0) AS minutes_remaining,
       home_xg_so_far - away_xg_so_far AS xg_diff, run_of_play.* EXCLUDE (match_id, match_minute, home_ball, away_ball),
       IF(home_ball + away_ball = 0, 50, 100 * home_ball / (home_ball + away_ball)) AS home_possession_pct,
       meetings.* EXCLUDE (match_id), final_outcome
FROM states JOIN run_of_play USING (match_id, match_minute) JOIN meetings USING (match_id)
"""

LINEUP_FEATURES = f"""
WITH {matches()}, {detailed()},
listed AS (
    SELECT match_id, match_date, team_id, player_id,
           bool_or(list_contains(json_extract_string({valid_json("positions_json")}, '$[*].from'), '00:00')) AS starts
    FROM match_lineups JOIN current_matches USING (match_id) GROUP BY ALL
),
sheets AS (SELECT match_id, match_date, team_id, count(*) FILTER (starts) AS n_starters FROM listed GROUP BY ALL),
dated AS (SELECT detailed.*, match_date FROM detailed JOIN current_matches USING (match_id)),
records AS (
    SELECT l.match_id, l.team_id, count(DISTINCT (e.player_id, e.match_id)) AS matches,
           count(*) FILTER (is_goal) AS goals, fsum(shot_xg) AS xg
    FROM listed l JOIN dated e ON starts AND e.player_id = l.player_id AND e.match_date < l.match_date GROUP BY ALL
),
last_five AS (
    SELECT s.match_id, s.team_id, earlier.match_id AS earlier_id
    FROM sheets s JOIN sheets earlier ON earlier.team_id = s.team_id AND earlier.match_date < s.match_date
    WINDOW newest_first AS (PARTITION BY s.match_id, s.team_id ORDER BY earlier.match_date DESC, earlier.match_id DESC)
    QUALIFY row_number() OVER newest_first <= 5
),
key_players AS (
    SELECT f.match_id, f.team_id, player_id
    FROM last_five f JOIN dated e ON e.match_id = earlier_id AND e.team_id = f.team_id
    WHERE is_goal AND player_id IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY f.match_id, f.team_id ORDER BY count(*) DESC, player_id) = 1
)
SELECT match_id, team_id, n_starters, coalesce(matches, 0) AS prior_matches, coalesce(goals, 0) AS prior_goals,
       coalesce(xg, 0) AS prior_xg, player_id AS key_player_id,
       CASE WHEN starts THEN 'starter' WHEN listed.match_date IS NOT NULL THEN 'bench'
            WHEN player_id IS NOT NULL THEN 'absent' END AS key_player_status
FROM sheets LEFT JOIN records USING (match_id, team_id) LEFT JOIN key_players USING (match_id, team_id)
LEFT JOIN listed USING (match_id, team_id, player_id)
"""
