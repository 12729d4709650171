"""DuckDB SQL equivalents of the pitch jobs, run against the input tables."""

from touchline.functions.sql import (
    json_integer,
    json_number,
    json_text,
    last_word,
    round_half_up,
)
from touchline.plans.players.sql import detailed
from touchline.plans.teams.sql import matches

_EVENTS_WITH_COORDINATES = """(
    SELECT *, IF(isnan(location_x), NULL, location_x) AS x, IF(isnan(location_y), NULL, location_y) AS y
    FROM match_events
)"""

_MAPPED_EVENTS_CTE = f"""{detailed(_EVENTS_WITH_COORDINATES)},
mapped AS (SELECT *, x IS NOT NULL AND shot_xg IS NOT NULL AS is_mapped FROM detailed)"""

_NETWORKS_CTE = f"""
passes AS (
    SELECT event_id, match_id, team_id, player_id, player_name, x, y,
           {json_number("pass.end_location[0]")} AS end_x, {json_number("pass.end_location[1]")} AS end_y,
           {json_integer("pass.recipient.id")} AS recipient_id
    FROM {_EVENTS_WITH_COORDINATES}
    WHERE event_type_name = 'Pass' AND match_period <= 2 AND player_id IS NOT NULL AND x IS NOT NULL
      AND end_x IS NOT NULL
),
nodes AS (
    SELECT match_id, team_id, player_id, max(player_name) AS player_name, avg(x) AS mean_x, avg(y) AS mean_y,
           count(*) AS n_passes
    FROM passes GROUP BY ALL HAVING count(*) >= 10
),
received AS (
    SELECT p.*, (
        SELECT first(player_id ORDER BY distance, player_name NULLS LAST, player_id)
        FROM (
            SELECT n.*, round(sqrt((mean_x - p.end_x) ** 2 + (mean_y - p.end_y) ** 2), 9) AS distance
            FROM nodes n WHERE n.match_id = p.match_id AND n.team_id = p.team_id AND n.player_id != p.player_id
        )
        WHERE distance < 15
    ) AS receiver_id
    FROM passes p SEMI JOIN nodes USING (match_id, team_id, player_id)
),
links AS (
    SELECT match_id, team_id, player_id AS passer_id, receiver_id, count(*) AS n_passes
    FROM received WHERE receiver_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
)"""

TOUCH_HEATMAPS = """
WITH centres AS (
    SELECT 4 * i AS centre_x, 5 * j AS centre_y FROM range(31) a(i) JOIN range(17) b(j) ON i % 2 = j % 2
),
candidates AS (
    SELECT event_id, player_id, centre_x, centre_y,
           ((location_x - centre_x) / 8) ** 2 + 3 * ((location_y - centre_y) / 10) ** 2 AS distance
    FROM match_events JOIN centres ON abs(location_x - centre_x) <= 8 AND abs(location_y - centre_y) <= 10
    WHERE player_id IS NOT NULL AND location_x BETWEEN 0 AND 120 AND location_y BETWEEN 0 AND 80
    QUALIFY distance <= min(distance) OVER (PARTITION BY event_id) + 1e-9
)
SELECT player_id, centre_x::INT AS centre_x, centre_y::INT AS centre_y, count(*) AS touches,
       count(*) / sum(count(*)) OVER (PARTITION BY player_id) AS share
FROM (FROM candidates QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY centre_x, centre_y) = 1)
GROUP BY player_id, centre_x, centre_y
"""

NETWORK_NODES = f"""
WITH {_NETWORKS_CTE}
SELECT match_id, team_id, player_id, player_name, {last_word("player_name")} AS label, mean_x, mean_y,
       n_passes, 3 * n_passes AS marker_size
FROM nodes
"""

NETWORK_EDGES = f"WITH {_NETWORKS_CTE} SELECT *, n_passes / 2 AS line_width FROM links"

NETWORK_DEGREES = f"""
WITH {_NETWORKS_CTE}
SELECT match_id, team_id, player_id,
       count(*) FILTER (passer_id = player_id) AS out_degree,
       count(*) FILTER (receiver_id = player_id) AS in_degree,
       sum(IF(passer_id = player_id, links.n_passes, 0))::BIGINT AS out_strength,
       sum(IF(receiver_id = player_id, links.n_passes, 0))::BIGINT AS in_strength
FROM nodes LEFT JOIN links USING (match_id, team_id) GROUP BY ALL
"""

RECEIVER_ACCURACY = f"""
WITH {_NETWORKS_CTE}
SELECT IF(sqrt((end_x - x) ** 2 + (end_y - y) ** 2) > 30 + 1e-9, 'long', 'short') AS length_class,
       count(*) AS n_labelled, count(receiver_id) AS n_assigned,
       count(*) FILTER (receiver_id = recipient_id) AS n_correct,
       n_correct / nullif(n_assigned, 0) AS precision_score, n_correct / n_labelled AS recall_score,
       2 * n_correct / (n_assigned + n_labelled) AS f1_score
FROM received WHERE y IS NOT NULL AND end_y IS NOT NULL AND recipient_id IS NOT NULL GROUP BY length_class
"""

SHOT_MAPS = f"""
WITH {matches()}, {_MAPPED_EVENTS_CTE}
SELECT event_id, match_id, team_id, player_id,
       IF(team_id = away_team_id, 120 - x, x) AS plot_x, IF(team_id = away_team_id, 80 - y, y) AS plot_y,
       shot_xg AS xg, 1400 * shot_xg AS marker_size, is_goal,
       coalesce(team_id = away_team_id, false) AS is_mirrored
FROM mapped LEFT JOIN current_matches USING (match_id) WHERE is_mapped
"""

PLAYER_MATCH_SUMMARIES = f"""
WITH {_MAPPED_EVENTS_CTE}
SELECT match_id, player_id, max(player_name) AS player_name, count(x + y) AS touches,
       count(*) FILTER (is_mapped) AS shots, count(*) FILTER (is_mapped AND is_goal) AS goals,
       coalesce(sum(shot_xg) FILTER (is_mapped), 0) AS total_xg
FROM mapped WHERE player_id IS NOT NULL GROUP BY match_id, player_id
"""


def _side_summary_sql(side: str) -> str:
    shot_filter = f"is_mapped AND team_id = {side}_team_id"
    return f"""
       count(*) FILTER ({shot_filter}) AS {side}_shots, count(*) FILTER ({shot_filter} AND is_goal) AS {side}_goals,
       coalesce(sum(shot_xg) FILTER ({shot_filter}), 0) AS {side}_xg,
       {side}_xg / nullif({side}_shots, 0) AS {side}_xg_per_shot"""


MATCH_SUMMARIES = f"""
WITH {matches()}, {_MAPPED_EVENTS_CTE}
SELECT match_id, count(*) AS total_events, {_side_summary_sql("home")}, {_side_summary_sql("away")},
       abs(home_xg - away_xg) AS xg_difference,
       IF({round_half_up("home_xg", 9)} > {round_half_up("away_xg", 9)}, home_team_name, away_team_name) AS higher_xg_team
FROM mapped JOIN current_matches USING (match_id) GROUP BY match_id, home_team_name, away_team_name
"""


def _grid_cell_sql(x: str, y: str) -> str:
    cell_index = f"8 * least(floor({x} / 10), 11) + least(floor({y} / 10), 7)"
    return f"(CASE WHEN isfinite({x} + {y}) AND {x} BETWEEN 0 AND 120 AND {y} BETWEEN 0 AND 80 THEN {cell_index} END)::INT"


# Input to the expected threat model: one row per shot or pass, with the end cell of each completed pass.
BALL_ACTIONS = f"""
WITH {detailed()},
actions AS (
    SELECT *, {json_number("pass.end_location[0]")} AS end_x, {json_number("pass.end_location[1]")} AS end_y,
           NOT is_shot AND {json_text("pass.outcome")} IS NULL AS is_completed
    FROM detailed WHERE event_type_name IN ('Shot', 'Pass') AND match_period <= 4
)
SELECT {_grid_cell_sql("location_x", "location_y")} AS start_cell,
       IF(is_completed, {_grid_cell_sql("end_x", "end_y")}, NULL) AS end_cell, is_goal
FROM actions WHERE start_cell IS NOT NULL
"""
