"""DuckDB reference queries that compute the player jobs' expected output from the input tables."""

from touchline.functions.sql import (
    json_number,
    json_text,
    last_word,
    round_half_up,
    scaled_ratio,
    valid_json,
)


def detailed(events_table: str = "match_events") -> str:
    """Build the ``detailed`` CTE: events with shot details parsed from their JSON payloads."""
    return f"""
detailed AS (
    SELECT *, coalesce(event_type_name = 'Shot', false) AS is_shot,
           CASE WHEN is_shot THEN {json_text("shot.outcome.name")} END AS outcome,
           coalesce(outcome = 'Goal', false) AS is_goal,
           CASE WHEN is_shot THEN {json_number("shot.xg")} END AS shot_xg
    FROM {events_table}
)"""


_IS_ASSIST = f"event_type_name = 'Pass' AND json_extract({valid_json('raw_json')}, '$.pass.goal_assist') = 'true'"

_CAREERS_CTE = f"""{detailed()},
careers AS (
    SELECT player_id, max(player_name) AS player_name, count(DISTINCT match_id) AS total_matches,
           count(*) FILTER (is_shot) AS total_shots, count(*) FILTER (is_goal) AS total_goals,
           coalesce(fsum(shot_xg), 0) AS total_xg,
           IF(total_shots = 0, 0, total_xg / total_shots) AS avg_xg_per_shot,
           IF(total_shots = 0, 0, 100 * total_goals / total_shots) AS shot_conversion_pct,
           count(*) FILTER (event_type_name = 'Pressure') AS total_pressures,
           count(*) FILTER (event_type_name = 'Dribble') AS total_dribbles
    FROM detailed WHERE player_id IS NOT NULL GROUP BY player_id
)"""

_MATCHUPS_CTE = f"""{detailed()},
opposed AS (
    SELECT * FROM detailed JOIN (
        SELECT match_id, own.player_id, other.team_id AS opponent_team_id, max(other.team_name) AS opponent_name
        FROM match_lineups own JOIN match_lineups other USING (match_id)
        WHERE own.team_id != other.team_id GROUP BY ALL
    ) USING (match_id, player_id)
),
matchups AS (
    SELECT player_id, max(player_name) AS player_name, opponent_team_id,
           max(opponent_name) AS opponent_team_name, count(DISTINCT match_id) AS total_appearances,
           count(*) FILTER (is_goal) AS goals, count(*) FILTER (is_shot) AS shots,
           coalesce(fsum(shot_xg), 0) AS xg
    FROM opposed GROUP BY player_id, opponent_team_id
)"""

_QUALIFIED_MATCHUPS_CTE = f"""{_MATCHUPS_CTE},
regulars AS (
    SELECT *, {scaled_ratio("goals", "shots", 10000)} / 100 AS shot_conversion,
           {round_half_up("xg / shots", 3)} AS xg_per_shot, {round_half_up("goals - xg", 2)} AS goals_minus_xg,
           coalesce(contains(player_name, 'Zorvane'), false) AS is_featured
    FROM matchups WHERE shots >= 20 AND total_appearances >= 3
)"""

_ORDER_BY_GOALS = "ORDER BY goals DESC, player_id, opponent_team_id"

CAREER_STATS = f"WITH {_CAREERS_CTE} SELECT * FROM careers"

REFRESHED_CAREER_STATS = f"""
WITH {_CAREERS_CTE}
SELECT * FROM careers JOIN (
    SELECT player_id,
           CASE WHEN min(ingestion_ts) >= TIMESTAMP '2024-07-01' THEN 'inserted'
                WHEN max(ingestion_ts) >= TIMESTAMP '2024-07-01' THEN 'updated'
                ELSE 'unchanged' END AS change_kind
    FROM match_events GROUP BY player_id
) USING (player_id)
"""

PASSES_AND_ASSISTS = f"""
SELECT player_id, max(player_name) AS player_name, count(DISTINCT match_id) AS total_matches,
       count(*) FILTER (event_type_name = 'Pass') AS total_passes,
       count(*) FILTER ({_IS_ASSIST}) AS total_assists
FROM match_events WHERE player_id IS NOT NULL GROUP BY player_id
"""

_EVENTS_WITH_MATCH_CTE = f"""{detailed()},
recorded AS (
    SELECT * FROM detailed JOIN (
        FROM match_records QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
    ) USING (match_id)
    WHERE player_id IS NOT NULL
)"""

_ATTACKING_AGGREGATIONS = f"""
       count(DISTINCT match_id) AS matches, count(*) FILTER (is_shot) AS shots, count(*) FILTER (is_goal) AS goals,
       coalesce(fsum(shot_xg), 0) AS xg, count(*) FILTER ({_IS_ASSIST}) AS assists,
       goals / matches AS goals_per_match"""

CAREER_SPLITS = f"""
WITH {_EVENTS_WITH_MATCH_CTE}
SELECT player_id, competition_id, IF(team_id = home_team_id, 'home', 'away') AS venue, {_ATTACKING_AGGREGATIONS}
FROM recorded WHERE team_id IN (home_team_id, away_team_id)
GROUP BY GROUPING SETS ((player_id, competition_id), (player_id, venue))
"""

RECENT_FORM = f"""
WITH {_EVENTS_WITH_MATCH_CTE},
aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY player_id ORDER BY match_date DESC, match_id DESC) AS age
    FROM recorded
)
SELECT player_id, span, min(match_date) AS first_match_date, max(match_date) AS last_match_date, {_ATTACKING_AGGREGATIONS}
FROM (SELECT *, unnest([5, 10]) AS span FROM aged) WHERE age <= span GROUP BY player_id, span
"""

DEFENSIVE_ACTIONS = """
SELECT player_id, max(player_name) AS player_name, count(DISTINCT match_id) AS total_matches,
       count(*) FILTER (event_type_name = 'Duel') AS duels,
       count(*) FILTER (event_type_name = 'Interception') AS interceptions,
       count(*) FILTER (event_type_name = 'Clearance') AS clearances,
       count(*) FILTER (event_type_name = 'Block') AS blocks,
       count(*) FILTER (event_type_name = 'Ball Recovery') AS recoveries,
       (duels + interceptions + clearances + blocks + recoveries) / total_matches AS actions_per_match
FROM match_events WHERE player_id IS NOT NULL GROUP BY player_id
"""

GOALKEEPING = f"""
WITH {detailed()},
starts AS (
    SELECT match_id, team_id, player_id, max(player_name) AS player_name
    FROM (SELECT *, json_extract({valid_json("positions_json")}, '$[0]') AS opening FROM match_lineups)
    WHERE {json_text("position", "opening")} = 'Goalkeeper' AND {json_text("from", "opening")} = '00:00'
    GROUP BY ALL
),
kept AS (
    SELECT starts.*, count(*) FILTER (faced) AS on_target, count(*) FILTER (faced AND is_goal) AS conceded,
           coalesce(fsum(shot_xg) FILTER (faced), 0) AS xg,
           count(*) FILTER (e.team_id = starts.team_id AND event_type_name = 'Own Goal Against') AS own_goals
    FROM starts JOIN detailed e USING (match_id),
         LATERAL (SELECT e.team_id != starts.team_id AND match_period <= 4 AND outcome IN ('Goal', 'Saved') AS faced)
    GROUP BY ALL
)
SELECT player_id, max(player_name) AS player_name, count(*) AS starts,
       count(*) FILTER (conceded + own_goals = 0) AS clean_sheets, sum(on_target - conceded)::BIGINT AS saves,
       sum(conceded + own_goals)::BIGINT AS goals_conceded, 100 * saves / nullif(sum(on_target), 0) AS save_pct,
       fsum(xg) - sum(conceded) AS xg_prevented
FROM kept GROUP BY player_id
"""

SCORER_BOARDS = f"""
WITH {_CAREERS_CTE},
entries AS (
    SELECT 'goals' AS board, 30 AS size, total_goals::DOUBLE AS score, * FROM careers
    UNION ALL SELECT 'xg', 10, {round_half_up("total_xg", 9)}, * FROM careers
    UNION ALL SELECT 'goals_over_50_shots', 20, total_goals, * FROM careers WHERE total_shots > 50
)
SELECT board, row_number() OVER (PARTITION BY board ORDER BY score DESC, player_id)::INT AS rank_no,
       player_id, player_name, total_matches, total_shots, total_goals, {round_half_up("total_xg", 2)} AS total_xg,
       {round_half_up("avg_xg_per_shot", 3)} AS avg_xg_per_shot,
       {round_half_up("shot_conversion_pct", 1)} AS shot_conversion_pct
FROM entries QUALIFY rank_no <= size
"""

BEST_CONVERSION = f"""
WITH {_CAREERS_CTE}
SELECT row_number() OVER (ORDER BY total_goals / total_shots DESC, player_id)::INT AS rank_no,
       player_id, player_name, total_goals, total_shots,
       {scaled_ratio("total_goals", "total_shots", 1000)} / 10 AS conversion_pct,
       {round_half_up("avg_xg_per_shot", 3)} AS avg_xg_per_shot
FROM careers WHERE total_shots >= 50 QUALIFY rank_no <= 20
"""

GOALS_ABOVE_EXPECTED = f"""
WITH {_CAREERS_CTE}
SELECT row_number() OVER (ORDER BY {round_half_up("total_goals - total_xg", 9)} DESC, player_id)::INT AS rank_no,
       player_id, player_name, total_goals, total_shots, {round_half_up("total_xg", 2)} AS expected_goals,
       total_goals - total_xg AS goals_above_expected,
       {round_half_up("100 * (total_goals - total_xg) / total_shots", 2)} AS overperformance_pct
FROM careers WHERE total_shots >= 100 QUALIFY rank_no <= 20
"""

OVER_AND_UNDER_PERFORMERS = f"""
WITH {_CAREERS_CTE},
sides AS (
    SELECT unnest(['over', 'under']) AS side, player_id, player_name, total_goals, total_xg,
           {round_half_up("total_goals - total_xg", 2)} AS finishing_diff,
           {round_half_up("total_goals / total_xg", 2)} AS goal_per_xg
    FROM careers WHERE total_goals >= 5 AND {round_half_up("total_xg", 9)} >= 5
)
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY IF(side = 'over', -1, 1) * finishing_diff, player_id)::INT
           AS rank_no, * EXCLUDE (side)
FROM sides QUALIFY rank_no <= 10
"""

CLINICAL_FINISHERS = f"""
WITH {_CAREERS_CTE}
SELECT row_number() OVER (ORDER BY goal_per_xg DESC, player_id)::INT AS rank_no, *
FROM (
    SELECT player_id, player_name, total_goals, total_xg, {round_half_up("total_goals / total_xg", 2)} AS goal_per_xg
    FROM careers WHERE total_goals >= 30 AND {round_half_up("total_xg", 9)} >= 5
)
QUALIFY rank_no <= 15
"""

MATCHUPS = f"WITH {_MATCHUPS_CTE} SELECT * FROM matchups"

EXTENDED_MATCHUPS = f"""
WITH {_MATCHUPS_CTE}
SELECT player_id, opponent_team_id, count(DISTINCT match_id) AS matches_played,
       count(*) FILTER (event_type_name = 'Pass') AS total_passes,
       count(*) FILTER ({_IS_ASSIST}) AS total_assists,
       count(*) FILTER (is_goal) / matches_played AS avg_goals_per_match,
       100 * count(*) FILTER (is_goal) / nullif(count(*) FILTER (is_shot), 0) AS conversion_rate,
       max(match_date) AS last_match_date
FROM opposed LEFT JOIN (
    SELECT match_id, arg_max(match_date, last_updated) AS match_date FROM match_records GROUP BY match_id
) USING (match_id)
GROUP BY player_id, opponent_team_id
"""

TOP_MATCHUPS = f"""
WITH {_MATCHUPS_CTE},
entries AS (
    SELECT 'two_plus' AS board, 10 AS size, * FROM matchups WHERE total_appearances >= 2
    UNION ALL SELECT 'three_plus', 20, * FROM matchups WHERE total_appearances >= 3
)
SELECT board, row_number() OVER (PARTITION BY board {_ORDER_BY_GOALS})::INT AS rank_no, player_id, player_name,
       opponent_team_id, opponent_team_name, total_appearances, goals, shots, {round_half_up("xg", 2)} AS xg,
       {scaled_ratio("goals", "total_appearances", 100)} / 100 AS goals_per_match,
       {round_half_up("entries.xg / nullif(shots, 0)", 3)} AS xg_per_shot
FROM entries QUALIFY rank_no <= size
"""

FAVOURITE_OPPONENTS = f"""
WITH {_QUALIFIED_MATCHUPS_CTE}
SELECT player_id, player_name, opponent_team_id, opponent_team_name,
       row_number() OVER (PARTITION BY player_id {_ORDER_BY_GOALS})::INT AS opponent_rank,
       goals, shots, shot_conversion, xg_per_shot, goals_minus_xg, is_featured
FROM regulars
"""


def _goal_matrix_sql(ranking_source: str, max_players: int) -> str:
    return f"""
WITH {_QUALIFIED_MATCHUPS_CTE},
players AS (
    SELECT player_id, row_number() OVER (ORDER BY sum(goals) DESC, player_id)::INT AS player_rank
    FROM {ranking_source} GROUP BY player_id QUALIFY player_rank <= {max_players}
),
opponents AS (
    SELECT opponent_team_id, row_number() OVER (ORDER BY sum(goals) DESC, opponent_team_id)::INT AS opponent_rank
    FROM regulars GROUP BY opponent_team_id QUALIFY opponent_rank <= 10
),
cells AS (SELECT * FROM regulars JOIN players USING (player_id) JOIN opponents USING (opponent_team_id))
SELECT p.player_id, o.opponent_team_id, p.player_rank, o.opponent_rank,
       max(IF(p.opponent_team_id = o.opponent_team_id, p.goals, 0)) AS goals
FROM cells p, cells o GROUP BY ALL
"""


GOAL_MATRIX = _goal_matrix_sql("regulars", 10)

CAPPED_GOAL_MATRIX = _goal_matrix_sql(
    f"(FROM regulars QUALIFY NOT is_featured OR row_number() OVER (PARTITION BY is_featured {_ORDER_BY_GOALS}) <= 3)",
    15,
)

TOP_COMBINATIONS = f"""
WITH {_QUALIFIED_MATCHUPS_CTE}
SELECT row_number() OVER ({_ORDER_BY_GOALS})::INT AS rank_no, player_id, opponent_team_id,
       {last_word("player_name")} || ' vs ' || opponent_team_name AS label, goals, is_featured
FROM (FROM regulars QUALIFY row_number() OVER (PARTITION BY is_featured {_ORDER_BY_GOALS}) <= IF(is_featured, 4, 16))
"""

MATCHUP_OVERPERFORMERS = f"""
WITH {_QUALIFIED_MATCHUPS_CTE}
SELECT row_number() OVER (ORDER BY goals_minus_xg DESC, player_id, opponent_team_id)::INT AS rank_no,
       player_id, player_name, opponent_team_id, opponent_team_name, goals, shots, xg, goals_minus_xg,
       rank_no <= 5 AND goals_minus_xg > 5 AS is_standout
FROM regulars QUALIFY rank_no <= 10
"""

SHOT_EFFICIENCY = f"""
WITH {_QUALIFIED_MATCHUPS_CTE}
SELECT player_id, opponent_team_id, shots, goals, shot_conversion, xg_per_shot,
       row_number() OVER (ORDER BY shot_conversion DESC, player_id, opponent_team_id) <= 5 AS is_top_converter,
       CASE WHEN is_top_converter THEN left({last_word("player_name")}, 8) END AS label
FROM regulars WHERE shots >= 30
"""

GOALS_PER_MATCH_HISTOGRAMS = f"""
WITH {_QUALIFIED_MATCHUPS_CTE},
rates AS (SELECT IF(is_featured, 'featured', 'others') AS cohort, goals / total_appearances AS rate FROM regulars),
ranges AS (
    SELECT cohort, avg(rate) AS cohort_mean, IF(cohort = 'featured', 15, 30) AS bins,
           min(rate) - IF(min(rate) = max(rate), 0.5, 0) AS low,
           IF(min(rate) = max(rate), 1, max(rate) - min(rate)) / bins AS width
    FROM rates GROUP BY cohort
),
edges AS (
    SELECT *, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high
    FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges)
)
SELECT cohort, bin::INT AS bin_no, bin_low, bin_high,
       count(*) FILTER (rate + 1e-9 >= bin_low AND (rate + 1e-9 < bin_high OR bin = bins - 1)) AS n_matchups,
       cohort_mean
FROM edges JOIN rates USING (cohort) GROUP BY ALL
"""

SCORER_XG_SPREAD = f"""
WITH {_QUALIFIED_MATCHUPS_CTE},
scorers AS (
    SELECT player_id, sum(goals)::BIGINT AS total_goals, count(*) AS n_opponents,
           quantile_cont(round(100 * goals_minus_xg), [0, 0.25, 0.5, 0.75, 1]) AS q
    FROM regulars GROUP BY player_id ORDER BY total_goals DESC, player_id LIMIT 10
)
SELECT player_id, row_number() OVER (ORDER BY q[3] DESC, player_id)::INT AS rank_no, total_goals, n_opponents,
       q[1] / 100 AS min_diff, q[2] / 100 AS q1, q[3] / 100 AS median_diff, q[4] / 100 AS q3,
       q[5] / 100 AS max_diff
FROM scorers
"""

OPPONENT_SHOT_BREAKDOWN = f"""
WITH {_QUALIFIED_MATCHUPS_CTE}
SELECT row_number() OVER (ORDER BY sum(shots) DESC, opponent_team_id)::INT AS rank_no, opponent_team_id,
       max(opponent_team_name) AS opponent_team_name, count(*) AS n_players, sum(shots)::BIGINT AS shots,
       sum(goals)::BIGINT AS goals, sum(shots - goals)::BIGINT AS missed
FROM regulars GROUP BY opponent_team_id QUALIFY rank_no <= 10
"""

XG_PER_SHOT_BOXES = f"""
WITH {_QUALIFIED_MATCHUPS_CTE},
boxed AS (
    SELECT CASE WHEN shots <= 30 THEN '20-30' WHEN shots <= 50 THEN '31-50' WHEN shots <= 100 THEN '51-100'
                ELSE '100+' END AS shot_category,
           round(1000 * xg_per_shot) AS mils,
           quantile_cont(mils, [0.25, 0.5, 0.75]) OVER (PARTITION BY shot_category) AS q,
           mils BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM regulars WHERE shots <= 500
)
SELECT shot_category, count(*) AS n_matchups, min(mils) FILTER (inside) / 1000 AS whisker_low,
       q[1] / 1000 AS q1, q[2] / 1000 AS median_xg, q[3] / 1000 AS q3,
       max(mils) FILTER (inside) / 1000 AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM boxed GROUP BY shot_category, q
"""

MATCHUP_SUMMARY = f"""
WITH {_QUALIFIED_MATCHUPS_CTE}
SELECT count(*) AS n_matchups, count(DISTINCT player_id) AS n_players,
       count(DISTINCT opponent_team_id) AS n_opponents, coalesce(sum(shots), 0)::BIGINT AS shots,
       coalesce(sum(goals), 0)::BIGINT AS goals, coalesce(sum(xg), 0) AS xg
FROM regulars
"""

CAREER_HISTORY = f"""
WITH {detailed()},
at_loads AS (
    SELECT loads.player_id, valid_from, struct_pack(
        player_name := max(player_name), total_matches := count(DISTINCT match_id),
        total_shots := count(*) FILTER (is_shot), total_goals := count(*) FILTER (is_goal),
        total_xg := round(coalesce(fsum(shot_xg), 0), 10),
        total_pressures := count(*) FILTER (event_type_name = 'Pressure'),
        total_dribbles := count(*) FILTER (event_type_name = 'Dribble')
    ) AS figures
    FROM (SELECT DISTINCT player_id, ingestion_ts AS valid_from FROM match_events) loads
    JOIN detailed e ON e.player_id = loads.player_id AND ingestion_ts <= valid_from
    GROUP BY ALL
),
versions AS (
    FROM at_loads QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY player_id ORDER BY valid_from)
)
SELECT player_id, row_number() OVER in_order::INT AS version_no, valid_from,
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current, unnest(figures)
FROM versions WINDOW in_order AS (PARTITION BY player_id ORDER BY valid_from)
"""
