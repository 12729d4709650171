"""DuckDB reference queries that compute the expected output of the team jobs from the input tables."""

from touchline.functions.sql import json_number, json_text, scaled_ratio

_LATEST_FIRST = "match_date DESC, match_id DESC, venue DESC"


def matches(records: str = "match_records") -> str:
    """Build the ``current_matches``, ``played`` and ``results`` (one row per team per match) CTEs."""
    return f"""
current_matches AS (
    SELECT * FROM {records} QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
),
played AS (SELECT * FROM current_matches WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
results AS (
    SELECT *, CASE sign(scored - conceded) WHEN 1 THEN 'W' WHEN 0 THEN 'D' ELSE 'L' END AS result
    FROM (
        SELECT match_id, match_date, 'home' AS venue, home_team_id AS team_id, home_team_name AS team_name,
               away_team_id AS opponent_id, away_team_name AS opponent_name,
               home_score AS scored, away_score AS conceded
        FROM played
        UNION ALL
        SELECT match_id, match_date, 'away', away_team_id, away_team_name, home_team_id, home_team_name,
               away_score, home_score
        FROM played
    )
)"""


_PAIRS_CTE = f"""
pairs AS (
    SELECT team_id AS team_a_id, first(team_name ORDER BY {_LATEST_FIRST}) AS team_a_name,
           opponent_id AS team_b_id, first(opponent_name ORDER BY {_LATEST_FIRST}) AS team_b_name,
           count(*) AS total_meetings, count(*) FILTER (result = 'W') AS team_a_wins,
           count(*) FILTER (result = 'D') AS draws, count(*) FILTER (result = 'L') AS team_b_wins,
           sum(scored)::BIGINT AS team_a_goals, sum(conceded)::BIGINT AS team_b_goals,
           array_to_string(list(translate(result, 'WL', 'AB') ORDER BY {_LATEST_FIRST})[:5], ',') AS last_5_results
    FROM results GROUP BY team_id, opponent_id
)"""

_RIVALRIES_CTE = f"""{matches()}, {_PAIRS_CTE},
rivalries AS (
    SELECT pairs.*, a.league, a.league = b.league AS same_league,
           team_a_name || ' vs ' || team_b_name AS rivalry,
           {scaled_ratio("team_a_wins", "total_meetings", 1000)} AS win_tenths,
           {scaled_ratio("draws", "total_meetings", 1000)} / 10 AS draw_pct,
           {scaled_ratio("team_a_goals + team_b_goals", "total_meetings", 100)} AS goal_cents
    FROM pairs
    JOIN league_teams a ON a.team_id = team_a_id
    LEFT JOIN league_teams b ON b.team_id = team_b_id
    WHERE team_a_id < team_b_id
)"""

_ORDER_BY_MEETINGS = "ORDER BY total_meetings DESC, team_a_id, team_b_id"

TEAM_FORM = f"""
WITH {matches()}
SELECT team_id, first(team_name ORDER BY {_LATEST_FIRST}) AS team_name,
       count(*) FILTER (result = 'W') AS last5_wins, count(*) FILTER (result = 'D') AS last5_draws,
       count(*) FILTER (result = 'L') AS last5_losses,
       sum(scored)::BIGINT AS last5_goals_scored, sum(conceded)::BIGINT AS last5_goals_conceded,
       string_agg(result, ' ' ORDER BY {_LATEST_FIRST}) AS form_string
FROM (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY {_LATEST_FIRST}) <= 5)
GROUP BY team_id
"""

HOME_AWAY_FORM = f"""
WITH {matches()}
SELECT team_id, venue, count(*) AS n_matches, count(*) FILTER (result = 'W') AS wins,
       count(*) FILTER (result = 'D') AS draws, count(*) FILTER (result = 'L') AS losses,
       sum(scored)::BIGINT AS goals_scored, sum(conceded)::BIGINT AS goals_conceded,
       string_agg(result, ' ' ORDER BY {_LATEST_FIRST}) AS form_string
FROM (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY team_id, venue ORDER BY {_LATEST_FIRST}) <= 5)
GROUP BY team_id, venue
"""

FORM_HISTORY = f"""
WITH {matches()},
aged AS (
    SELECT *, row_number() OVER (PARTITION BY team_id, as_of_date ORDER BY {_LATEST_FIRST}) AS age
    FROM (SELECT DISTINCT team_id, match_date AS as_of_date FROM results) JOIN results USING (team_id)
    WHERE match_date <= as_of_date
)
SELECT team_id, as_of_date,
       string_agg(result, ' ' ORDER BY age) FILTER (age <= 5) AS last_5_results,
       string_agg(result, ' ' ORDER BY age) AS last_10_results,
       avg(100 * (result = 'W')::INT) FILTER (age <= 5) AS win_rate_last_5,
       avg(100 * (result = 'W')::INT) AS win_rate_last_10,
       avg(scored) FILTER (age <= 5) AS goals_scored_avg_last_5,
       avg(conceded) FILTER (age <= 5) AS goals_conceded_avg_last_5,
       (sum(scored - conceded) FILTER (age <= 5))::BIGINT AS goal_difference_last_5
FROM aged WHERE age <= 10 GROUP BY team_id, as_of_date
"""

CURRENT_STREAKS = f"""
WITH {matches()},
streaks AS (
    SELECT * FROM results WINDOW so_far AS (PARTITION BY team_id ORDER BY {_LATEST_FIRST})
    QUALIFY min(result) OVER so_far = max(result) OVER so_far
)
SELECT team_id, first(team_name ORDER BY {_LATEST_FIRST}) AS team_name, result AS streak_result,
       count(*) AS streak_length, min(match_date) AS streak_since
FROM streaks GROUP BY team_id, result
"""

TEAM_DIRECTORY = f"""
WITH {matches()}
SELECT team_id, results.team_name, coalesce(league, 'Other') AS league, count(*) AS n_matches
FROM results LEFT JOIN league_teams USING (team_id) GROUP BY ALL
"""

COMPETITION_MATCH_COUNTS = f"""
WITH {matches()}
SELECT row_number() OVER (ORDER BY match_count DESC, competition_name NULLS LAST, country_name NULLS LAST)::INT
           AS rank_no, *
FROM (
    SELECT competition.competition_name, competition.country_name, count(*) AS match_count
    FROM current_matches GROUP BY ALL
)
"""

HEAD_TO_HEAD = f"WITH {matches()}, {_PAIRS_CTE} SELECT * FROM pairs"

REFRESHED_HEAD_TO_HEAD = f"""
SELECT fresh.*,
       CASE WHEN kept.team_a_id IS NULL THEN 'inserted' WHEN fresh IS DISTINCT FROM kept THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM ({HEAD_TO_HEAD}) fresh
LEFT JOIN (
    WITH {matches("(SELECT * FROM match_records WHERE last_updated < '2024-07-01')")}, {_PAIRS_CTE}
    SELECT * FROM pairs
) kept ON fresh.team_a_id = kept.team_a_id AND fresh.team_b_id = kept.team_b_id
"""

HEAD_TO_HEAD_STREAKS = f"""
WITH {matches()}, {_PAIRS_CTE},
runs AS (
    SELECT team_id AS team_a_id, opponent_id AS team_b_id, result, count(*) AS length
    FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id, opponent_id ORDER BY {_LATEST_FIRST})
                  - row_number() OVER (PARTITION BY team_id, opponent_id, result ORDER BY {_LATEST_FIRST}) AS run
        FROM results
    )
    GROUP BY team_id, opponent_id, result, run
)
SELECT team_a_id, team_b_id, total_meetings,
       (team_a_goals + team_b_goals) / total_meetings AS avg_goals_per_match,
       string_split(last_5_results, ',') AS last_5_results,
       max(IF(result = 'W', length, 0)) AS longest_winning_streak_a,
       max(IF(result = 'L', length, 0)) AS longest_winning_streak_b
FROM pairs JOIN runs USING (team_a_id, team_b_id) GROUP BY ALL
"""

RATE_HISTOGRAMS = f"""
WITH {matches()}, {_PAIRS_CTE},
rates AS (
    SELECT metric, {scaled_ratio("n", "total_meetings", 1000)} AS tenths
    FROM (
        SELECT total_meetings, unnest(['win_rate', 'draw_rate', 'loss_rate']) AS metric,
               unnest([team_a_wins, draws, team_b_wins]) AS n
        FROM pairs WHERE total_meetings >= 5
    )
),
ranges AS (
    SELECT metric, avg(tenths) / 10 AS mean_rate, min(tenths) - IF(min(tenths) = max(tenths), 5, 0) AS low,
           IF(min(tenths) = max(tenths), 10, max(tenths) - min(tenths)) AS span
    FROM rates GROUP BY metric
)
SELECT metric, bin::INT AS bin_no, (low + span * bin / 20) / 10 AS bin_low,
       (low + span * (bin + 1) / 20) / 10 AS bin_high,
       count(*) FILTER (least((tenths - low) * 20 // span, 19) = bin) AS n_pairs, mean_rate
FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) JOIN rates USING (metric) GROUP BY ALL
"""

TEAM_DOMINANCE = f"""
WITH {matches()},
teams AS (
    SELECT team_id, first(team_name ORDER BY {_LATEST_FIRST}) AS team_name, count(*) AS total_matches,
           count(*) FILTER (result = 'W') AS total_wins, count(*) FILTER (result = 'D') AS total_draws,
           count(*) FILTER (result = 'L') AS total_losses,
           {scaled_ratio("total_wins", "total_matches", 1000)} / 10 AS win_pct,
           {scaled_ratio("total_draws", "total_matches", 1000)} / 10 AS draw_pct
    FROM results GROUP BY team_id HAVING count(*) >= 20
)
SELECT row_number() OVER (ORDER BY win_pct DESC, team_id)::INT AS rank_no, * FROM teams QUALIFY rank_no <= 15
"""

MOST_PLAYED_PAIRS = f"""
WITH {matches()}, {_PAIRS_CTE},
entries AS (
    SELECT 'overall' AS board, * FROM pairs WHERE total_meetings >= 5
    UNION ALL
    SELECT 'league:' || a.league, pairs.*
    FROM pairs JOIN league_teams a ON a.team_id = team_a_id
    JOIN league_teams b ON b.team_id = team_b_id AND b.league = a.league
)
SELECT board, row_number() OVER (PARTITION BY board {_ORDER_BY_MEETINGS})::INT AS rank_no,
       * EXCLUDE (board, last_5_results)
FROM entries QUALIFY rank_no <= IF(board = 'overall', 20, 5)
"""

TOP_RIVALRIES = f"""
WITH {_RIVALRIES_CTE}
SELECT league, row_number() OVER (PARTITION BY league {_ORDER_BY_MEETINGS})::INT AS rank_no, team_a_id, team_b_id,
       rivalry, total_meetings, team_a_wins + team_b_wins AS total_decisive, draws, draw_pct
FROM rivalries WHERE same_league AND total_meetings >= 5 QUALIFY rank_no <= 3
"""

RIVALRY_BREAKDOWN = f"""
WITH {_RIVALRIES_CTE}
SELECT *, row_number() OVER (PARTITION BY league ORDER BY draw_pct DESC, rank_no) = 1 AS is_most_drawn
FROM (
    SELECT league, row_number() OVER (PARTITION BY league {_ORDER_BY_MEETINGS})::INT AS rank_no,
           team_a_id, team_b_id, rivalry, total_meetings, team_a_wins, draws, team_b_wins,
           team_a_goals, team_b_goals, draw_pct
    FROM rivalries WHERE same_league AND total_meetings >= 2 QUALIFY rank_no <= 12
)
"""

LEAGUE_WIN_RATE_BOXES = f"""
WITH {_RIVALRIES_CTE},
boxed AS (
    SELECT *, quantile_cont(win_tenths, [0.25, 0.5, 0.75]) OVER (PARTITION BY league) AS q
    FROM rivalries WHERE total_meetings >= 5
)
SELECT league, (SELECT min(league_order) FROM league_teams t WHERE t.league = boxed.league) AS league_order,
       count(*) AS n_pairs, avg(win_tenths) / 10 AS avg_win_rate, avg(draw_pct) AS avg_draw_rate,
       min(win_tenths) FILTER (win_tenths >= q[1] - 1.5 * (q[3] - q[1])) / 10 AS whisker_low,
       q[1] / 10 AS q1, q[2] / 10 AS median_rate, q[3] / 10 AS q3,
       max(win_tenths) FILTER (win_tenths <= q[3] + 1.5 * (q[3] - q[1])) / 10 AS whisker_high
FROM boxed GROUP BY league, q
"""

LEAGUE_GOAL_PATTERNS = f"""
WITH {_RIVALRIES_CTE}
SELECT league, count(*) AS n_pairs, avg(goal_cents) / 100 AS mean_total_goals,
       avg({scaled_ratio("team_a_goals", "total_meetings", 100)}) / 100 AS mean_goals_scored,
       avg({scaled_ratio("team_b_goals", "total_meetings", 100)}) / 100 AS mean_goals_conceded,
       min(goal_cents) / 100 AS min_total_goals, median(goal_cents) / 100 AS median_total_goals,
       max(goal_cents) / 100 AS max_total_goals
FROM rivalries WHERE total_meetings >= 5 GROUP BY league
"""

LEAGUE_GOAL_EXTREMES = f"""
WITH {_RIVALRIES_CTE},
binned AS (
    SELECT *, min(goal_cents) OVER (PARTITION BY league) AS low,
           max(goal_cents) OVER (PARTITION BY league) - low AS span,
           IF(span = 0, 7, least((goal_cents - low) * 15 // greatest(span, 1), 14)) AS bin
    FROM rivalries WHERE same_league AND total_meetings >= 2
)
SELECT league, count(*) AS n_pairs, avg(goal_cents) / 100 AS mean_goals,
       median(goal_cents) / 100 AS median_goals, max(goal_cents) / 100 AS highest_goals,
       first([team_a_id, team_b_id] ORDER BY goal_cents DESC, team_a_id, team_b_id) AS highest_pair,
       min(goal_cents) / 100 AS lowest_goals,
       first([team_a_id, team_b_id] ORDER BY goal_cents, team_a_id, team_b_id) AS lowest_pair,
       [{", ".join(f"count(*) FILTER (bin = {bin_index})" for bin_index in range(15))}] AS histogram
FROM binned GROUP BY league
"""

_MATRIX_CELLS = ", ".join(
    f"coalesce(max({metric}) FILTER (b.rank_no = {rank}), 0) AS {metric}_vs_{rank}"
    for metric in ("win_pct", "goal_diff")
    for rank in range(1, 7)
)

TOP_SIX_MATRICES = f"""
WITH {matches()}, {_PAIRS_CTE},
leaders AS (
    SELECT league, team_id, count(*) FILTER (result = 'W') AS total_wins,
           row_number() OVER (PARTITION BY league ORDER BY total_wins DESC, team_id)::INT AS rank_no
    FROM results JOIN league_teams USING (team_id) GROUP BY league, team_id QUALIFY rank_no <= 6
),
cells AS (
    SELECT team_a_id, team_b_id, {scaled_ratio("team_a_wins", "total_meetings", 1000)} / 10 AS win_pct,
           team_a_goals - team_b_goals AS goal_diff
    FROM pairs WHERE team_a_id != team_b_id
)
SELECT league, a.rank_no, a.team_id, a.total_wins, {_MATRIX_CELLS}
FROM leaders a JOIN leaders b USING (league)
LEFT JOIN cells ON team_a_id = a.team_id AND team_b_id = b.team_id
GROUP BY ALL
"""

ROLLING_PERFORMANCE = f"""
WITH {matches()},
actions AS (
    SELECT match_id, team_id AS of_team, IF(event_type_name = 'Shot', {json_number("shot.xg")}, NULL) AS xg,
           team_name = {json_text("possession_team.name")} AS has_ball
    FROM match_events WHERE match_period <= 4
),
sides AS (
    SELECT match_id, match_date, venue, team_id, scored, count(of_team) > 0 AS covered,
           coalesce(fsum(xg) FILTER (of_team = team_id), 0) AS xg_for,
           coalesce(fsum(xg) FILTER (of_team = opponent_id), 0) AS xg_against,
           count(*) FILTER (has_ball AND of_team = team_id) AS own,
           count(*) FILTER (has_ball AND of_team = opponent_id) AS other
    FROM results LEFT JOIN actions USING (match_id) GROUP BY ALL
),
taken AS (
    SELECT * FROM (SELECT DISTINCT team_id, match_date AS as_of_date FROM results) JOIN sides USING (team_id)
    WHERE match_date <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY team_id, as_of_date ORDER BY {_LATEST_FIRST}) <= 5
)
SELECT team_id, as_of_date, count(*) AS n_matches, count(*) FILTER (covered) AS n_covered,
       avg(scored) AS goals_scored_avg, avg(xg_for) FILTER (covered) AS xg_for_avg,
       avg(xg_against) FILTER (covered) AS xg_against_avg,
       avg(100 * own / nullif(own + other, 0)) AS possession_pct_avg
FROM taken GROUP BY ALL
"""
