"""DuckDB reference queries over the input tables, giving the expected live tables after the full feed is processed."""

from touchline.functions.sql import (
    json_integer,
    json_kind,
    json_number,
    json_text,
    valid_json,
)
from touchline.ml.sql import TRAINING_STATES, match_states_sql
from touchline.plans.pitch import sql as pitch
from touchline.plans.players.sql import CAREER_STATS, MATCHUPS, detailed
from touchline.plans.teams.sql import TEAM_FORM, matches

_FEED_LINES_CTE = f"""
feed_lines AS (
    SELECT *, CASE WHEN json_type({valid_json("raw_line")}) = 'OBJECT' THEN raw_line END AS o
    FROM (
        SELECT file_path, landed_at, unnest(lines) AS raw_line, unnest(range(len(lines))) AS line_no
        FROM (SELECT *, string_split(body, chr(10)) AS lines FROM feed_files)
    )
    WHERE trim(raw_line, ' ' || chr(9) || chr(13)) != ''
)"""

_VALIDATED_DELIVERIES = f"""(
    SELECT *, CASE WHEN {valid_json("raw_json")} IS NULL THEN 'malformed_json'
                   WHEN {json_number("shot.xg")} NOT BETWEEN 0 AND 1 THEN 'invalid_xg'
                   WHEN event_type_name IN ('Shot', 'Pass') AND player_id IS NULL THEN 'missing_player'
              END AS reason
    FROM live_feed
)"""


def _deduplicate_events_sql(deliveries: str, sort_direction: str) -> str:
    return f"""
SELECT * FROM {deliveries} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_ts {sort_direction}) = 1
"""


def _match_state_sql(deliveries: str) -> str:
    return f"""
WITH {detailed(f"({_deduplicate_events_sql(deliveries, 'DESC')})")}
SELECT match_id, match_minute, team_id, max(team_name) AS team_name, count(*) AS total_events,
       count(*) FILTER (is_shot) AS shots, count(*) FILTER (is_goal) AS goals,
       count(*) FILTER (outcome IN ('Goal', 'Saved')) AS shots_on_target, avg(shot_xg) AS avg_xg,
       count(*) FILTER (team_name = {json_text("possession_team.name")}) AS possession_events,
       100 * possession_events / total_events AS possession_pct, max(period_clock) AS last_event_time
FROM detailed GROUP BY match_id, match_minute, team_id
"""


def _minute_counts_sql(deliveries: str) -> str:
    return f"""
WITH {detailed(deliveries)}
SELECT match_id, date_trunc('minute', event_ts) AS window_start, count(DISTINCT event_id) AS total_events,
       count(DISTINCT event_id) FILTER (is_shot) AS shots, count(DISTINCT event_id) FILTER (is_goal) AS goals
FROM detailed GROUP BY ALL
"""


FIRST_DELIVERIES = _deduplicate_events_sql("live_feed", "ASC")

CURRENT_EVENTS = _deduplicate_events_sql("live_feed", "DESC")

CAPTURED_LINES = f"""
WITH {_FEED_LINES_CTE}
SELECT file_path, raw_line, o IS NULL AS is_malformed,
       IF(json_type(o, '$.event_id') = 'VARCHAR', o ->> '$.event_id', NULL) AS event_id,
       IF(json_type(o, '$.event_type_name') = 'VARCHAR', o ->> '$.event_type_name', NULL) AS event_type_name
FROM feed_lines
"""

_TYPED_FIELDS = f"""
       o ->> '$.event_id' AS event_id, {json_integer("match_id", "o")} AS match_id,
       {json_integer("match_period", "o", "INT")} AS match_period,
       {json_integer("match_minute", "o", "INT")} AS match_minute,
       {json_integer("match_second", "o", "INT")} AS match_second, o ->> '$.event_type_name' AS event_type,
       {json_integer("event_index", "o", "INT")} AS event_index,
       {json_integer("team_id", "o")} AS team_id, o ->> '$.team_name' AS team_name,
       {json_integer("player_id", "o")} AS player_id, o ->> '$.player_name' AS player_name,
       {json_number("location_x", "o")} AS location_x, {json_number("location_y", "o")} AS location_y,
       o ->> '$.period_clock' AS period_clock, o ->> '$.raw_json' AS raw_json
"""

PITCH_EVENTS = (
    f"WITH {_FEED_LINES_CTE} SELECT {_TYPED_FIELDS} FROM feed_lines WHERE o IS NOT NULL"
)

FEED_FIELDS = f"""
WITH {_FEED_LINES_CTE},
fields AS (
    SELECT line_no, file_path, landed_at, field.key AS field_name, arg_max(field.type, field.id) AS type
    FROM feed_lines, json_each(o) field GROUP BY ALL
)
SELECT field_name, {json_kind("type")} AS json_kind,
       count(*) AS n_lines, count(DISTINCT file_path) AS n_files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM fields GROUP BY ALL
"""

DELIVERY_VALIDATION_RESULTS = f"""
SELECT event_id, match_id, ingestion_ts, raw_json, IF(reason IS NULL, 'accepted', 'quarantine') AS destination,
       reason
FROM {_VALIDATED_DELIVERIES}
"""

# The streaming job uses approximate percentiles, which match these exact values up to a few thousand rows per hour.
HOURLY_HEALTH = f"""
SELECT date_trunc('hour', ingestion_ts) AS hour_start, count(*) AS n_rows, n_rows / 3600 AS rows_per_second,
       100 * count(*) FILTER (reason IS NULL) / n_rows AS pass_pct, pass_pct > 99.5 AS quality_ok,
       quantile_disc(latency, 0.5) AS latency_p50, quantile_disc(latency, 0.95) AS latency_p95,
       quantile_disc(latency, 0.99) AS latency_p99
FROM (SELECT *, (epoch_us(ingestion_ts) - epoch_us(event_ts)) / 1e6 AS latency FROM {_VALIDATED_DELIVERIES})
GROUP BY hour_start
"""

DELIVERIES_WITH_CAREERS = f"""
SELECT event_id, match_id, match_period, match_minute, match_second, period_clock, event_type_name, player_id,
       live_feed.player_name, team_id, team_name, location_x, location_y, ingestion_ts,
       total_goals, total_shots, total_xg, avg_xg_per_shot, shot_conversion_pct
FROM live_feed LEFT JOIN ({CAREER_STATS}) USING (player_id)
"""

DELIVERIES_WITH_CONTEXT = f"""
SELECT deliveries.*, form_string, last5_wins, total_appearances AS appearances_vs_opponent,
       goals AS goals_vs_opponent, shots AS shots_vs_opponent, xg AS xg_vs_opponent
FROM (
    WITH {matches()}
    SELECT event_id, ingestion_ts, match_id, team_id, player_id,
           CASE team_id WHEN home_team_id THEN away_team_id WHEN away_team_id THEN home_team_id END
               AS opponent_team_id
    FROM live_feed LEFT JOIN current_matches USING (match_id)
) deliveries
LEFT JOIN ({TEAM_FORM}) USING (team_id)
LEFT JOIN ({MATCHUPS}) USING (player_id, opponent_team_id)
"""

MATCH_STATE = _match_state_sql("live_feed")

QUICK_WIN_PROBABILITY = f"""
SELECT match_id, match_minute AS current_minute, team_id, team_name, shots, possession_events,
       (4 * shots + 6 * possession_events) / 1000 AS win_probability
FROM ({_match_state_sql(f"(FROM {_VALIDATED_DELIVERIES} WHERE reason IS NULL)")})
"""

QUICK_WIN_PROBABILITY_FROM_FILES = f"""
WITH {_FEED_LINES_CTE},
live_feed AS (
    SELECT {_TYPED_FIELDS}, event_type AS event_type_name,
           TRY_CAST(regexp_extract(file_path, '([0-9]+)[^0-9]*$', 1) AS HUGEINT) AS file_no,
           row_number() OVER (ORDER BY landed_at, file_no NULLS FIRST, file_path, line_no) AS ingestion_ts
    FROM feed_lines WHERE event_id IS NOT NULL AND match_id IS NOT NULL
)
FROM ({QUICK_WIN_PROBABILITY})
"""

SCOREBOARD = f"""
WITH {detailed(f"({CURRENT_EVENTS})")}
SELECT match_id, team_id, count(*) AS total_events, count(*) FILTER (is_shot) AS shots,
       count(*) FILTER (is_goal) AS goals, coalesce(sum(shot_xg), 0) AS total_xg,
       max(match_minute) AS latest_minute
FROM detailed WHERE team_id IS NOT NULL GROUP BY ALL
"""

SHOT_MOMENTUM = f"""
WITH {detailed(f"({CURRENT_EVENTS})")}
SELECT match_id, team_id, date_trunc('minute', event_ts) - to_minutes(back) AS window_start, count(*) AS shots,
       count(*) FILTER (is_goal) AS goals, coalesce(sum(shot_xg), 0) AS xg
FROM (SELECT *, unnest(range(5)) AS back FROM detailed WHERE is_shot AND team_id IS NOT NULL) GROUP BY ALL
"""

LIVE_FEATURES = f"""
SELECT * EXCLUDE (final_outcome) FROM ({match_states_sql("current_matches", f"({CURRENT_EVENTS})")}) states
WHERE match_minute <= (SELECT max(match_minute) FROM ({CURRENT_EVENTS}) e WHERE e.match_id = states.match_id)
"""

ON_TIME_MINUTE_COUNTS = _minute_counts_sql(
    "(FROM live_feed WHERE ingestion_ts <= event_ts + INTERVAL 10 MINUTE)"
)

RECONCILED_MINUTE_COUNTS = f"""
SELECT counts.* FROM (
    SELECT *, false AS recomputed FROM ({ON_TIME_MINUTE_COUNTS})
    UNION ALL SELECT *, true FROM ({_minute_counts_sql(f"({CURRENT_EVENTS})")})
) counts
JOIN (SELECT match_id, date_trunc('minute', max(event_ts)) AS latest FROM live_feed GROUP BY ALL) USING (match_id)
WHERE recomputed = (window_start >= latest - INTERVAL 29 MINUTE)
"""

LATE_DELIVERIES = """
WITH lags AS (
    SELECT ingestion_ts, greatest(epoch_us(max(event_ts) OVER earlier) - epoch_us(event_ts), 0) / 1e6 AS seconds
    FROM live_feed WINDOW earlier AS (ORDER BY epoch_us(ingestion_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT ingestion_ts::DATE AS arrival_date, count(*) AS n_rows, count(*) FILTER (seconds > 0) AS out_of_order,
       count(*) FILTER (seconds > 600) AS beyond_watermark, 100 * beyond_watermark / n_rows AS beyond_watermark_pct,
       max(seconds) AS max_lag_seconds
FROM lags GROUP BY arrival_date
"""

_LATEST_VALID_EVENTS = _deduplicate_events_sql(
    f"(FROM {_VALIDATED_DELIVERIES} WHERE reason IS NULL)", "DESC"
)

XG_TIMELINE = f"""
WITH {matches()}, {detailed(f"({_LATEST_VALID_EVENTS})")}
SELECT event_id, match_id, team_id, player_id, match_period, match_minute,
       IF(isnan(location_x), NULL, IF(team_id = away_team_id, 120 - location_x, location_x)) AS plot_x,
       IF(isnan(location_y), NULL, IF(team_id = away_team_id, 80 - location_y, location_y)) AS plot_y,
       shot_xg AS xg, 1400 * shot_xg AS marker_size, is_goal, coalesce(team_id = away_team_id, false) AS is_mirrored,
       row_number() OVER so_far::INT AS shot_no, sum(coalesce(shot_xg, 0)) OVER so_far AS running_xg,
       count(*) FILTER (is_goal) OVER so_far AS running_goals
FROM detailed LEFT JOIN current_matches USING (match_id) WHERE is_shot AND team_id IS NOT NULL
WINDOW so_far AS (PARTITION BY match_id, team_id ORDER BY event_index NULLS LAST, event_id)
"""

NETWORK_SNAPSHOTS = f"""
WITH marked AS (
    SELECT *, max(mark) OVER (PARTITION BY match_id) AS last_mark
    FROM (
        SELECT *, 45 * match_period - CASE WHEN match_minute < 45 * match_period - 30 THEN 30
                                           WHEN match_minute < 45 * match_period - 15 THEN 15 ELSE 0 END AS mark
        FROM ({_LATEST_VALID_EVENTS}) WHERE match_period IN (1, 2) AND team_id IS NOT NULL AND match_minute IS NOT NULL
    )
),
match_events AS (
    SELECT * REPLACE ([match_id, snapshot] AS match_id)
    FROM marked JOIN range(15, 91, 15) quarters(snapshot) ON snapshot BETWEEN mark AND last_mark
),
passers AS (SELECT *, player_id AS passer_id FROM ({pitch.NETWORK_NODES}))
SELECT match_id[1] AS match_id, team_id, match_id[2]::INT AS snapshot_minute, passer_id, receiver_id,
       mean_x, mean_y, drawn.n_passes
FROM (
    SELECT match_id, team_id, passer_id, receiver_id, n_passes FROM ({pitch.NETWORK_EDGES})
    UNION ALL SELECT match_id, team_id, passer_id, NULL, n_passes FROM passers
) drawn JOIN passers USING (match_id, team_id, passer_id)
"""

# Some reused queries group by player_id only, so replace it with a composite (match, team, player) key.
_EVENTS_BY_PLAYER_KEY_CTE = "WITH match_events AS (SELECT * REPLACE ([match_id, team_id, player_id] AS player_id) FROM counted)"

LIVE_PLAYER_REPORTS = f"""
WITH counted AS ({_LATEST_VALID_EVENTS}), match_events AS (FROM counted), {matches()},
summed AS (
    SELECT player_id[2] AS team_id, player_id AS node, * REPLACE (player_id[3] AS player_id)
    FROM ({_EVENTS_BY_PLAYER_KEY_CTE} FROM ({pitch.PLAYER_MATCH_SUMMARIES}))
),
peaks AS (
    SELECT player_id AS node, centre_x AS peak_x, centre_y AS peak_y, touches AS peak_touches
    FROM ({_EVENTS_BY_PLAYER_KEY_CTE} FROM ({pitch.TOUCH_HEATMAPS}))
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY touches DESC, centre_x, centre_y) = 1
)
SELECT match_id, team_id, player_id, summed.player_name, touches, shots, goals, total_xg, peak_x, peak_y,
       peak_touches, mean_x, mean_y, n_passes, out_strength, in_strength,
       CASE team_id WHEN home_team_id THEN home_xg WHEN away_team_id THEN away_xg END AS team_xg
FROM summed LEFT JOIN peaks USING (node)
LEFT JOIN ({pitch.NETWORK_NODES}) USING (match_id, team_id, player_id)
LEFT JOIN ({pitch.NETWORK_DEGREES}) USING (match_id, team_id, player_id)
LEFT JOIN ({pitch.MATCH_SUMMARIES}) USING (match_id) LEFT JOIN current_matches USING (match_id)
WHERE team_id IS NOT NULL AND player_id IS NOT NULL
"""

FEATURE_DRIFT = f"""
WITH {matches()},
baseline AS (
    UNPIVOT (SELECT * EXCLUDE (match_id, final_outcome) FROM ({TRAINING_STATES}) ANTI JOIN live_feed USING (match_id))
    ON COLUMNS(*) INTO NAME feature VALUE amount
),
live AS (
    UNPIVOT (SELECT match_date, s.* EXCLUDE (match_id) FROM ({LIVE_FEATURES}) s JOIN current_matches USING (match_id))
    ON COLUMNS(* EXCLUDE match_date) INTO NAME feature VALUE amount
),
pooled AS (
    SELECT match_date, feature, round(amount, 9) AS level, is_live, count(*) AS n, fsum(amount) AS total
    FROM (
        SELECT match_date, feature, amount, true AS is_live FROM live
        UNION ALL SELECT match_date, feature, amount, false FROM baseline, (SELECT DISTINCT match_date FROM live)
    )
    GROUP BY ALL
),
gaps AS (
    SELECT *, abs(sum(step) OVER (PARTITION BY match_date, feature ORDER BY level)) AS gap
    FROM (SELECT *, IF(is_live, n, -n) / sum(n) OVER (PARTITION BY match_date, feature, is_live) AS step FROM pooled)
)
SELECT match_date, feature, sum(IF(is_live, 0, n))::BIGINT AS n_baseline, sum(IF(is_live, n, 0))::BIGINT AS n_live,
       fsum(total) FILTER (NOT is_live) / n_baseline AS baseline_mean,
       fsum(total) FILTER (is_live) / n_live AS live_mean,
       IF(n_baseline > 0, max(gap), NULL) AS distance, coalesce(distance > 0.2 + 1e-9, false) AS has_drifted
FROM gaps GROUP BY match_date, feature
"""
