"""DuckDB reference queries that compute the expected output of the archive jobs from the input tables."""

from touchline.functions.sql import (
    json_integer,
    json_kind,
    json_number,
    json_text,
    valid_json,
)
from touchline.plans.players.sql import CAREER_STATS, MATCHUPS, detailed
from touchline.plans.teams.sql import HEAD_TO_HEAD, TEAM_FORM, matches

_PATH_PATTERNS = {
    "match_files": r"matches/[0-9]+/[0-9]+\.json",
    "event_files": r"events/[0-9]+\.json",
    "lineup_files": r"lineups/[0-9]+\.json",
}


def _validated_files_sql(table: str) -> str:
    return f"""(
    SELECT *, json_extract({valid_json("body")}, '$[*]') AS objects,
           CASE WHEN NOT regexp_full_match(file_path, '{_PATH_PATTERNS[table]}') THEN 'unexpected_path'
                WHEN NOT json_valid(body) THEN 'malformed_json'
                WHEN json_type({valid_json("body")}) != 'ARRAY' THEN 'not_an_array'
                WHEN len([1 FOR o IN objects IF json_type(o) = 'OBJECT']) < len(objects) THEN 'not_all_objects'
           END AS reason
    FROM {table}
)"""


def _json_objects_sql(table: str) -> str:
    """Build a subquery with one row per JSON object ``o`` in the valid files, plus the ``ids`` from its file path."""
    return f"""(
    SELECT regexp_extract_all(file_path, '[0-9]+')::BIGINT[] AS ids, unnest(objects) AS o
    FROM {_validated_files_sql(table)} WHERE reason IS NULL
)"""


def _extract_text(path: str, source: str = "o") -> str:
    return json_text(path, source)


def _extract_bigint(path: str, source: str = "o") -> str:
    return json_integer(path, source)


def _extract_int(path: str, source: str = "o") -> str:
    return json_integer(path, source, "INT")


BRONZE_MATCHES = f"""
SELECT {_extract_bigint("match_id")} AS match_id, {_extract_text("match_date")} AS match_date, {_extract_text("kick_off")} AS kick_off,
       ids[1] AS competition_id, ids[2] AS season_id,
       {_extract_text("competition.competition_name")} AS competition_name,
       {_extract_text("competition_stage.name")} AS stage_name,
       {_extract_bigint("home_team.home_team_id")} AS home_team_id, {_extract_text("home_team.home_team_name")} AS home_team_name,
       {_extract_bigint("away_team.away_team_id")} AS away_team_id, {_extract_text("away_team.away_team_name")} AS away_team_name,
       {_extract_bigint("home_score")} AS home_score, {_extract_bigint("away_score")} AS away_score,
       {_extract_text("match_status")} AS match_status, {_extract_bigint("match_week")} AS match_week,
       {_extract_text("stadium.name")} AS stadium_name, {_extract_text("referee.name")} AS referee_name,
       {_extract_text("last_updated")} AS last_updated
FROM {_json_objects_sql("match_files")}
"""

# The next two queries define the content of the JSON columns; their serialized formatting may differ.
BRONZE_EVENTS = f"""
SELECT {_extract_text("id")} AS event_id, ids[1] AS match_id, {_extract_int("index")} AS event_index,
       {_extract_int("period")} AS match_period, {_extract_int("minute")} AS match_minute, {_extract_int("second")} AS match_second,
       {_extract_text("timestamp")} AS period_clock,
       {_extract_bigint("type.id")} AS event_type_id, {_extract_text("type.name")} AS event_type_name,
       {_extract_bigint("team.id")} AS team_id, {_extract_text("team.name")} AS team_name,
       {_extract_bigint("player.id")} AS player_id, {_extract_text("player.name")} AS player_name,
       {json_number("location[0]", "o")} AS location_x, {json_number("location[1]", "o")} AS location_y,
       json_merge_patch('{{}}', o, json_object('match_id', ids[1]))::VARCHAR AS raw_json
FROM {_json_objects_sql("event_files")}
"""

BRONZE_LINEUPS = f"""
SELECT match_id, team_id, team_name, {_extract_bigint("player_id", "p")} AS player_id,
       {_extract_text("player_name", "p")} AS player_name, {_extract_text("player_nickname", "p")} AS player_nickname,
       {_extract_int("jersey_number", "p")} AS jersey_number,
       {_extract_bigint("country.id", "p")} AS country_id, {_extract_text("country.name", "p")} AS country_name,
       IF(json_type(p, '$.cards') = 'ARRAY', {_extract_text("cards", "p")}, NULL) AS cards_json,
       IF(json_type(p, '$.positions') = 'ARRAY', {_extract_text("positions", "p")}, NULL) AS positions_json,
       json_merge_patch('{{}}', p, to_json(struct_pack(match_id, team_id, team_name)))::VARCHAR AS raw_json
FROM (
    SELECT ids[1] AS match_id, {_extract_bigint("team_id")} AS team_id, {_extract_text("team_name")} AS team_name,
           unnest(json_extract(o, '$.lineup[*]')) AS p
    FROM {_json_objects_sql("lineup_files")}
)
"""

WAREHOUSE_SIZES = f"""
WITH bronze_matches AS ({BRONZE_MATCHES}),
bronze_lineups AS ({BRONZE_LINEUPS}),
match_events AS ({BRONZE_EVENTS}),
match_records AS (
    SELECT * FROM bronze_matches
    WHERE COLUMNS(['match_id', 'match_date', 'last_updated', 'home_team_id', 'away_team_id']) IS NOT NULL
),
match_lineups AS (SELECT * FROM bronze_lineups WHERE team_id IS NOT NULL AND player_id IS NOT NULL)
SELECT 'bronze.matches' AS table_name, count(*) AS row_count FROM bronze_matches
UNION ALL SELECT 'bronze.events', count(*) FROM match_events
UNION ALL SELECT 'bronze.lineups', count(*) FROM bronze_lineups
UNION ALL SELECT 'silver.player_career_stats', count(*) FROM ({CAREER_STATS})
UNION ALL SELECT 'silver.team_form', count(*) FROM ({TEAM_FORM})
UNION ALL SELECT 'silver.h2h_records', count(*) FROM ({HEAD_TO_HEAD})
UNION ALL SELECT 'silver.player_vs_team', count(*) FROM ({MATCHUPS})
UNION ALL SELECT 'ml.training_match_states', 96 * count(*) FROM (WITH {matches()} SELECT * FROM played)
"""

FILE_INVENTORY = """
SELECT array_to_string(string_split(file_path, '/')[:-2], '/') AS folder, count(*) AS n_files,
       sum(strlen(body))::BIGINT AS total_bytes, max(strlen(body)) AS max_bytes
FROM (FROM match_files UNION ALL FROM event_files UNION ALL FROM lineup_files UNION ALL FROM feed_files)
GROUP BY folder
"""

REJECTED_FILES = " UNION ALL ".join(
    f"SELECT file_path, landed_at, strlen(body) AS n_bytes, reason FROM {_validated_files_sql(table)} WHERE reason IS NOT NULL"
    for table in _PATH_PATTERNS
)

RAW_FIELDS = f"""
WITH records AS (
    SELECT 'matches' AS folder, o FROM {_json_objects_sql("match_files")}
    UNION ALL SELECT 'events', o FROM {_json_objects_sql("event_files")}
    UNION ALL SELECT 'lineups', o FROM {_json_objects_sql("lineup_files")}
),
parents AS (SELECT folder, field.key AS field_path, field.type, field.value FROM records, json_each(o) field)
SELECT folder, field_path, {json_kind("type")} AS json_kind, count(*) AS n_records
FROM (
    SELECT folder, field_path, type FROM parents
    UNION ALL
    SELECT folder, field_path || '.' || child.key, child.type
    FROM (FROM parents WHERE type = 'OBJECT') parent, json_each(parent.value) child
)
GROUP BY ALL
"""

EVENT_TIMELINE = """
SELECT match_minute, event_type_name, count(*) AS n_events, count(DISTINCT match_id) AS n_matches
FROM match_events GROUP BY ALL
"""

EVENTS_PER_MATCH = """
SELECT match_id, count(*) AS n_events, min(event_index) AS first_index, max(event_index) AS last_index,
       max(ingestion_ts) AS last_ingestion_ts
FROM match_events GROUP BY match_id
"""

BRONZE_PROFILE = """
SELECT * FROM (
    SELECT count(*) AS match_rows, count(DISTINCT match_id) AS n_matches,
           count(DISTINCT competition_id) AS n_competitions, count(DISTINCT season_id) AS n_seasons
    FROM match_records
) POSITIONAL JOIN (
    SELECT count(*) AS event_rows, count(DISTINCT match_id) AS event_matches,
           count(DISTINCT event_type_name) AS event_types, count(player_id) AS player_event_rows,
           min(ingestion_ts) AS first_ingestion_ts, max(ingestion_ts) AS last_ingestion_ts
    FROM match_events
) POSITIONAL JOIN (
    SELECT count(*) AS lineup_rows, count(DISTINCT match_id) AS lineup_matches,
           count(DISTINCT team_id) AS n_teams, count(DISTINCT player_id) AS n_players,
           count(DISTINCT country_id) AS n_countries, count(nullif(cards_json, '[]')) AS carded_rows
    FROM match_lineups
)
"""

# Exact distinct counts, used as the baseline for the sketch-based estimates.
DISTINCT_COUNTS = """
SELECT coalesce(load_month, 'all') AS load_month, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       count(DISTINCT match_id) AS n_matches, count(DISTINCT player_id) AS n_players
FROM (SELECT *, strftime(ingestion_ts, '%Y-%m') AS load_month FROM match_events) events
GROUP BY ROLLUP (events.load_month) HAVING count(*) > 0
"""

TOP_VALUES = """
SELECT board, row_number() OVER (PARTITION BY board ORDER BY n DESC, label NULLS LAST)::INT AS rank_no, label, n
FROM (
    SELECT 'event_type' AS board, event_type_name AS label, count(*) AS n FROM match_events GROUP BY label
    UNION ALL SELECT 'team', team_name, count(DISTINCT match_id) FROM match_lineups GROUP BY team_name
    UNION ALL SELECT 'country', country_name, count(*) FROM match_lineups GROUP BY country_name
)
QUALIFY rank_no <= 10
"""

BROKEN_LINKS = """
SELECT * FROM (
    SELECT match_id,
           (SELECT count(*) FROM match_records r WHERE r.match_id = m.match_id) AS record_rows,
           (SELECT count(*) FROM match_events e WHERE e.match_id = m.match_id) AS event_rows,
           (SELECT count(DISTINCT team_id) FROM match_lineups l WHERE l.match_id = m.match_id) AS lineup_teams,
           (SELECT count(player_id) FROM match_events e ANTI JOIN match_lineups USING (match_id, player_id)
            WHERE e.match_id = m.match_id) AS unlisted_events
    FROM (
        SELECT match_id FROM match_records UNION SELECT match_id FROM match_events
        UNION SELECT match_id FROM match_lineups
    ) m
)
WHERE record_rows = 0 OR event_rows = 0 OR lineup_teams != 2 OR unlisted_events > 0
"""

SCORE_MISMATCHES = f"""
WITH {matches()}, {detailed()}
SELECT match_id, home_score, away_score,
       count(*) FILTER (is_goal AND match_period <= 4 AND team_id = home_team_id) AS home_event_goals,
       count(*) FILTER (is_goal AND match_period <= 4 AND team_id = away_team_id) AS away_event_goals,
       count(event_id) > 0 AS has_events
FROM played LEFT JOIN detailed USING (match_id)
GROUP BY ALL HAVING home_score != home_event_goals OR away_score != away_event_goals
"""

PAYLOAD_FIELDS = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY event_type_name) AS of_type
    FROM match_events WHERE json_type({valid_json("raw_json")}) = 'OBJECT'
),
parents AS (
    SELECT event_id, field.key AS path, field.value, field.type
    FROM objects, json_each(raw_json) field WHERE field.type != 'NULL'
),
paths AS (
    SELECT event_id, path FROM parents
    UNION
    SELECT event_id, parent.path || '.' || child.key
    FROM (FROM parents WHERE type = 'OBJECT') parent, json_each(parent.value) child WHERE child.type != 'NULL'
)
SELECT event_type_name, path AS field_path, count(*) AS n_events, count(*) / of_type AS share,
       min(ingestion_ts) AS first_seen
FROM objects JOIN paths USING (event_id) GROUP BY event_type_name, path, of_type
"""

EVENT_DETAILS = f"""
SELECT event_id, match_id, event_index, match_period, match_minute, event_type_name, team_id, player_id,
       location_x, location_y,
       {json_number("end_location[0]", "detail")} AS end_x, {json_number("end_location[1]", "detail")} AS end_y,
       {json_number("xg", "detail")} AS xg, {json_text("outcome.name", "detail")} AS outcome_name,
       {json_text("type.name", "detail")} AS subtype_name, {json_integer("recipient.id", "detail")} AS recipient_id,
       IF(is_pass, {json_text("outcome", "detail")} IS NULL, NULL) AS is_completed,
       IF(is_pass, coalesce(json_extract(detail, '$.goal_assist') = 'true', false), NULL) AS is_goal_assist,
       IF(is_pass, coalesce(json_extract(detail, '$.shot_assist') = 'true', false), NULL) AS is_shot_assist
FROM (
    SELECT *, event_type_name = 'Pass' AS is_pass,
           CASE WHEN event_type_name IN ('Pass', 'Shot', 'Carry', 'Dribble')
                THEN json_extract({valid_json("raw_json")}, '$.' || lower(event_type_name)) END AS detail
    FROM match_events
)
"""
