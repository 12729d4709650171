"""Streaming jobs for raw feed files, which contain one loosely typed JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import utc_now
from touchline.functions.parsing import prevent_filter_pushdown, parse_json
from touchline.functions.shapes import extract_fields, infer_json_type, to_json_shape
from touchline.registry import entry_point
from touchline.sources.landing import FEED_FILES
from touchline.sources.partitioned import BatchLog
from touchline.sources.warehouse import Table
from touchline.streaming.runner import CATCH_UP, StreamJob, StreamOptions

FEED_LINES = Table(
    "live.bronze_feed_lines",
    "bronze",
    "Every line of every feed file, malformed ones too",
)
FEED_LINE_SCHEMA = Table(
    "live.bronze_feed_line_schema", "bronze", "The fields met in live.bronze_feed_lines"
)
FEED_FIELDS = Table(
    "live.feed_fields",
    "bronze",
    "Fields and JSON types seen in each batch of feed files",
)
FEED_PITCH_EVENTS = Table(
    "live.gold_feed_pitch_events", "gold", "Typed events of all kinds, from feed files"
)

PITCH_EVENT_FIELDS = {
    "event_id": "string",
    "match_id": "bigint",
    "match_period": "int",
    "match_minute": "int",
    "match_second": "int",
    "event_type_name": "string",
    "event_index": "int",
    "team_id": "bigint",
    "team_name": "string",
    "player_id": "bigint",
    "player_name": "string",
    "location_x": "double",
    "location_y": "double",
    "period_clock": "string",
    "raw_json": "string",
}


def feed_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per non-blank line, with ``raw_line`` and ``line_no`` columns."""
    lines = files.select(
        "file_path",
        "landed_at",
        F.posexplode(F.split("body", "\n")).alias("line_no", "raw_line"),
    )
    return lines.filter(F.col("raw_line").rlike(r"[^ \t\r]"))


def to_bronze_lines(lines: DataFrame) -> DataFrame:
    """Convert raw lines to the bronze schema. ``fields`` is a map, so it accepts any new feed field."""
    keys = ("event_id", "event_type_name")
    schema = ", ".join(f"{key} string" for key in keys)
    parsed_columns = {
        "fields": parse_json("raw_line", "map<string, string>"),
        "values": parse_json("raw_line", schema),
        "shapes": parse_json(to_json_shape("raw_line"), schema),
    }
    return lines.withColumns(parsed_columns).select(
        "file_path",
        "raw_line",
        F.col("fields").isNull().alias("is_malformed"),
        *(
            F.when(
                infer_json_type(F.col("shapes")[key]) == "string", F.col("values")[key]
            ).alias(key)
            for key in keys
        ),
        "fields",
    )


def _with_parsed_event(lines: DataFrame) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in PITCH_EVENT_FIELDS.items()
    )
    return lines.withColumn(
        "event", prevent_filter_pushdown(parse_json("raw_line", schema))
    )


def parse_typed_events(lines: DataFrame) -> DataFrame:
    """Parse lines into typed events, skipping any that are not JSON objects. Unparseable values become null."""
    return _with_parsed_event(lines).filter("event IS NOT NULL").select("event.*")


def lines_to_deliveries(lines: DataFrame) -> DataFrame:
    """Convert each line to a delivery. Malformed lines get null event fields and are kept in ``unread_line``.

    The ingestion time is the file's landing time. ``sequence`` breaks ties in favor of the later
    line, ordering by the last number in the file path, then the path, then the line number.
    """
    file_no_expr = (
        "try_cast(regexp_extract(file_path, '([0-9]+)[^0-9]*$', 1) AS DECIMAL(38))"
    )
    return _with_parsed_event(lines).selectExpr(
        "event.*",
        "landed_at AS ingestion_ts",
        f"struct({file_no_expr} AS file_no, file_path, line_no) AS sequence",
        "file_path",
        "IF(event IS NULL, raw_line, NULL) AS unread_line",
    )


def pitch_events(events: DataFrame) -> DataFrame:
    """Project events to the gold pitch-event schema. The input must include ``ingested_at``."""
    return events.select(*PITCH_EVENT_FIELDS, "ingested_at").withColumnRenamed(
        "event_type_name", "event_type"
    )


def compute_field_stats(lines: DataFrame) -> DataFrame:
    """Compute line counts, file counts and first and last landing times per top-level field and JSON type."""
    per_file_stats = (
        lines.groupBy(
            "file_path", "landed_at", to_json_shape("raw_line").alias("shape")
        )
        .agg(F.count("*").alias("n_lines"))
        .select("file_path", "landed_at", "n_lines", F.inline(extract_fields("shape")))
        .groupBy(
            F.col("name").alias("field_name"),
            F.col("kind").alias("json_kind"),
            "file_path",
            "landed_at",
        )
        .agg(F.sum("n_lines").alias("n_lines"))
    )
    per_file_exprs = [
        "1 AS n_files",
        "landed_at AS first_landed_at",
        "landed_at AS last_landed_at",
    ]
    return _merge_field_stats(per_file_stats.selectExpr("*", *per_file_exprs))


def _merge_field_stats(field_stats: DataFrame) -> DataFrame:
    return field_stats.groupBy("field_name", "json_kind").agg(
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("sum(n_files) AS n_files"),
        F.expr("min(first_landed_at) AS first_landed_at"),
        F.expr("max(last_landed_at) AS last_landed_at"),
    )


def _start_field_stats_log(job: StreamJob, table: Table) -> BatchLog:
    """Start logging per-batch field stats. Each file belongs to exactly one batch, so counts are additive."""
    lines = feed_lines(job.input)
    stats_log = BatchLog(job.warehouse, table, compute_field_stats(lines).schema)
    job.each_batch(
        table,
        lines,
        lambda batch, batch_id: stats_log.write(compute_field_stats(batch), batch_id),
    )
    return stats_log


@entry_point
def stream_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Ingest every line of newly landed feed files into bronze and record the observed schema.

    A line that is not a single JSON object is kept and flagged ``is_malformed``. Bad file contents never
    fail the stream.
    """
    job = StreamJob(spark, FEED_FILES, data_dir, warehouse_dir, options)
    _start_field_stats_log(job, FEED_LINE_SCHEMA)
    lines = to_bronze_lines(feed_lines(job.input)).withColumn("ingested_at", utc_now())
    return job.run_into(FEED_LINES, lines).drop("fields", "ingested_at")


@entry_point
def stream_pitch_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Stream feed files into a typed table of pitch events.

    Quoted numbers are converted and values like '45+2' become null. Lines that are not JSON objects are
    skipped.
    """
    job = StreamJob(spark, FEED_FILES, data_dir, warehouse_dir, options)
    events = parse_typed_events(feed_lines(job.input)).withColumn(
        "ingested_at", utc_now()
    )
    return job.run_into(FEED_PITCH_EVENTS, pitch_events(events)).drop("ingested_at")


@entry_point
def stream_schema_drift(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Track the feed's fields and their JSON types; a late ``first_landed_at`` indicates schema drift.

    Types are inferred from the raw JSON without coercion, so a quoted number is a string.
    """
    job = StreamJob(spark, FEED_FILES, data_dir, warehouse_dir, options)
    stats_log = _start_field_stats_log(job, FEED_FIELDS)
    job.wait()
    return _merge_field_stats(stats_log.read())
