"""Data quality rules, quarantine routing and health monitoring for feed deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import truncate_to_hour, seconds_between
from touchline.functions.events import get_xg_field
from touchline.functions.parsing import (
    prevent_filter_pushdown,
    is_valid_json,
    parse_json,
)
from touchline.registry import entry_point
from touchline.session import cached, run_concurrently
from touchline.sources.partitioned import BatchLog, BucketedTable
from touchline.sources.tables import LIVE_FEED
from touchline.sources.warehouse import Table
from touchline.streaming.runner import CATCH_UP, StreamJob, StreamOptions

ACCEPTED = Table(
    "live.accepted_deliveries", "silver", "Deliveries that passed every quality rule"
)
QUARANTINED = Table(
    "live.quarantined_deliveries",
    "bronze",
    "Deliveries that broke a rule, with the reason",
)
RULE_COUNTS = Table(
    "live.quality_rule_counts",
    "gold",
    "Passed and failed deliveries per rule and batch",
)
FEED_HEALTH = Table(
    "live.feed_health", "gold", "Throughput, quality and latency of the feed per hour"
)

# Failure condition for each rule, in evaluation order.
RULES = {
    "malformed_json": "NOT is_json",
    "invalid_xg": "sent_xg < 0 OR sent_xg > 1",
    "missing_player": "event_type_name IN ('Shot', 'Pass') AND player_id IS NULL",
}
MIN_PASS_PCT = 99.5
LATENCY_PERCENTILES = (50, 95, 99)

_MONTH_INDEX_EXPR = "12 * year(hour_start) + month(hour_start)"


def with_validation_results(
    deliveries: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add ``broken_rules`` (all failed rules) and ``reason`` (the first failed rule, or null if valid).

    Each rule is a SQL failure condition over the delivery's columns, ``is_json`` and ``sent_xg``.
    """
    xg_field = get_xg_field(deliveries.sparkSession)
    violations_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    return (
        deliveries.withColumn(
            "payload",
            prevent_filter_pushdown(
                parse_json("raw_json", f"shot struct<{xg_field}: double>")
            ),
        )
        .withColumn("is_json", F.col("payload").isNotNull() | is_valid_json("raw_json"))
        .withColumn("sent_xg", F.col("payload.shot")[xg_field])
        .withColumn("broken_rules", F.expr(f"array_compact(array({violations_sql}))"))
        .selectExpr(
            *deliveries.columns, "broken_rules", f"coalesce({violations_sql}) AS reason"
        )
    )


def accepted(checked: DataFrame) -> DataFrame:
    """Return deliveries that passed every rule, dropping the validation columns."""
    return checked.filter("reason IS NULL").drop("broken_rules", "reason")


def quarantined(checked: DataFrame) -> DataFrame:
    """Return deliveries that failed at least one rule, keeping all columns."""
    return checked.filter("reason IS NOT NULL")


def rule_counts(checked: DataFrame) -> DataFrame:
    """Count the deliveries that passed and failed each rule."""
    failure_counts = (
        f"count_if(array_contains(broken_rules, '{rule}')) AS {rule}" for rule in RULES
    )
    per_rule = checked.selectExpr("count(*) AS checked", *failure_counts).unpivot(
        "checked", list(RULES), "rule", "failed"
    )
    return per_rule.selectExpr("rule", "checked - failed AS passed", "failed")


def compute_hourly_health(deliveries: DataFrame) -> DataFrame:
    """Compute row count, pass rate and latency percentiles per ingestion hour.

    Streaming state is limited to the counts and one quantile sketch per hour.
    """
    latency = seconds_between("event_ts", "ingestion_ts").cast("double")
    return (
        with_validation_results(deliveries)
        .groupBy(truncate_to_hour("ingestion_ts").alias("hour_start"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("100D * count_if(reason IS NULL) / count(*) AS pass_pct"),
            F.percentile_approx(
                latency, [percentile / 100 for percentile in LATENCY_PERCENTILES]
            ).alias("latencies"),
        )
        .selectExpr(
            "hour_start",
            "n_rows",
            "n_rows / 3600 AS rows_per_second",
            "pass_pct",
            f"pass_pct > {MIN_PASS_PCT} AS quality_ok",
            *(
                f"latencies[{i}] AS latency_p{percentile}"
                for i, percentile in enumerate(LATENCY_PERCENTILES)
            ),
        )
    )


@entry_point
def stream_quarantine_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Route each delivery to the accepted or quarantine table; return its destination and failure reason.

    Deliveries are validated independently, so a correction can pass while the original stays in
    quarantine. Per-batch pass and fail counts are written to ``live.quality_rule_counts``.
    """
    job = StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options)
    checked = with_validation_results(job.input)
    routes = {ACCEPTED: accepted, QUARANTINED: quarantined, RULE_COUNTS: rule_counts}
    sinks = {
        table: BatchLog(job.warehouse, table, transform(checked).schema)
        for table, transform in routes.items()
    }

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            writes = [
                partial(sinks[table].write, transform(batch), batch_id)
                for table, transform in routes.items()
            ]
            run_concurrently(spark, writes)

    job.each_batch(ACCEPTED, checked, route_batch)
    job.wait()
    accepted_df = sinks[ACCEPTED].read().withColumn("destination", F.lit("accepted"))
    quarantined_df = (
        sinks[QUARANTINED].read().withColumn("destination", F.lit("quarantine"))
    )
    return accepted_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "event_id", "match_id", "ingestion_ts", "raw_json", "destination", "reason"
    )


@entry_point
def stream_health_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Maintain hourly throughput, data quality and latency metrics for the feed.

    Latency is the time in seconds from event to ingestion, and its percentiles are approximate. An hour
    is ``quality_ok`` if over 99.5% of its deliveries pass the quality rules. Each micro-batch upserts
    only the hours for which it contains deliveries.
    """
    job = StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options)
    health = compute_hourly_health(job.input)
    table = BucketedTable.by(
        "hour_start", job.warehouse, FEED_HEALTH, health.schema, 1, _MONTH_INDEX_EXPR
    )
    job.upsert(table, health, ["hour_start"])
    job.wait()
    return table.read()
