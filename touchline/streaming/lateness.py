"""Late data handling: watermarked per-minute counts, batch reconciliation and a lateness audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import (
    to_zoned_timestamp,
    truncate_to_minute,
    seconds_between,
)
from touchline.functions.events import with_shot_details
from touchline.operators.sequences import maxima_before
from touchline.registry import entry_point
from touchline.sources.partitioned import BucketedTable, compute_bucket_count
from touchline.sources.storage import materialize
from touchline.sources.tables import LIVE_FEED
from touchline.sources.warehouse import Table, Warehouse
from touchline.streaming.deliveries import current_events
from touchline.streaming.runner import CATCH_UP, StreamJob, StreamOptions

MINUTE_COUNTS = Table(
    "live.gold_minute_counts",
    "gold",
    "Events, shots and goals per match and clock minute",
)

ALLOWED_LATENESS_MINUTES = 10
MINUTE_KEYS = ["match_id", "window_start"]

_DAY_INDEX_EXPR = "unix_date(date(window_start))"
_IS_LATE = f"ingestion_ts > event_ts + INTERVAL {ALLOWED_LATENESS_MINUTES} MINUTES"


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Explode each delivery into one row per applicable category (event, shot, goal). Requires shot details."""
    categories = "array_compact(array('event', IF(is_shot, 'shot', NULL), IF(is_goal, 'goal', NULL)))"
    return deliveries.select(
        "match_id",
        truncate_to_minute("event_ts").alias("window_start"),
        "event_id",
        F.expr(f"explode({categories}) AS mark"),
    )


def count_events_per_minute(
    classified: DataFrame, keys: Sequence[str] = tuple(MINUTE_KEYS)
) -> DataFrame:
    """Count distinct events, shots and goals per match and minute. Unlike ``count_distinct``, supports streaming."""
    return (
        classified.dropDuplicates()
        .groupBy(*keys)
        .agg(
            F.expr("count_if(mark = 'event') AS total_events"),
            F.expr("count_if(mark = 'shot') AS shots"),
            F.expr("count_if(mark = 'goal') AS goals"),
        )
    )


def _classify_on_time_deliveries(feed: DataFrame) -> DataFrame:
    return classify_deliveries(with_shot_details(feed.filter(f"NOT ({_IS_LATE})")))


def count_events_with_watermark(feed: DataFrame) -> DataFrame:
    """Compute streaming per-minute counts, evicting a window's state once no on-time delivery can fall in it.

    A producer whose clock runs ahead must not close windows early. Spark uses the minimum of a
    query's watermarks, so a second watermark on ingestion time caps the event-time one. That branch
    also reports the dropped row count and emits no rows itself.
    """
    delay = f"{ALLOWED_LATENESS_MINUTES + 1} minutes"
    classified = (
        _classify_on_time_deliveries(feed)
        .withColumn("clock", to_zoned_timestamp("window_start"))
        .withWatermark("clock", delay)
    )
    # Streaming deduplication runs only after the shuffle. Deduplicate per input partition first so
    # that a burst of retries for one event does not overload a single task.
    classified = (
        classified.withColumn("task", F.spark_partition_id())
        .dropDuplicates()
        .drop("task")
    )
    arrivals = (
        feed.select(
            to_zoned_timestamp("ingestion_ts").alias("clock"),
            F.expr(f"{_IS_LATE} AS is_late"),
        )
        .observe("lateness", F.count_if("is_late").alias("dropped_rows"))
        .withWatermark("clock", delay)
        .filter("clock IS NULL")
        .select("clock")
    )
    return count_events_per_minute(
        classified.unionByName(arrivals, allowMissingColumns=True),
        [*MINUTE_KEYS, "clock"],
    ).drop("clock")


def _create_minute_counts_table(
    warehouse: Warehouse, counts: DataFrame, num_buckets: int
) -> BucketedTable:
    """Create the minute counts table with separate buckets per day, so a batch never rewrites earlier days."""
    return BucketedTable.by(
        "match_id",
        warehouse,
        MINUTE_COUNTS,
        counts.schema,
        num_buckets,
        _DAY_INDEX_EXPR,
    )


@entry_point
def stream_watermarked_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    options: StreamOptions = CATCH_UP,
) -> DataFrame:
    """Count events per match in one-minute event-time windows, dropping deliveries over ten minutes late.

    Retries are deduplicated, but a retracted goal stays counted; ``reconcile_recent_match_state``
    corrects that. Each batch logs how many rows it dropped. Files must land in ingestion-time
    order.
    """
    job = StreamJob(spark, LIVE_FEED, data_dir, warehouse_dir, options)
    counts = count_events_with_watermark(job.input)
    table = _create_minute_counts_table(job.warehouse, counts, job.buckets)
    job.upsert(table, counts, MINUTE_KEYS)
    job.wait()
    return table.read()


@entry_point
def reconcile_recent_match_state(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    minutes: int = 30,
) -> DataFrame:
    """Recompute each match's most recent minute counts from its current events, including late data and corrections.

    Run this while the minute-count stream is stopped. If the stream never ran, its counts are backfilled first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    feed = LIVE_FEED.read(spark, data_dir)
    on_time_counts = count_events_per_minute(_classify_on_time_deliveries(feed))
    table = _create_minute_counts_table(
        warehouse,
        on_time_counts,
        compute_bucket_count(LIVE_FEED.size(spark, data_dir), 1),
    )
    if (
        not warehouse.has(MINUTE_COUNTS)
        and not warehouse.checkpoint(MINUTE_COUNTS).exists()
    ):
        table.overwrite(on_time_counts)

    cutoff = truncate_to_minute("max(event_ts)") - F.expr(
        f"INTERVAL {minutes - 1:d} MINUTES"
    )
    match_cutoffs = materialize(
        feed.groupBy("match_id").agg(cutoff.alias("recent_from"))
    )

    def flag_recent(df: DataFrame) -> DataFrame:
        joined = df.join(match_cutoffs, "match_id", "left")
        return joined.selectExpr(
            *df.columns, "(window_start >= recent_from) IS TRUE AS recomputed"
        )

    recomputed = flag_recent(
        count_events_per_minute(
            classify_deliveries(current_events(with_shot_details(feed)))
        )
    ).filter("recomputed")
    recent_windows = flag_recent(
        feed.select("match_id", truncate_to_minute("event_ts").alias("window_start"))
    ).filter("recomputed")
    table.rewrite(
        table.buckets_of(recent_windows),
        lambda existing: flag_recent(existing)
        .filter("NOT recomputed")
        .unionByName(recomputed),
    )
    return flag_recent(table.read())


@entry_point
def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day how far deliveries lag behind the maximum event time ingested before them.

    ``beyond_watermark`` counts the deliveries that a ten-minute event-time watermark would drop.
    """
    feed = LIVE_FEED.read(spark, data_dir)
    arrivals = feed.groupBy("ingestion_ts").agg(F.max("event_ts").alias("newest"))
    high_watermarks = maxima_before(arrivals, [], ["ingestion_ts"], {"mark": "newest"})
    is_beyond_watermark = f"lag > {ALLOWED_LATENESS_MINUTES * 60}"
    return (
        feed.join(high_watermarks, "ingestion_ts")
        .withColumn("lag", F.greatest(seconds_between("event_ts", "mark"), F.lit(0)))
        .groupBy(F.expr("date(ingestion_ts) AS arrival_date"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(lag > 0) AS out_of_order"),
            F.expr(f"count_if({is_beyond_watermark}) AS beyond_watermark"),
            F.expr(
                f"100D * count_if({is_beyond_watermark}) / count(*) AS beyond_watermark_pct"
            ),
            F.expr("double(max(lag)) AS max_lag_seconds"),
        )
    )
