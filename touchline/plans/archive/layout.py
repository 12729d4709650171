"""Clustered and bucketed copies of the event archive, each optimized for one access pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.registry import entry_point
from touchline.sources.partitioned import BucketedTable, compute_bucket_count
from touchline.sources.storage import compute_partition_count
from touchline.sources.tables import EVENTS
from touchline.sources.warehouse import Table, Warehouse

EVENTS_BY_MINUTE = Table(
    "gold.events_by_minute", "gold", "All events, clustered by minute and type"
)
EVENTS_BY_MATCH = Table(
    "bronze.events_by_match", "bronze", "All events, bucketed and sorted by match"
)

MIN_TIMELINE_FILES = 16
MIN_MATCH_BUCKETS = 32

_FIELD_BYTES = 8


def estimate_decoded_size(events: DataFrame) -> int:
    """Estimate the events' in-memory size in bytes during a sort, which can be many times their size on disk."""
    string_sizes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in events.dtypes
        if dtype == "string"
    )
    row_bytes = sum(
        string_sizes, F.lit(_FIELD_BYTES * len(events.columns)).cast("long")
    )
    return events.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]


def cluster_by_minute(events: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition and sort events by minute and type to enable data skipping via Parquet statistics.

    The event id is the last partition key, so a skewed (minute, type) pair can span several files.
    """
    cluster_cols = ["match_minute", "event_type_name"]
    return events.repartitionByRange(
        num_partitions, *cluster_cols, "event_id"
    ).sortWithinPartitions(*cluster_cols)


def reload_match(table: BucketedTable, events: DataFrame, match_id: int) -> None:
    """Replace one match's stored rows with its rows in ``events``, rewriting only the affected bucket."""
    key_df = table.spark.sql(f"SELECT {match_id:d}L AS match_id")
    table.replace(key_df, events.filter(F.col("match_id") == match_id))


@entry_point
def cluster_events_by_minute(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the events clustered by minute and type, and return a timeline computed from the new table.

    The timeline counts events and matches per minute and type. Queries on a narrow minute range scan only a few
    files of ``gold.events_by_minute``. Each task sorts one file's events, so the file count is based on decoded size.
    """
    events = EVENTS.read(spark, data_dir)
    clustered = cluster_by_minute(
        events,
        compute_partition_count(estimate_decoded_size(events), MIN_TIMELINE_FILES),
    )
    return (
        Warehouse(spark, warehouse_dir)
        .replace(EVENTS_BY_MINUTE, clustered)
        .groupBy("match_minute", "event_type_name")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("match_id").alias("n_matches"),
        )
    )


@entry_point
def partition_events_by_match(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    match_id: int | None = None,
) -> DataFrame:
    """Write the events bucketed by match, reload one match in place, and return a summary per match.

    ``match_id`` selects the match to reload and defaults to the highest id. One partition directory per match
    would not scale to millions of matches, so the table uses hash buckets whose count grows with its size.
    Each bucket is sorted by match, which lets readers skip unrelated matches.
    """
    events = EVENTS.read(spark, data_dir)
    num_buckets = compute_bucket_count(EVENTS.size(spark, data_dir), MIN_MATCH_BUCKETS)
    table = BucketedTable.by(
        "match_id",
        Warehouse(spark, warehouse_dir),
        EVENTS_BY_MATCH,
        events.schema,
        num_buckets,
    )
    table.overwrite(events)
    if match_id is None:
        match_id = events.agg(F.max("match_id")).first()[0]
    if match_id is not None:
        reload_match(table, events, match_id)
    return (
        table.read()
        .groupBy("match_id")
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("min(event_index) AS first_index"),
            F.expr("max(event_index) AS last_index"),
            F.expr("max(ingestion_ts) AS last_ingestion_ts"),
        )
    )
