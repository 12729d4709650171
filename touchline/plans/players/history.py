"""Career totals as of each load, stored as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.joins import lookup
from touchline.operators.sequences import maxima_before, with_preceding_min, sums_before
from touchline.plans.players.careers import aggregate_appearances
from touchline.registry import entry_point
from touchline.sources.arrivals import FileChangeTracker
from touchline.sources.partitioned import BucketedTable, compute_bucket_count
from touchline.sources.storage import materialize
from touchline.sources.tables import EVENTS
from touchline.sources.warehouse import Table, Warehouse

CAREER_HISTORY = Table(
    "silver.player_career_history",
    "silver",
    "Career totals per player and span of loads",
)

_METRIC_COLUMNS = ("shots", "goals", "xg", "pressures", "dribbles")


def compute_load_deltas(events: DataFrame) -> DataFrame:
    """Compute metric deltas per player and load (``valid_from``). A match counts only in its first load."""
    first_load_ts = F.min("valid_from").over(
        Window.partitionBy("match_id", "player_id")
    )
    return (
        aggregate_appearances(
            events.withColumn("valid_from", F.col("ingestion_ts")), "valid_from"
        )
        .withColumn("is_first", F.col("valid_from") == first_load_ts)
        .groupBy("player_id", "valid_from")
        .agg(
            F.max("player_name").alias("player_name"),
            F.count_if("is_first").alias("matches"),
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
        )
    )


def build_career_versions(deltas: DataFrame) -> DataFrame:
    """Build one SCD2 version per player and load that changes their totals or name.

    Running totals are computed in monthly buckets to limit skew from players with many loads.
    """
    partition_keys = ["player_id"]
    month_index = F.expr("12 * year(valid_from) + month(valid_from)")
    changes = (
        maxima_before(
            deltas,
            partition_keys,
            ["valid_from"],
            {"old_name": "player_name"},
            month_index,
        )
        .withColumns(
            {"player_name": F.greatest("player_name", "old_name"), "versions": F.lit(1)}
        )
        .filter(
            "matches + shots + pressures + dribbles > 0 OR NOT player_name <=> old_name"
        )
    )
    cumulative_columns = ("matches", *_METRIC_COLUMNS)
    prior_sum_columns = {
        f"old_{name}": name for name in ("versions", *cumulative_columns)
    }
    prior_totals = sums_before(
        changes, partition_keys, ["valid_from"], prior_sum_columns, month_index
    )
    return with_preceding_min(
        prior_totals,
        partition_keys,
        [F.desc("valid_from")],
        {"valid_to": "valid_from"},
        -month_index,
    ).selectExpr(
        "player_id",
        "int(old_versions + 1) AS version_no",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "player_name",
        *(f"old_{name} + {name} AS total_{name}" for name in cumulative_columns),
    )


@entry_point
def player_career_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh ``silver.player_career_history``, which supports point-in-time queries as of any load.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if current).
    Incremental runs update only the players in new files and give the same result as a full rebuild.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tracker = FileChangeTracker(EVENTS, data_dir, warehouse.state(CAREER_HISTORY))
    deltas = compute_load_deltas(tracker.all_rows)
    num_buckets = compute_bucket_count(EVENTS.size(spark, data_dir))
    history = BucketedTable.by(
        "player_id",
        warehouse,
        CAREER_HISTORY,
        build_career_versions(deltas).schema,
        num_buckets,
    )
    if not tracker.only_added or not warehouse.has(CAREER_HISTORY):
        history.overwrite(build_career_versions(materialize(deltas)))
    elif tracker.any_new:
        affected_players = materialize(
            tracker.new_rows.select("player_id").dropna().distinct()
        )
        history.replace(
            affected_players,
            build_career_versions(
                materialize(
                    lookup(deltas, affected_players, ["player_id"], "left_semi")
                )
            ),
        )
    tracker.mark_handled()
    return history.read()
