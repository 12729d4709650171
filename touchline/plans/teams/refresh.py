"""Incrementally refresh the head-to-head table as results are added, corrected and annulled.

A correction can remove a win or reassign a match to other teams, so affected pairs are recomputed
rather than updated with deltas. This also makes the refresh idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import utc_now
from touchline.plans.teams.head_to_head import (
    H2H_RECORDS,
    PAIR_KEYS,
    build_head_to_head,
)
from touchline.plans.teams.results import get_played_matches, to_team_results
from touchline.registry import entry_point
from touchline.sources.arrivals import FileChangeTracker
from touchline.sources.partitioned import BucketedTable, compute_bucket_count
from touchline.sources.storage import materialize
from touchline.sources.tables import RECORDS
from touchline.sources.warehouse import Warehouse

_TEAM_OPPONENT_KEYS = ["team_id", "opponent_id"]


def _get_match_versions(records: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every record version of the given matches.

    Materializing the ids gives the optimizer their size. If they are small, Spark broadcasts them
    and avoids shuffling the records. If they are large, rebalancing keeps the next step from
    inheriting the join's partitioning, where one task would hold all versions of a match.
    """
    match_ids = materialize(matches.select("match_id").distinct())
    return records.join(match_ids, "match_id", "left_semi").hint("rebalance")


def find_affected_pairs(records: DataFrame, new_records: DataFrame) -> DataFrame:
    """Return the team pairs in any version, old or new, of a match that has a new record."""
    return (
        to_team_results(_get_match_versions(records, new_records))
        .select(*_TEAM_OPPONENT_KEYS)
        .distinct()
        .toDF(*PAIR_KEYS)
    )


def recompute_head_to_head(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Recompute head-to-head rows for ``pairs``, using only matches that involve them in any version."""
    pair_results = to_team_results(records).join(
        pairs.toDF(*_TEAM_OPPONENT_KEYS), _TEAM_OPPONENT_KEYS, "left_semi"
    )
    h2h = build_head_to_head(
        to_team_results(get_played_matches(_get_match_versions(records, pair_results)))
    )
    return h2h.join(pairs, PAIR_KEYS).select(*h2h.columns)


def _detect_changes(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Diff existing and recomputed rows, labelling each changed pair 'inserted', 'updated' or 'deleted'."""
    row_struct = F.struct(*recomputed.columns)
    return (
        existing.select(*PAIR_KEYS, row_struct.alias("old"))
        .join(recomputed.select(*PAIR_KEYS, row_struct.alias("new")), PAIR_KEYS, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *PAIR_KEYS,
            "new",
            """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                    ELSE 'updated' END AS change_kind""",
        )
    )


def refresh_pairs(
    warehouse: Warehouse, tracker: FileChangeTracker, last_run: str, num_buckets: int
) -> DataFrame:
    """Merge new match records into the head-to-head table; return it with each row's ``change_kind``.

    A table without a high-water mark is bootstrapped from the records updated before ``last_run``, and
    the rest are treated as new. Later runs treat all records in new files as new, regardless of timestamp.
    """
    records = tracker.all_rows
    updated_at = F.col("last_updated")
    as_of_last_run = build_head_to_head(
        to_team_results(get_played_matches(records.filter(updated_at < last_run)))
    )
    initial_snapshot = as_of_last_run.withColumn("last_updated", utc_now())
    table = BucketedTable.by(
        "team_a_id", warehouse, H2H_RECORDS, initial_snapshot.schema, num_buckets
    )
    high_water_mark = table.mark.read_text()
    if high_water_mark and tracker.unchanged:
        return table.read().select(
            *as_of_last_run.columns, F.lit("unchanged").alias("change_kind")
        )

    if not high_water_mark:
        table.overwrite(initial_snapshot)
    new_records = (
        tracker.new_rows if high_water_mark else records.filter(updated_at >= last_run)
    )
    pairs = find_affected_pairs(records, new_records)
    if high_water_mark and not tracker.only_added:
        pairs = pairs.union(table.read().select(*PAIR_KEYS)).distinct()
    pairs = materialize(pairs)
    changes = materialize(
        _detect_changes(table.lookup(pairs), recompute_head_to_head(records, pairs))
    )
    upserts = changes.filter("change_kind != 'deleted'").select(
        "new.*", utc_now().alias("last_updated")
    )
    table.replace(changes.select(*PAIR_KEYS), upserts)
    tracker.mark_handled()
    table.mark.write_text(
        max(
            new_records.agg(F.max(updated_at)).first()[0] or "",
            high_water_mark or last_run,
        )
    )

    refreshed = (
        table.read()
        .join(changes.drop("new"), PAIR_KEYS, "left")
        .fillna({"change_kind": "unchanged"})
    )
    return refreshed.select(*as_of_last_run.columns, "change_kind")


@entry_point
def refresh_h2h_records(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    last_run: str = "2024-07-01",
) -> DataFrame:
    """Incrementally refresh ``silver.h2h_records`` for the pairs whose matches have new records.

    New records are those delivered since the previous refresh or, on the first run, updated since
    ``last_run``. The result equals a full rebuild, so a pair whose only match was annulled is deleted.
    ``change_kind`` indicates whether each row was inserted, updated or unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tracker = FileChangeTracker(RECORDS, data_dir, warehouse.state(H2H_RECORDS))
    return refresh_pairs(
        warehouse,
        tracker,
        last_run,
        compute_bucket_count(RECORDS.size(spark, data_dir)),
    )
