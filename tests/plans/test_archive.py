"""Tests for the tables and files written by the archive ingestion, layout and audit jobs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.comparison import assert_matches_sql, run_sql
from tests.support.rows import event, make_raw_file
from touchline.plans.archive import audits, ingestion, landing, layout, rebuild, sql
from touchline.plans.players.careers import read_careers
from touchline.plans.players.finishing import top_scorer_boards
from touchline.sources import storage
from touchline.sources.tables import EVENTS

RAW_SHOT = {
    "id": "a",
    "minute": "45+1",
    "second": "7",
    "type": {"id": 16, "name": "Shot"},
    "player": {"id": 2**40, "name": " Ada "},
    "team": None,
    "location": [100.0],
    "shot": {"xg": 0.5, "outcome": {"name": "Goal"}},
}


def test_event_ingestion_preserves_row_and_unknown_fields(spark, make_data):
    data_dir = make_data(event_files=[make_raw_file("events/007.json", [RAW_SHOT])])
    (row,) = ingestion.ingest_events_bronze(spark, data_dir).collect()

    assert (row.match_id, row.match_minute, row.match_second) == (7, None, 7)
    assert (row.player_id, row.player_name, row.location_x, row.location_y) == (
        2**40,
        " Ada ",
        100,
        None,
    )
    assert json.loads(row.raw_json) == {
        "match_id": 7,
        **{name: value for name, value in RAW_SHOT.items() if value},
    }
    assert spark.table("bronze.events").first().ingestion_ts is not None


def test_invalid_files_are_quarantined_in_full(spark, make_data):
    # The invalid file contents are synthetic.
    invalid_files = {
        "malformed_json": make_raw_file("events/1.json", '[{"id": "a"}, {"id"'),
        "not_an_array": make_raw_file("events/2.json", '{"id": "a"}'),
        "not_all_objects": make_raw_file("events/3.json", [{"id": "a"}, '{"id": "b"}']),
        "unexpected_path": make_raw_file("events/4.json.tmp", [{"id": "a"}]),
    }
    assert ingestion.ingest_events_bronze(
        spark, make_data(event_files=list(invalid_files.values()))
    ).isEmpty()
    rejects_df = spark.table(ingestion.EVENTS_LOAD.rejects.name).select(
        "reason", "body"
    )
    assert dict(rejects_df.collect()) == {
        reason: file["body"] for reason, file in invalid_files.items()
    }


def test_bronze_matches_preserve_nested_objects(spark, make_data):
    match = {
        "match_id": 1,
        "competition": {"competition_id": "9"},
        "home_team": {"country": {"id": 2, "name": "X"}},
    }
    ingestion.ingest_matches_bronze(
        spark, make_data(match_files=[make_raw_file("matches/3/4.json", [match])])
    )
    row = spark.table("bronze.matches").first()
    assert (
        row.competition_id,
        row.competition.competition_id,
        row.home_team.country.name,
    ) == (3, 9, "X")


def test_warehouse_rebuilt_from_landing_files_serves_reports(
    spark, odd_dir, tmp_path, warehouse_dir
):
    for table in ("match_files", "event_files", "lineup_files"):
        for file in pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist():
            path = tmp_path / "landing" / file["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(file["body"], encoding="utf-8")

    for _ in range(2):
        sizes_df = rebuild.rebuild_warehouse_from_files(
            spark, str(tmp_path / "landing"), warehouse_dir
        )
        assert_matches_sql(sizes_df, odd_dir, sql.WAREHOUSE_SIZES)

    assert all(
        "silver/player_career_stats" in file
        for file in read_careers(spark, warehouse_dir).inputFiles()
    )
    assert top_scorer_boards(spark, warehouse_dir).first().player_id == 11
    assert (
        audits.bronze_profile(spark, warehouse_dir).first().lineup_rows
        == dict(sizes_df.collect())["bronze.lineups"]
    )


def test_raw_schemas_list_every_observed_type_per_field(spark, make_data):
    files = [
        make_raw_file(
            "events/1.json",
            [{"minute": 1, "shot": {"xg": "0.5"}}, {"minute": "45+1", "shot": None}],
        )
    ]
    assert sorted(
        landing.raw_file_schemas(spark, make_data(event_files=files)).collect()
    ) == [
        ("events", "minute", "number", 1),
        ("events", "minute", "string", 1),
        ("events", "shot", "null", 1),
        ("events", "shot", "object", 1),
        ("events", "shot.xg", "string", 1),
    ]


def test_distinct_estimates_are_close_to_exact_counts(spark, data_dir):
    exact = {
        month: counts for month, *counts in run_sql(data_dir, sql.DISTINCT_COUNTS)[1]
    }
    estimated = {
        month: counts
        for month, *counts in audits.bronze_distinct_estimates(
            spark, data_dir
        ).collect()
    }
    assert estimated.keys() == exact.keys()
    for month, (row_count, *distinct_counts) in exact.items():
        assert estimated[month] == [
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        ]


def test_clustering_colocates_a_minute_in_few_files(spark, sample_dir):
    layout.cluster_events_by_minute(spark, sample_dir)
    clustered_df = spark.table(layout.EVENTS_BY_MINUTE.name)

    assert len(clustered_df.inputFiles()) == layout.MIN_TIMELINE_FILES
    assert (
        clustered_df.filter("match_minute = 30")
        .select("_metadata.file_path")
        .distinct()
        .count()
        <= 2
    )
    assert EVENTS.read(spark, sample_dir).exceptAll(clustered_df).isEmpty()


def test_clustering_respects_target_partition_size_for_compressible_events(
    spark, make_data, monkeypatch
):
    monkeypatch.setattr(storage, "TARGET_PARTITION_BYTES", 100_000)
    events = [
        event(payload={"padding": "x" * 2000}, match_minute=i % 2 or None)
        for i in range(2000)
    ]
    timeline_df = layout.cluster_events_by_minute(spark, make_data(match_events=events))
    sizes_df = spark.table(layout.EVENTS_BY_MINUTE.name).selectExpr(
        "_metadata.file_path", "length(raw_json) AS bytes"
    )

    assert set(timeline_df.collect()) == {
        (None, "Carry", 1000, 1),
        (1, "Carry", 1000, 1),
    }
    assert (
        max(size for _, size in sizes_df.groupBy("file_path").sum("bytes").collect())
        <= 100_000
    )


def test_reloading_a_match_rewrites_only_its_bucket(spark, sample_dir, warehouse_dir):
    events_df = EVENTS.read(spark, sample_dir)
    match_id = events_df.first().match_id
    layout.partition_events_by_match(spark, sample_dir, warehouse_dir, match_id)
    bucketed_df = spark.table(layout.EVENTS_BY_MATCH.name)

    ((bucket,),) = (
        bucketed_df.filter(bucketed_df.match_id == match_id)
        .select("bucket")
        .distinct()
        .collect()
    )
    latest_file = max(
        Path(warehouse_dir, "bronze").rglob("*.parquet"),
        key=lambda file: file.stat().st_mtime_ns,
    )
    assert latest_file.parent.name == f"bucket={bucket}"
    assert events_df.exceptAll(bucketed_df.drop("bucket")).isEmpty()


def test_match_id_from_file_path_overrides_payload_match_id(spark, make_data):
    raw_event = {"id": "a", "match_id": 9, "related": {"match_id": 3}}
    data_dir = make_data(event_files=[make_raw_file("events/7.json", [raw_event])])
    fields = json.loads(
        ingestion.ingest_events_bronze(spark, data_dir).first().raw_json,
        object_pairs_hook=list,
    )
    assert fields == [("id", "a"), ("related", [("match_id", 3)]), ("match_id", 7)]


def test_empty_and_hidden_landing_files_are_counted_and_rejected(spark, tmp_path):
    bodies = {
        "1.json": "[]",
        "2.json": "",
        "a b.json": "",
        "_3.json": "[ ]",
        ".upload/4.json": "[]",
    }
    for name, body in bodies.items():
        path = tmp_path / "events" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)

    inventory_df = landing.raw_file_inventory(spark, str(tmp_path))
    assert sorted(inventory_df.collect()) == [
        ("events", 4, 5, 3),
        ("events/.upload", 1, 2, 2),
    ]
    rejects_df = landing.raw_file_rejects(spark, str(tmp_path)).select(
        "file_path", "reason"
    )
    assert dict(rejects_df.collect()) == {
        "events/2.json": "malformed_json",
        **{f"events/{name}": "unexpected_path" for name in list(bodies)[2:]},
    }
