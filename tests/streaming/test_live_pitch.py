"""Tests for the live shot map, pass networks and pitch analysis against hand-computed expected results."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from tests.support.rows import add_file, make_feed_event, event, make_pass, record, shot
from touchline.plans.pitch.report import match_pitch_report, of_match
from touchline.sources.tables import read_events
from touchline.streaming import deliveries, lateness, live_pitch, live_tables
from touchline.streaming.runner import StreamOptions


def make_mutual_passes(
    match_id: int, minute: int, passes_per_player: int
) -> list[dict]:
    """Build feed events for two players exchanging ``passes_per_player`` passes in each direction."""
    locations = {11: (30.0, 30.0), 12: (60.0, 30.0)}
    match_fields = {"match_id": match_id, "match_minute": minute}
    return [
        make_feed_event(
            make_pass(
                locations[passer], locations[receiver], player_id=passer, **match_fields
            )
        )
        for passer, receiver in [(11, 12), (12, 11)] * passes_per_player
    ]


def test_running_job_mirrors_earlier_shots_when_match_record_arrives(
    spark, tmp_path, warehouse_dir
):
    def await_batch(batch_id):
        deadline = time.monotonic() + 120
        while not any(
            Path(warehouse_dir).glob(f"_state/*/checkpoint/commits/{batch_id}")
        ):
            assert not job.done() and time.monotonic() < deadline
            time.sleep(0.1)

    add_file(tmp_path, "match_records", [])
    away_shots = [
        shot(0.5, "Goal", team_id=2, event_index=None),
        shot(None, team_id=2),
        shot(0.25, team_id=2),
    ]
    add_file(
        tmp_path,
        "live_feed",
        [
            make_feed_event({**row, "event_id": event_id})
            for event_id, row in zip("abc", away_shots)
        ],
    )
    options = StreamOptions(interval="200 milliseconds", partitions=2)
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            live_pitch.stream_shot_map_xg_line,
            spark,
            str(tmp_path),
            warehouse_dir,
            options,
        )
        try:
            await_batch(0)
            for table, row in [
                ("match_records", record()),
                ("live_feed", make_feed_event(event(match_id=2), 5000)),
            ]:
                (tmp_path / "incoming").mkdir(exist_ok=True)
                add_file(tmp_path / "incoming", table, [row]).rename(
                    tmp_path / f"{table}.parquet" / "new.parquet"
                )
            await_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
        timeline_df = job.result().select(
            "shot_no", "event_id", "plot_x", "running_xg", "running_goals"
        )
    assert sorted(timeline_df.collect()) == [
        (1, "b", 20.0, 0.0, 0),
        (2, "c", 20.0, 0.25, 0),
        (3, "a", 20.0, 0.75, 1),
    ]


def test_snapshots_are_cumulative_and_include_stoppage_time_at_end_of_half(
    spark, make_data
):
    feed = (
        make_mutual_passes(1, 14, 9)
        + make_mutual_passes(1, 15, 1)
        + make_mutual_passes(1, 47, 2)
    )
    feed.append(make_feed_event(event(match_period=2, match_minute=45)))
    snapshots_df = live_pitch.stream_pass_network_snapshots(
        spark, make_data(live_feed=feed)
    )
    edges_df = snapshots_df.filter("passer_id = 11 AND receiver_id = 12").select(
        "snapshot_minute", "n_passes"
    )
    assert sorted(edges_df.collect()) == [(30, 10), (45, 12), (60, 12)]
    assert snapshots_df.count() == 3 * 4


def test_match_and_player_filters_preserve_row_values(spark, make_data, warehouse_dir):
    feed = (
        make_mutual_passes(1, 5, 10)
        + make_mutual_passes(2, 5, 10)
        + [make_feed_event(shot(0.5, player_id=12)), make_feed_event(shot(7))]
    )
    data_dir = make_data(live_feed=feed, match_records=[record()])
    filtered_rows = live_pitch.live_pitch_analysis(
        spark, data_dir, warehouse_dir, match_id=1, player_id=11
    ).collect()
    assert filtered_rows == [
        (
            1,
            1,
            11,
            "Ada Example",
            10,
            0,
            0,
            0.0,
            32,
            30,
            10,
            30.0,
            30.0,
            10,
            10,
            10,
            0.5,
        )
    ]
    assert spark.table("live.gold_report_pass_network_nodes").count() == 2
    all_rows = live_pitch.live_pitch_analysis(spark, data_dir, warehouse_dir).collect()
    assert len(all_rows) == 4 and filtered_rows[0] in all_rows


def test_pitch_analysis_reads_existing_live_table_without_refreshing(
    spark, feed, warehouse_dir
):
    feed.deliver(make_feed_event(shot()))
    live_tables.stream_live_match_tables(spark, feed.data_dir, warehouse_dir)
    feed.deliver(make_feed_event(shot(), 5))
    assert [
        row.shots
        for row in live_pitch.live_pitch_analysis(
            spark, feed.data_dir, warehouse_dir
        ).collect()
    ] == [1]


def test_match_filter_is_pushed_down_to_scan(spark, make_data, capsys):
    data_dir = make_data(
        match_records=[record(1), record(2)], match_events=[shot(), shot(match_id=2)]
    )
    assert [
        row.match_id
        for row in match_pitch_report(spark, data_dir, match_id=2).collect()
    ] == [2]
    of_match(read_events(spark, data_dir), 2).explain()
    assert "EqualTo(match_id,2)" in capsys.readouterr().out


def test_dedup_keeps_first_delivery_and_lateness_is_measured_against_earlier_arrivals(
    spark, make_data
):
    delivery_args = [
        (shot(event_id="a", match_minute=2), 0, 25),
        (shot(event_id="a"), 0, 1),
        (event(event_id="b"), 20, 20),
    ]
    data_dir = make_data(
        live_feed=[make_feed_event(*args) for args in delivery_args]
        + [make_feed_event(event(event_id="c"), 10, 21)]
    )
    deduplicated_df = deliveries.stream_dedup_events(spark, data_dir).select(
        "event_id", "match_minute"
    )
    assert sorted(deduplicated_df.collect()) == [("a", 10), ("b", 10), ("c", 10)]
    assert [
        row[1:] for row in lateness.late_event_audit(spark, data_dir).collect()
    ] == [(4, 2, 1, 25.0, 1200.0)]
