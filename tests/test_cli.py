import re

import pytest

from tests.support.comparison import run_sql
from touchline import cli
from touchline.registry import get_all_jobs


@pytest.fixture
def run(spark):
    return lambda *args: cli.run(
        spark, cli.build_parser().parse_args(list(map(str, args)))
    )


def test_job_parameters_are_exposed_as_flags(spark, run, odd_dir, tmp_path):
    run(
        "team_dominance",
        odd_dir,
        "--min-matches",
        1,
        "--size",
        2,
        "--output",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_sql_registers_warehouse_tables_missing_from_catalog(
    spark, run, odd_dir, warehouse_dir, capsys
):
    run(
        "stream_upsert_events",
        odd_dir,
        "--warehouse-dir",
        warehouse_dir,
        "--cohort-buckets",
        2,
        "--show",
        0,
    )
    spark.sql("DROP TABLE live.current_events")
    run(
        "sql",
        warehouse_dir,
        "SELECT count(*) || ' in ' || count(DISTINCT bucket) FROM live.current_events",
    )
    _, [(event_count,)] = run_sql(
        odd_dir, "SELECT count(DISTINCT event_id) FROM live_feed"
    )
    assert f"{event_count} in 2" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["train_win_probability", "stream_live_match_tables", "shot_map"]
)
def test_help_shows_job_docstring(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    assert get_all_jobs()[name].__doc__[:30] in capsys.readouterr().out
