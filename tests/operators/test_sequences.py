"""Test the blockwise operators against plain Python implementations over full, sorted histories."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support.comparison import assert_same_rows
from touchline.operators.sequences import (
    maxima_before,
    with_global_row_number,
    find_consecutive_runs,
    sums_before,
    collect_trailing_items,
)
from touchline.session import session_setting


@pytest.fixture(autouse=True)
def many_blocks(spark):
    """Prevent Spark from coalescing the small test data into a single partition."""
    with (
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", "30"),
    ):
        yield


@pytest.fixture(scope="module")
def histories():
    """Return sorted (day, position, label) rows per key, including a hot key with rows every day and a single-row key."""
    rng = random.Random(3)
    return {
        key: sorted(
            (rng.randrange(12), position, rng.choice(labels))
            for position in range(size)
        )
        for key, (size, labels) in enumerate(
            [(200, "WWWWWL"), (40, "WDL"), (9, "W"), (1, "D")]
        )
    }


@pytest.fixture(scope="module")
def frame(spark, histories):
    rows = [
        (key, *row) for key, history in histories.items() for row in reversed(history)
    ]
    return spark.createDataFrame(rows, "key int, day int, position int, label string")


def test_runs_continue_across_blocks(frame, histories):
    expected = []
    for key, history in histories.items():
        for label, run in groupby(history, key=lambda row: row[2]):
            rows = list(run)
            expected.append((key, label, len(rows), *rows[0][:2], *rows[-1][:2]))
    actual_df = find_consecutive_runs(
        frame, ["key"], ["day", "position"], "label"
    ).select("key", "label", "length", "first.*", "last.*")
    assert_same_rows(actual_df.collect(), expected)


def test_trailing_items_include_earlier_days(frame, histories):
    expected = [
        (
            key,
            current_day,
            [position for day, position, _ in reversed(history) if day <= current_day][
                :5
            ],
        )
        for key, history in histories.items()
        for current_day in {row[0] for row in history}
    ]
    assert_same_rows(
        collect_trailing_items(
            frame, ["key"], "day", [F.desc("position")], "position", 5
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("scan", "fold"),
    [(sums_before, sum), (maxima_before, lambda values: max(values, default=None))],
)
def test_prefix_scans_aggregate_exactly_the_preceding_rows(
    frame, histories, scan, fold
):
    expected = [
        (key, *row, fold([prior_row[1] for prior_row in history[:i]]))
        for key, history in histories.items()
        for i, row in enumerate(history)
    ]
    assert_same_rows(
        scan(frame, ["key"], ["day", "position"], {"before": "position"}).collect(),
        expected,
    )


def test_global_row_numbers_are_consecutive_across_blocks(spark):
    assert sorted(
        with_global_row_number(spark.range(100), [F.desc("id")]).collect()
    ) == [(n, 100 - n) for n in range(100)]
