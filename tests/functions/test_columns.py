"""Tests for timestamp, rounding, text and pitch geometry column functions."""

import math
from datetime import datetime

from pyspark.sql import functions as F

from touchline.functions.clock import (
    to_zoned_timestamp,
    to_utc_ntz,
    truncate_to_hour,
    truncate_to_minute,
    seconds_between,
)
from touchline.functions.numbers import percent, round_half_up
from touchline.functions.pitch import is_on_pitch, with_hexagon, get_zone_index
from touchline.functions.text import last_word


def points(spark, coordinates):
    return spark.createDataFrame(coordinates, "location_x double, location_y double")


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamps_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2025-03-09 01:59:00' AS a, TIMESTAMP_NTZ '2025-03-09 02:17:30.25' AS b"
    )
    result_df = timestamps_df.withColumn("instant", to_zoned_timestamp("b")).select(
        truncate_to_minute("b"),
        truncate_to_hour("b"),
        seconds_between("a", "b"),
        to_utc_ntz("instant"),
    )
    assert result_df.first() == (
        datetime(2025, 3, 9, 2, 17),
        datetime(2025, 3, 9, 2),
        1110.25,
        datetime(2025, 3, 9, 2, 17, 30, 250000),
    )


def test_ties_round_away_from_zero_despite_float_error(spark):
    expected = {
        0.125: 0.13,
        -0.125: -0.13,
        1.005: 1.01,
        0.12499999999999996: 0.13,
        0.1249: 0.12,
    }
    values_df = spark.createDataFrame([(value,) for value in expected], "value double")
    assert (
        dict(values_df.select("value", round_half_up("value", 2)).collect()) == expected
    )


def test_percent_is_null_for_zero_denominator(spark):
    assert spark.range(1).select(
        percent(F.lit(1), F.lit(8)), percent(F.lit(1), "id")
    ).first() == (12.5, None)


def test_last_word_splits_on_any_whitespace(spark):
    expected = {
        "Ada": "Ada",
        " de la  Ørsted\t\n": "Ørsted",
        "A\xa0B": "B",
        " ": None,
        "": None,
        None: None,
    }
    names_df = spark.createDataFrame([(name,) for name in expected], "name string")
    assert dict(names_df.select("name", last_word("name")).collect()) == expected


def test_upper_pitch_bounds_map_to_last_zones(spark):
    coordinates = [
        (0.0, 0.0),
        (19.9, 20.0),
        (20.0, 0.0),
        (120.0, 80.0),
        (120.1, 5.0),
        (math.nan, 5.0),
        (5.0, None),
    ]
    zones_df = (
        points(spark, coordinates)
        .filter(is_on_pitch())
        .select(get_zone_index(20).alias("zone"))
    )
    assert sorted(row.zone for row in zones_df.collect()) == [0, 1, 4, 23]


def test_hex_binning_matches_brute_force_nearest_centre(spark):
    centres = [(4 * i, 5 * j) for i in range(31) for j in range(17) if i % 2 == j % 2]

    def find_nearest_centre(x, y):
        distances = [
            ((x - cx) / 8) ** 2 + 3 * ((y - cy) / 10) ** 2 for cx, cy in centres
        ]
        tie_threshold = min(distances) + 1e-9
        return min(
            centre
            for centre, distance in zip(centres, distances)
            if distance <= tie_threshold
        )

    coordinates = [
        (float(x), y * 5 / 3) for x in range(0, 121, 2) for y in range(49)
    ] + [(2.0, 2.5), (118.0, 77.5)]
    binned_rows = with_hexagon(points(spark, coordinates)).collect()
    assert [
        row for row in binned_rows if row[2:] != find_nearest_centre(*row[:2])
    ] == []
