"""Geometry of the 120 by 80 pitch, on which every team attacks towards x = 120."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import TOLERANCE, nan_to_null

LENGTH = 120
WIDTH = 80

# Spacing of hexagon centres; weighting the squared y offset by 3 makes the cells regular.
HEXAGON_STEP_X = 8
HEXAGON_STEP_Y = 10
_Y_WEIGHT = 3


def with_clean_location(events_df: DataFrame) -> DataFrame:
    """Replace NaN coordinates with null."""
    return events_df.withColumns(
        {name: nan_to_null(name) for name in ("location_x", "location_y")}
    )


def is_on_pitch(x: str = "location_x", y: str = "location_y") -> Column:
    """Return whether a point is within the pitch bounds (inclusive). Null and NaN never match."""
    return F.expr(f"{x} >= 0 AND {x} <= {LENGTH} AND {y} >= 0 AND {y} <= {WIDTH}")


def count_zones(zone_size: int) -> int:
    """Return the number of square zones with side ``zone_size`` that cover the pitch."""
    return (LENGTH // zone_size) * (WIDTH // zone_size)


def get_zone_index(
    zone_size: int, x: str = "location_x", y: str = "location_y"
) -> Column:
    """Return the index of the square zone containing a point on the pitch, numbered across the width first.

    The far goal line and touchline belong to the last zones.
    """
    num_x_zones = LENGTH // zone_size
    num_y_zones = WIDTH // zone_size
    return F.expr(
        f"int(least(floor({x} / {zone_size}), {num_x_zones - 1}) * {num_y_zones} + least(floor({y} / {zone_size}), {num_y_zones - 1}))"
    )


def _nearest_on_axis(coordinate: str, step: int, origin: int, weight: int) -> str:
    """Build SQL that snaps a coordinate to the nearest of ``origin, origin + step, ...``; ties round down."""
    tie_tolerance = TOLERANCE / (2 * weight)
    return f"int({origin} + {step} * greatest(ceil(({coordinate} - {origin}) / {step} - {0.5 + tie_tolerance}D), 0))"


def _nearest_in_lattice(origin_x: int, origin_y: int) -> Column:
    x = _nearest_on_axis("location_x", HEXAGON_STEP_X, origin_x, 1)
    y = _nearest_on_axis("location_y", HEXAGON_STEP_Y, origin_y, _Y_WEIGHT)
    distance = (
        f"pow((location_x - {x}) / {HEXAGON_STEP_X}, 2) "
        f"+ {_Y_WEIGHT} * pow((location_y - {y}) / {HEXAGON_STEP_Y}, 2)"
    )
    return F.expr(f"struct({x} AS x, {y} AS y, {distance} AS distance)")


def with_hexagon(events_df: DataFrame) -> DataFrame:
    """Add ``centre_x`` and ``centre_y``, the centre of the hexagonal bin of each event on the pitch.

    The centres form two rectangular lattices, half a step apart, so only the nearest point of
    each has to be compared. Ties go to the smaller x, then the smaller y.
    """
    candidate_columns = {
        "_even": _nearest_in_lattice(0, 0),
        "_odd": _nearest_in_lattice(HEXAGON_STEP_X // 2, HEXAGON_STEP_Y // 2),
    }
    centre = F.expr(
        f"CASE WHEN abs(_even.distance - _odd.distance) <= {TOLERANCE} THEN least(_even, _odd) "
        "WHEN _even.distance < _odd.distance THEN _even ELSE _odd END"
    )
    binned_df = events_df.withColumns(candidate_columns).withColumns(
        {"centre_x": centre["x"], "centre_y": centre["y"]}
    )
    return binned_df.drop(*candidate_columns)
