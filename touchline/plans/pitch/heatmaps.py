"""Player touch heatmaps on a hexagonal grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.pitch import is_on_pitch, with_hexagon
from touchline.registry import entry_point
from touchline.sources.tables import EVENTS


def count_touches_per_cell(events: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count on-pitch player events per group and hexagonal cell, and add each cell's share of the group total."""
    touches = with_hexagon(events.filter("player_id IS NOT NULL").filter(is_on_pitch()))
    cell_counts = touches.groupBy(*group_cols, "centre_x", "centre_y").agg(
        F.count("*").alias("touches")
    )
    # The window runs over aggregated cells rather than events, so each window partition has at most 264 rows.
    return cell_counts.withColumn(
        "share",
        F.col("touches") / F.sum("touches").over(Window.partitionBy(*group_cols)),
    )


@entry_point
def player_touch_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's career touches per hexagonal cell.

    A touch is any player event located on the pitch. ``share`` is the fraction of the player's touches
    that fall in the cell.
    """
    return count_touches_per_cell(EVENTS.read(spark, data_dir), ["player_id"])
