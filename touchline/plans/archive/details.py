"""Typed tables extracted from the event payloads, so that analysts do not have to parse JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.events import parse_action_detail, is_type, get_xg_field
from touchline.functions.parsing import parse_json
from touchline.functions.pitch import LENGTH, WIDTH, is_on_pitch, with_clean_location
from touchline.operators.joins import lookup
from touchline.registry import entry_point
from touchline.sources.storage import materialize
from touchline.sources.tables import read_events
from touchline.sources.warehouse import Table, Warehouse

EVENT_DETAILS = Table(
    "silver.event_details",
    "silver",
    "Every event with its pass, shot, carry or dribble details",
)
COMPLETED_SHOTS = Table(
    "silver.completed_shots", "silver", "Every shot with an xG, given or estimated"
)

ZONE_SIZE = 10
MIN_SHOTS_FOR_SLOPE = 30

_PASSTHROUGH_COLUMNS = [
    "event_id",
    "match_id",
    "event_index",
    "match_period",
    "match_minute",
    "event_type_name",
    "team_id",
    "player_id",
    "location_x",
    "location_y",
]


def event_details(events: DataFrame) -> DataFrame:
    """Extract each event's payload details into typed columns; missing or mistyped values become null."""
    detail = F.col("detail")
    return events.withColumn("detail", parse_action_detail(events.sparkSession)).select(
        *_PASSTHROUGH_COLUMNS,
        F.get(detail["end_location"], 0).alias("end_x"),
        F.get(detail["end_location"], 1).alias("end_y"),
        detail[get_xg_field(events.sparkSession)].alias("xg"),
        parse_json(detail["outcome"], "name string")["name"].alias("outcome_name"),
        detail["type"]["name"].alias("subtype_name"),
        detail["recipient"]["id"].alias("recipient_id"),
        F.when(is_type("Pass"), detail["outcome"].isNull()).alias("is_completed"),
        F.when(is_type("Pass"), detail["goal_assist"].eqNullSafe(True)).alias(
            "is_goal_assist"
        ),
        F.when(is_type("Pass"), detail["shot_assist"].eqNullSafe(True)).alias(
            "is_shot_assist"
        ),
    )


def with_estimated_xg(shots: DataFrame) -> DataFrame:
    """Add ``estimated_xg``, fitted to ``given_xg`` using only the shot location and ``subtype_name``.

    The estimate is the mean xG for the same subtype and zone, adjusted linearly for distance to goal
    given enough samples. With no samples, it falls back to the zone, subtype and then global mean.
    """
    zone = F.struct(
        *(
            F.floor(F.col(axis) / ZONE_SIZE).alias(axis)
            for axis in ("location_x", "location_y")
        )
    )
    distance = F.when(
        is_on_pitch(),
        F.hypot(F.col("location_x") - LENGTH, F.col("location_y") - WIDTH / 2),
    )
    # Wrap the join keys in structs to make the joins null-safe.
    group_keys = {
        "kind_and_zone": F.struct("subtype_name", zone),
        "zone": zone,
        "kind": F.struct("subtype_name"),
    }
    features = enriched = materialize(
        with_clean_location(shots).withColumns({**group_keys, "distance": distance})
    )
    training_shots = features.filter("given_xg IS NOT NULL")
    slope = F.when(
        (F.count("distance") >= MIN_SHOTS_FOR_SLOPE) & (F.stddev_pop("distance") > 0.1),
        F.try_divide(F.covar_pop("given_xg", "distance"), F.var_pop("distance")),
    )
    linear_fit = F.struct(
        F.avg("given_xg").alias("xg"),
        F.avg("distance").alias("distance"),
        slope.alias("slope"),
    )
    for key in group_keys:
        enriched = lookup(
            enriched,
            training_shots.groupBy(key).agg(linear_fit.alias(f"by_{key}")),
            [key],
        )
    estimate = F.coalesce(
        F.expr(
            "by_kind_and_zone.xg + zeroifnull(by_kind_and_zone.slope * (distance - by_kind_and_zone.distance))"
        ),
        "by_zone.xg",
        "by_kind.xg",
        F.lit(training_shots.agg(F.avg("given_xg")).first()[0] or 0.0),
    )
    return enriched.select(
        *shots.columns,
        F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0)).alias("estimated_xg"),
    )


@entry_point
def build_event_details(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``silver.event_details`` with the end location, xG, outcome, subtype and recipient of every event.

    Values are not clipped or validated. The three flags are true or false for passes, and null otherwise.
    """
    return Warehouse(spark, warehouse_dir).replace(
        EVENT_DETAILS, event_details(read_events(spark, data_dir))
    )


@entry_point
def impute_missing_xg(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``silver.completed_shots``, imputing xG values that are missing or outside [0, 1].

    The estimate does not use the shot outcome, and the bronze data is not modified.
    """
    given_xg_expr = "IF(xg BETWEEN 0 AND 1, xg, NULL) AS given_xg"
    shots = event_details(
        read_events(spark, data_dir).filter("event_type_name = 'Shot'")
    ).selectExpr(
        "event_id",
        "match_id",
        "location_x",
        "location_y",
        "subtype_name",
        given_xg_expr,
    )
    imputed_shots = with_estimated_xg(shots).selectExpr(
        "event_id",
        "match_id",
        "given_xg",
        "estimated_xg",
        "coalesce(given_xg, estimated_xg) AS xg",
        "given_xg IS NULL AS is_imputed",
    )
    return Warehouse(spark, warehouse_dir).replace(COMPLETED_SHOTS, imputed_shots)
