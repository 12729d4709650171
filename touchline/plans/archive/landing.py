"""Profile and validate raw files in the landing zone before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.shapes import extract_field_paths, to_json_shape
from touchline.operators.joins import union_by_name
from touchline.plans.archive.ingestion import BRONZE_LOADS
from touchline.registry import entry_point
from touchline.sources.landing import EVENT_FILES, FEED_FILES, LINEUP_FILES, MATCH_FILES


@entry_point
def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file counts and sizes per landing folder (non-recursive), including malformed and unexpected files."""
    expected_sources = (MATCH_FILES, EVENT_FILES, LINEUP_FILES, FEED_FILES)
    existing_sources = [
        source for source in expected_sources if source.locate(spark, data_dir).exists()
    ]
    if not existing_sources:
        raise FileNotFoundError(f"no raw files under {data_dir}")
    return (
        union_by_name(source.read(spark, data_dir) for source in existing_sources)
        .groupBy(F.regexp_extract("file_path", "(?s)^(.*)/", 1).alias("folder"))
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("sum(n_bytes) AS total_bytes"),
            F.expr("max(n_bytes) AS max_bytes"),
        )
    )


@entry_point
def raw_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that ingestion would reject, with the reason, so they can be requested again."""
    available_loads = [
        load for load in BRONZE_LOADS if load.files.locate(spark, data_dir).exists()
    ]
    rejected_dfs = (
        load.rejected(load.files.read(spark, data_dir))
        for load in available_loads or BRONZE_LOADS
    )
    return union_by_name(rejected_dfs).select(
        "file_path", "landed_at", "n_bytes", "reason"
    )


@entry_point
def raw_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw file schemas by counting records per field path and JSON type.

    Fields are listed two levels deep. A field with mixed types will lose values when loaded into a typed column.
    """
    record_dfs = (
        load.records(load.accepted(load.files.read(spark, data_dir))).withColumn(
            "folder", F.lit(load.files.folder)
        )
        for load in BRONZE_LOADS
    )
    return (
        union_by_name(record_dfs)
        .groupBy("folder", to_json_shape("record").alias("shape"))
        .agg(F.count("*").alias("n_records"))
        .select("folder", "n_records", F.inline(extract_field_paths("shape")))
        .groupBy(
            "folder",
            F.col("name").alias("field_path"),
            F.col("kind").alias("json_kind"),
        )
        .agg(F.sum("n_records").alias("n_records"))
    )
