"""Corpus table access and the DataFrame and column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.session import session_setting, apply_runtime_defaults
from touchline.sources.storage import materialize

MAX_BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table without enforcing a schema."""
    return apply_runtime_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class HoldoutSplit:
    """Documents excluded from training: those where ``crc32(doc_id) % folds == remainder``."""

    folds: int
    remainder: int

    def contains(self) -> Column:
        """Return whether a row is held out. Rows with a null ``doc_id`` always are."""
        fold = F.crc32(F.col("doc_id").cast("string")) % self.folds
        return F.coalesce(fold == self.remainder, F.lit(True))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(*columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of the text and ``columns``.

    Rows with equal keys are duplicates. Rows with a missing or accidentally reused id
    are still distinguished by their content.
    """
    key = F.struct("doc_id", F.xxhash64(F.isnull("text"), "text", *columns))
    # Match the type of a materialized key. Otherwise a join would add a cast and an extra shuffle.
    return key.cast("struct<doc_id: bigint, digest: bigint>")


def pack_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct next to ``key`` to avoid column name collisions in joins."""
    return documents.select(key.alias("key"), F.struct("*").alias("row"))


def duplicate_index() -> Column:
    """Return a zero-based row number within each key of the :func:`pack_rows` output."""
    return F.row_number().over(Window.partitionBy("key").orderBy("key")) - 1


def written(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, where it survives executor loss, and clean up its shuffle files."""
    with session_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame (a few numbers per row) for a join with the corpus.

    It is broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows, which avoids shuffling the texts.
    Larger inputs use a shuffle join.
    """
    df = written(df)
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` where ``column`` is 0 or 1, dropping documents with conflicting labels."""
    return (
        labels.select("doc_id", F.col(column).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array of longs from a single literal, avoiding one call per value."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def find_range_index(value: Column, starts: Sequence[int]) -> Column:
    """Binary-search the ascending ``starts`` for the index of the last entry <= ``value``, or 0 if there is none."""
    boundaries = long_array(starts)
    steps = F.array(
        *(F.lit(1 << power) for power in reversed(range(len(starts).bit_length())))
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(boundaries, index + step) <= value, index + step).otherwise(
            index
        )

    return F.aggregate(steps, F.lit(0), advance)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
