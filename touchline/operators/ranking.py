"""Top-k operators. Each task limits its rows to k before the shuffle, which keeps hot keys cheap."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark plans a constant bound on ``row_number`` as a group limit on both sides of the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def top_k_overall(
    df: DataFrame, order: SortOrder, k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``k`` rows overall, with a 1-based rank in ``rank_col``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``."""
    return top_k_per_group(df, keys, [F.desc(version)], 1, "_age").drop("_age")


def collect_ranked(value_expr: str, rank_col: str = "rank_no") -> Column:
    """Aggregate the values of a top-k result into an array ordered by rank."""
    return F.expr(
        f"sort_array(collect_list(struct({rank_col}, {value_expr} AS value))).value"
    )


@dataclass(frozen=True)
class LeaderboardSpec:
    """Definition of a leaderboard: the top ``size`` rows by ``score`` that match the ``eligible`` predicate."""

    name: str
    size: int
    score: Column
    eligible: str = "true"


def build_leaderboards(
    df: DataFrame, specs: Sequence[LeaderboardSpec], tiebreakers: SortOrder
) -> DataFrame:
    """Build several leaderboards in one pass, adding ``board`` and ``rank_no`` columns."""
    entries = [
        F.struct(
            F.lit(spec.name).alias("board"),
            F.lit(spec.size).alias("_size"),
            spec.score.alias("_score"),
            F.expr(spec.eligible).alias("_eligible"),
        )
        for spec in specs
    ]
    candidates = df.select("*", F.inline(F.array(*entries))).filter("_eligible")
    max_size = max(spec.size for spec in specs)
    ranked = top_k_per_group(
        candidates, ["board"], [F.desc("_score"), *tiebreakers], max_size
    )
    return ranked.filter("rank_no <= _size").drop("_size", "_score", "_eligible")
