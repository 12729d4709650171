"""Join and union helpers for large DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed join keys, to ``lookup_df``, which has one row per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A lookup table just grouped by the join keys would reuse its partitioning, so one
    task would get all rows of the hot key. Rebalancing the lookup table first prevents that.
    """
    return df.join(lookup_df.hint("rebalance"), list(join_keys), how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
