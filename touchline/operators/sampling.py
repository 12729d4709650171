"""Exact stratified splits without sorting the data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 60
_BITS_PER_PASS = 12


def seeded_hash(keys: Sequence[str], seed: int) -> Column:
    """Return a uniform hash below ``2 ** HASH_BITS`` that depends only on the row's key and the seed.

    Unlike ``rand``, it is deterministic across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - HASH_BITS)


def is_below_threshold(
    stratum_col: str, row_hash: Column, thresholds: Mapping[str, int]
) -> Column:
    """Return whether a row's hash is below the threshold for its stratum."""
    return row_hash < F.coalesce(_lookup(stratum_col, thresholds), F.lit(0))


def compute_stratified_thresholds(
    df: DataFrame, stratum_col: str, row_hash: Column, fraction: float
) -> dict[str, int]:
    """Compute the hash threshold that selects ``fraction`` of each stratum, rounded to the nearest row.

    Each pass buckets rows by the next 12 bits of the hash and narrows the search to the bucket that
    contains the threshold. A pass collects at most 4,096 counts per stratum, and there are at most
    five passes. Rows with equal hashes always fall on the same side of the split.
    """
    thresholds: dict[str, int] = {}
    rows_needed: dict[str, int] = {}
    candidates = df
    for shift in range(HASH_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        for stratum, counts in _count_rows_per_bucket(
            candidates, stratum_col, F.shiftright(row_hash, shift)
        ).items():
            rows_needed.setdefault(
                stratum, math.floor(fraction * sum(counts.values()) + 0.5)
            )
            for bucket, count in sorted(counts.items()):
                if count > rows_needed[stratum]:
                    thresholds[stratum] = bucket << shift
                    break
                rows_needed[stratum] -= count
                thresholds[stratum] = (bucket + 1) << shift
        boundary_buckets = {
            stratum: value >> shift
            for stratum, value in thresholds.items()
            if rows_needed[stratum]
        }
        if not boundary_buckets:
            break
        candidates = df.filter(
            F.shiftright(row_hash, shift) == _lookup(stratum_col, boundary_buckets)
        )
    return thresholds


def _count_rows_per_bucket(
    df: DataFrame, stratum_col: str, bucket_expr: Column
) -> dict[str, dict[int, int]]:
    counts: dict[str, dict[int, int]] = defaultdict(dict)
    for stratum, bucket, count in (
        df.groupBy(stratum_col, bucket_expr).count().collect()
    ):
        counts[stratum][bucket] = count
    return counts


def _lookup(key_col: str, mapping: Mapping[str, int]) -> Column:
    cases = (
        F.when(F.col(key_col) == key, F.lit(value)) for key, value in mapping.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("bigint"))
