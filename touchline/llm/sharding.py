"""Partition a corpus into shards, minimizing the size of the largest shard.

Rows are sorted by group, and a group is never split across shards. Binary search finds the minimum
capacity at which greedy packing succeeds, and that packing determines the shard boundaries.

The search is exact but never collects all group sizes to the driver. Spark computes the start
offset of each group. The search runs on a sparse index of those offsets and refines it only around
candidate boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import (
    long_array,
    pack_rows,
    find_range_index,
    duplicate_index,
    row_key,
    text_or_empty,
    written,
)
from touchline.operators.sequences import sums_before

RECORD_HEADER_BYTES = 8


def stored_size() -> Column:
    """Return a document's stored size in bytes: its UTF-8 text length (0 if null) plus a header."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES


def text_group_key() -> Column:
    """Return a document's group key. The key is a hash, so sorting by it orders texts pseudo-randomly."""
    return F.xxhash64(text_or_empty())


def minimax_partition(
    items: DataFrame, num_shards: int, order_cols: Sequence[str], fan_out: int = 256
) -> DataFrame:
    """Add consecutive, zero-based ``shard`` and ``slot`` to narrow rows with a ``group`` and a positive ``size``.

    Rows are sorted by ``group`` and then by ``order_cols``. An oversized group gets its own shard,
    and the capacity is minimized over the remaining groups. No shard is empty unless there are
    fewer groups than shards. Each search iteration collects at most ``4 * fan_out`` start offsets
    per shard and narrows the unresolved intervals by a factor of ``fan_out``.
    """
    if num_shards < 1 or fan_out < 2:
        raise ValueError(
            "there must be at least one shard, and a fan-out of at least 2"
        )
    with_ones_df = items.withColumn("one", F.lit(1))
    offsets_df = written(
        sums_before(
            with_ones_df,
            [],
            ["group", *order_cols],
            {"row_no": "one", "offset": "size"},
        )
    )
    starts_df = written(
        offsets_df.groupBy("group").agg(
            F.min("offset").alias("offset"), F.min("row_no").alias("row_no")
        )
    )
    index = _SparseOffsetIndex(
        starts_df, offsets_df.agg(F.sum("size")).first()[0] or 0, fan_out
    )
    boundaries = _find_min_capacity_boundaries(index, num_shards)
    first_row_numbers = long_array(
        [index.row_numbers[boundary] for boundary in boundaries]
    )
    return offsets_df.withColumn(
        "shard", find_range_index(F.col("offset"), boundaries)
    ).select(
        *items.columns,
        "shard",
        (F.col("row_no") - F.get(first_row_numbers, "shard")).alias("slot"),
    )


def sharded(documents: DataFrame, num_shards: int) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, replacing any existing columns with those names.

    Identical texts share a shard (null is treated as empty) and are ordered by ``doc_id``, nulls
    first. Each duplicate row gets its own slot.
    """
    items = documents.select(
        text_group_key().alias("group"),
        row_key().alias("key"),
        stored_size().alias("size"),
    )
    assignments_df = (
        minimax_partition(items, num_shards, ["key"])
        .groupBy("key", "shard")
        .agg(F.min("slot").alias("slot"))
    )
    return (
        pack_rows(documents.drop("shard", "slot"), row_key())
        .join(assignments_df, "key")
        .select("row.*", "shard", (F.col("slot") + duplicate_index()).alias("slot"))
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write :func:`sharded` rows to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


class _SparseOffsetIndex:
    """A sparse index of group start offsets, plus the end offset of the data.

    The interval from a ``coarse`` offset to the next indexed offset contains group starts that have
    not been collected yet. Every other interval is a single group.
    """

    def __init__(self, starts_df: DataFrame, total: int, fan_out: int):
        self._starts, self._fan_out = starts_df, fan_out
        self.total = total
        self.offsets = [0, total]
        self.coarse = {0} if total else set()
        self.row_numbers = {0: 0}

    def stretch(self, offset: int) -> tuple[int, int]:
        """Return the adjacent indexed offsets with ``low <= offset < high``. Requires ``offset < total``."""
        next_idx = bisect_right(self.offsets, offset)
        return self.offsets[next_idx - 1], self.offsets[next_idx]

    def fill(self, capacity: int, num_shards: int) -> list[int]:
        """Return up to ``num_shards + 1`` greedy shard starts, assuming coarse intervals can be split anywhere."""
        boundaries = [0]
        while (
            len(boundaries) <= num_shards
            and (limit := boundaries[-1] + capacity) < self.total
        ):
            low, high = self.stretch(limit)
            boundary = (
                limit if low in self.coarse else low if low > boundaries[-1] else high
            )
            if boundary == self.total:
                break
            boundaries.append(boundary)
        return boundaries

    def refine(self, coarse_offsets: set[int]) -> None:
        """Split the given intervals into equal-width buckets and collect the first and last group start in each."""
        lows, highs = zip(*map(self.stretch, sorted(coarse_offsets)))
        start = F.struct("offset", "row_no")
        buckets_df = (
            self._starts.withColumn("stretch", find_range_index(F.col("offset"), lows))
            .withColumns(
                {
                    "low": F.get(long_array(lows), "stretch"),
                    "high": F.get(long_array(highs), "stretch"),
                }
            )
            .filter("offset >= low AND offset < high")
            .groupBy(
                "stretch",
                F.expr(
                    f"(offset - low) div ((high - low - 1) div {self._fan_out} + 1)"
                ),
            )
            .agg(
                F.min(start).alias("first"),
                F.max(start).alias("last"),
                F.count("*").alias("starts"),
            )
        )
        self.coarse -= coarse_offsets
        for first, last, num_starts in buckets_df.select(
            "first", "last", "starts"
        ).collect():
            self.row_numbers.update([first, last])
            if num_starts > 2:
                self.coarse.add(first.offset)
        self.offsets = [*sorted(self.row_numbers), self.total]


def _find_min_capacity_boundaries(
    index: _SparseOffsetIndex, num_shards: int
) -> list[int]:
    """Return the shard start offsets for the minimum feasible capacity."""
    while True:
        capacity = bisect_left(
            range(index.total),
            True,
            key=lambda size: len(index.fill(size, num_shards)) <= num_shards,
        )
        boundaries = index.fill(capacity, num_shards)
        # The capacity is provably minimal once packing at both capacity and capacity - 1 uses only real group starts.
        candidates = (
            boundaries + index.fill(max(capacity - 1, 0), num_shards)
            if len(index.offsets) > num_shards
            else index.coarse
        )
        unresolved = {
            index.stretch(offset)[0] for offset in candidates if offset < index.total
        } & index.coarse
        if not unresolved:
            return _split_largest_shards(boundaries, index, num_shards)
        index.refine(unresolved)


def _split_largest_shards(
    boundaries: list[int], index: _SparseOffsetIndex, num_shards: int
) -> list[int]:
    """Split the largest shards near their midpoints to fill any shards that greedy packing left unused."""
    while len(boundaries) < min(num_shards, len(index.offsets) - 1):
        candidates = [
            (high - low, -abs(low + high - 2 * boundary), boundary)
            for low, high in zip(boundaries, [*boundaries[1:], index.total])
            for boundary in index.stretch((low + high) // 2)
            if low < boundary < high
        ]
        boundaries = sorted([*boundaries, max(candidates)[-1]])
    return boundaries
