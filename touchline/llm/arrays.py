"""NumPy helpers for the computations that operators run inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# An odd multiplier for polynomial hashes modulo 2 ** 64: the fractional bits of the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))
_MIN_KEYS_TO_MERGE = 1 << 19

KeyCounts = tuple[np.ndarray, np.ndarray]


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes so that the high bits depend on every input bit. Introduces no collisions."""
    return (hashes ^ (hashes >> np.uint64(29))) * HASH_BASE


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit hash of each ``symbols[start:end]``."""
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(np.full(len(symbols), HASH_BASE).cumprod() * symbols, out=prefix_sums[1:])
    return mix_hash_bits(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.full(len(symbols), _INVERSE_BASE).cumprod()[starts]
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return offsets + np.arange(len(offsets))


def split_into_runs(breaks: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Split ``total`` items into runs and return their starts and lengths. ``breaks[i]`` splits after item i."""
    is_boundary = np.ones(total + 1, bool)
    is_boundary[1:total] = breaks
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal values."""
    return split_into_runs(values[1:] != values[:-1], len(values))


def count_keys(keys: np.ndarray) -> KeyCounts:
    """Return the distinct keys in ascending order and their counts."""
    keys = np.sort(keys)
    starts, counts = find_runs(keys)
    return keys[starts], counts


def merge_counts(partial_counts: Iterable[KeyCounts]) -> KeyCounts:
    """Sum one or more partial counts by key, incrementally, so memory scales with the number of distinct keys."""
    buffer: list[KeyCounts] = []
    for partial in partial_counts:
        buffer.append(partial)
        if sum(len(keys) for keys, _ in buffer) > max(
            2 * len(buffer[0][0]), _MIN_KEYS_TO_MERGE
        ):
            buffer = [_sum_counts(buffer)]
    return _sum_counts(buffer) if len(buffer) > 1 else buffer[0]


def _sum_counts(partial_counts: list[KeyCounts]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = keys.argsort(kind="stable")
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def join_hashes(
    probes: np.ndarray, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join two hash arrays, returning all ``(i, j)`` with ``probes[i] == sorted_hashes[j]``, ordered by i."""
    if not len(sorted_hashes):
        return np.zeros(0, int), np.zeros(0, int)
    starts = sorted_hashes.searchsorted(probes)
    matched = np.flatnonzero(sorted_hashes.take(starts, mode="clip") == probes)
    counts = sorted_hashes.searchsorted(probes[matched], "right") - starts[matched]
    return matched.repeat(counts), concat_ranges(starts[matched], counts)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans ``[start, end)`` and return them in order."""
    order = starts.argsort(kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    run_starts, counts = split_into_runs(starts[1:] > max_ends[:-1], len(starts))
    return starts[run_starts], max_ends[run_starts + counts - 1]


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive batches with a total size of at most ``limit``. An oversized item gets its own batch."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(ends.searchsorted(ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop
