"""Exact substring deduplication using suffix arrays.

A *window* is a substring of ``min_length`` bytes. A byte is removed if any window covering it also
occurs earlier in the corpus. A corpus-wide suffix array does not fit on one machine, so it is
partitioned by content, with identical windows always in the same partition:

1. A window's *anchor* (minimizer) is its fixed-length substring with the minimum hash. Adjacent
   windows usually share an anchor and form a *piece*.
2. A piece with a unique anchor cannot contain duplicates, so it skips sorting.
3. The remaining pieces are deduplicated and grouped by anchor, so even a passage shared by
   a third of the corpus is sorted only once.
4. Oversized groups are split again with longer anchors until they are small enough.
5. Identical windows are adjacent in each group's suffix array; the first occurrence is marked *new*.

All windows not marked new are duplicates. Hashes only determine grouping;
equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    HASH_BASE,
    batch_by_size,
    concat_ranges,
    find_runs,
    split_into_runs,
    mix_hash_bits,
    merge_spans,
)
from touchline.llm.corpus import broadcast_if_small, text_or_empty, written
from touchline.llm.suffix_array import MAX_SYMBOLS, build_suffix_arrays
from touchline.llm.text import iter_slices
from touchline.operators.joins import union_by_name

# ``rank`` orders documents in the corpus; ``twin`` is a text hash that distinguishes rows with the same id.
_DOCUMENT_KEY = ["rank", "twin"]
# A run of ``count`` consecutive windows, beginning at byte offset ``start`` of a document.
_WINDOWS_SCHEMA = "rank long, twin int, start int, count int"
_SCAN_BATCH_SIZE = 1 << 16
_SORT_BATCH_SIZE = 1 << 19


def remove_repeats(
    documents: DataFrame, min_length: int = 100, max_group: int = 64
) -> DataFrame:
    """Deduplicate substrings, returning ``doc_id``, ``n_bytes``, ``removed`` byte spans and ``kept`` bytes per row.

    Texts are compared as UTF-8, null is treated as empty, and matches never cross document boundaries.
    Occurrences are ordered by ``doc_id`` (nulls last), then by offset. Spans are maximal and half-open;
    they may split a multibyte character, so ``kept`` is binary. Duplicate rows count as one document
    and get the same result; different texts with the same id are ordered deterministically.
    ``max_group`` limits the number of pieces per suffix array and does not affect the result.
    """
    if min_length < 1 or not 0 < 4 * min_length * max_group < MAX_SYMBOLS:
        raise ValueError(
            f"min_length * max_group must be positive and below {MAX_SYMBOLS // 4}"
        )
    texts = documents.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank"),
        F.hash(text_or_empty()).alias("twin"),
        F.lit(0).alias("start"),
        text_or_empty().cast("binary").alias("data"),
    )
    anchor_lengths = _anchor_lengths(min_length)
    unique = written(
        _find_unique_windows(texts.drop("doc_id"), anchor_lengths[0], min_length)
    )
    first_seen = [unique]
    passages = _with_windows(texts.drop("doc_id"), unique)
    for anchor_length in anchor_lengths:
        pieces = written(_deduplicate_pieces(passages, anchor_length, min_length))
        groups = written(_group_by_anchor(pieces))
        needs_split = (F.col("pieces") > max_group) & F.lit(anchor_length < min_length)
        hot_keys = broadcast_if_small(groups.filter(needs_split).select("anchor"))
        sortable = pieces.join(hot_keys, "anchor", "left_anti").join(
            groups.filter("pieces > 1"), "anchor", "left_semi"
        )
        first_seen += [
            groups.filter("pieces = 1").select(*unique.columns),
            written(_find_first_occurrences(sortable, min_length)),
        ]
        if hot_keys.isEmpty():
            break
        passages = pieces.join(hot_keys, "anchor", "left_semi")

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return _with_windows(texts, union_by_name(first_seen)).mapInArrow(
        partial(_remove_repeated_spans, min_length), schema
    )


def _anchor_lengths(min_length: int) -> list[int]:
    """Return increasing anchor lengths, from a quarter of the window length to the full length."""
    gaps = [min_length * 3 // 4]
    while gaps[-1]:
        gaps.append(gaps[-1] // 3)
    return [min_length - gap for gap in gaps]


def _group_by_anchor(pieces: DataFrame) -> DataFrame:
    """Count ``pieces`` per anchor. The window columns are valid only when that count is 1."""
    window_aggs = (
        F.max(name).alias(name) for name in (*_DOCUMENT_KEY, "start", "count")
    )
    return pieces.groupBy("anchor").agg(F.count("*").alias("pieces"), *window_aggs)


def _find_unique_windows(
    texts: DataFrame, anchor_length: int, min_length: int
) -> DataFrame:
    """Return the windows whose anchor occurs once in the corpus. Only hashes and positions are shuffled."""
    pieces = texts.mapInArrow(
        partial(_split_passages, anchor_length, min_length, False),
        f"anchor long, {_WINDOWS_SCHEMA}",
    )
    unique = _group_by_anchor(pieces).filter("pieces = 1").drop("anchor", "pieces")
    return (
        unique.repartition(*_DOCUMENT_KEY)
        .sortWithinPartitions("rank")
        .mapInArrow(_merge_adjacent_windows, _WINDOWS_SCHEMA)
    )


def _with_windows(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Add the array column ``new``, containing each document's matching rows from ``windows``."""
    windows_by_doc = windows.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "count")).alias("new")
    )
    return texts.join(windows_by_doc, _DOCUMENT_KEY, "left")


def _deduplicate_pieces(
    passages: DataFrame, anchor_length: int, min_length: int
) -> DataFrame:
    """Split passages into pieces and return the first occurrence of each, including its bytes."""
    return (
        passages.mapInArrow(
            partial(_split_passages, anchor_length, min_length, True),
            f"anchor long, {_WINDOWS_SCHEMA}, data binary",
        )
        .groupBy("anchor", "count", "data")
        .agg(F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("place"))
        .select("anchor", "place.*", "count", "data")
    )


def _find_first_occurrences(pieces: DataFrame, min_length: int) -> DataFrame:
    """Find each window's first occurrence in complete anchor groups, batching groups of similar size."""
    return (
        pieces.groupBy("anchor")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*_DOCUMENT_KEY, "start", "data"))
            ).alias("pieces")
        )
        .select("pieces")
        .sortWithinPartitions(F.size("pieces"))
        .mapInArrow(partial(_sort_groups, min_length), _WINDOWS_SCHEMA)
    )


def _sort_groups(
    min_length: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a suffix array per group and yield each window's first occurrence. Pieces must be in corpus order."""
    for batch in stream:
        sizes = pc.list_value_length(batch["pieces"]).to_numpy().astype(int)
        for chunk in batch_by_size(sizes * 2 * min_length, _SORT_BATCH_SIZE):
            pieces = pa.RecordBatch.from_struct_array(batch["pieces"][chunk].flatten())
            data, offsets = _flatten_binary(pieces["data"])
            suffixes = build_suffix_arrays(
                data, np.diff(offsets[np.r_[0, sizes[chunk].cumsum()]])
            )

            is_window = np.zeros(len(data), bool)
            is_window[
                concat_ranges(offsets[:-1], np.diff(offsets) - min_length + 1)
            ] = True
            windows = suffixes[is_window[suffixes]]
            window_bytes = np.ndarray(
                len(data) - min_length + 1, f"S{min_length}", data, strides=(1,)
            )[windows]
            first_seen = np.sort(
                np.minimum.reduceat(windows, find_runs(window_bytes)[0])
            )
            rows = offsets.searchsorted(first_seen, "right") - 1
            run_starts, counts = split_into_runs(
                (np.diff(first_seen) > 1) | (np.diff(rows) > 0), len(first_seen)
            )
            yield pa.record_batch(
                _build_window_columns(pieces, offsets, first_seen[run_starts], counts)
            )


def _split_passages(
    anchor_length: int,
    min_length: int,
    with_data: bool,
    stream: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split passages into pieces, skipping windows already listed in ``new``."""
    for batch in stream:
        data, offsets = _flatten_binary(batch["data"])
        starts, counts = _split_long_runs(
            *_find_unresolved_windows(batch, offsets, min_length)
        )
        for chunk in batch_by_size(counts + min_length, 2 * _SCAN_BATCH_SIZE):
            lengths = counts[chunk] + min_length - 1
            positions = concat_ranges(starts[chunk], lengths)
            hashes, anchor_starts = _compute_anchors(
                data[positions], anchor_length, min_length
            )
            windows = concat_ranges(lengths.cumsum() - lengths, counts[chunk])
            run_starts, sizes = find_runs(anchor_starts[windows])
            piece_starts = positions[windows[run_starts]]
            columns = {
                "anchor": hashes[anchor_starts[windows[run_starts]]],
                **_build_window_columns(batch, offsets, piece_starts, sizes),
            }
            if with_data:
                lengths = sizes + min_length - 1
                columns["data"] = _to_binary_array(
                    data[concat_ranges(piece_starts, lengths)],
                    np.r_[0, lengths.cumsum()],
                )
            yield pa.record_batch(columns)


def _compute_anchors(
    data: np.ndarray, anchor_length: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate anchor hash at each byte offset and the offset of each window's leftmost minimum."""
    hashes = data.astype(np.uint64) + np.uint64(anchor_length)
    for shift in _doubling_shifts(anchor_length):
        hashes = (
            hashes[:-shift] * np.uint64(pow(int(HASH_BASE), shift, 1 << 64))
            + hashes[shift:]
        )
    hashes = mix_hash_bits(hashes).view(np.int64)
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    for shift in _doubling_shifts(min_length - anchor_length + 1):
        minima = np.minimum(minima[:-shift], minima[shift:])
    return hashes, minima & 0xFFFFFFFF


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield shifts that, applied in order, combine each element with the next ``width - 1`` elements."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _merge_adjacent_windows(
    stream: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent window runs from the same document into one row."""
    for batch in stream:
        rank, text_hash, start, count = (column.to_numpy() for column in batch.columns)
        order = np.lexsort((start, text_hash, rank))
        rank = rank[order]
        text_hash = text_hash[order]
        start = start[order]
        count = count[order]
        is_boundary = (
            (rank[1:] != rank[:-1])
            | (text_hash[1:] != text_hash[:-1])
            | (start[1:] != (start + count)[:-1])
        )
        run_starts, _ = split_into_runs(is_boundary, len(rank))
        totals = np.add.reduceat(count, run_starts, dtype=np.int32)
        yield pa.record_batch(
            [rank[run_starts], text_hash[run_starts], start[run_starts], totals],
            batch.column_names,
        )


def _remove_repeated_spans(
    min_length: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[chunk] for batch in stream for chunk in iter_slices(batch["data"])
    ):
        data, offsets = _flatten_binary(texts["data"])
        starts, counts = _find_unresolved_windows(texts, offsets, min_length)
        # Shift spans by their row index so that spans from adjacent texts are not merged.
        starts = starts + offsets.searchsorted(starts, "right") - 1
        starts, ends = merge_spans(starts, starts + counts + min_length - 1)
        span_offsets = starts.searchsorted(offsets + np.arange(len(offsets)))
        rows = np.arange(len(texts)).repeat(np.diff(span_offsets))
        starts, ends = starts - rows, ends - rows

        boundaries = np.r_[0, np.column_stack([starts, ends]).ravel(), len(data)]
        keep_mask = (np.arange(len(boundaries) - 1) % 2 == 0).repeat(
            np.diff(boundaries)
        )
        cumulative_removed = np.r_[0, (ends - starts).cumsum()][span_offsets]
        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": texts["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": _to_binary_array(data[keep_mask], offsets - cumulative_removed),
            }
        )


def _find_unresolved_windows(
    passages: pa.RecordBatch, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-relative byte offset and window count of each run of windows not listed in ``new``."""
    starts = np.maximum(offsets[:-1], offsets[1:] - min_length + 1)
    ends = offsets[1:]
    if "new" in passages.column_names:
        new_runs = passages["new"].flatten()
        runs_per_row = pc.list_value_length(passages["new"]).fill_null(0).to_numpy()
        new_starts = (
            offsets[:-1].repeat(runs_per_row) + new_runs.field("start").to_numpy()
        )
        starts = np.r_[starts, new_starts]
        ends = np.r_[ends, new_starts + new_runs.field("count").to_numpy()]
    starts, ends = merge_spans(np.r_[0, starts], np.r_[0, ends])
    return ends[:-1], starts[1:] - ends[:-1]


def _split_long_runs(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into chunks of at most ``_SCAN_BATCH_SIZE`` windows."""
    num_chunks = -(-counts // _SCAN_BATCH_SIZE)
    offsets = concat_ranges(np.zeros_like(num_chunks), num_chunks) * _SCAN_BATCH_SIZE
    return starts.repeat(num_chunks) + offsets, np.minimum(
        counts.repeat(num_chunks) - offsets, _SCAN_BATCH_SIZE
    )


def _build_window_columns(
    passages: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> dict:
    """Build the ``_WINDOWS_SCHEMA`` columns for window runs at the batch-relative byte offsets ``starts``."""
    rows = offsets.searchsorted(starts, "right") - 1
    doc_offsets = passages["start"].to_numpy()[rows] + starts - offsets[rows]
    doc_keys = {name: passages[name].to_numpy()[rows] for name in _DOCUMENT_KEY}
    return {
        **doc_keys,
        "start": doc_offsets.astype(np.int32),
        "count": counts.astype(np.int32),
    }


def _flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's bytes and value offsets, including the end offset. Values must be non-null."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
