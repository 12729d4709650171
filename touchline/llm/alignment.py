"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import batch_by_size, concat_ranges

MATCH, MISMATCH, GAP = 2, -1, -1

_MAX_CELLS_PER_BATCH = 1 << 16
# Each cell is packed as score * _SCORE_SCALE + the start column of its alignment.
_SCORE_SCALE = 1 << 32


class SequenceSpans(NamedTuple):
    """Non-empty sequences stored as slices ``symbols[start : start + length]``."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def pick(self, indices: np.ndarray) -> SequenceSpans:
        return SequenceSpans(self.symbols, self.starts[indices], self.lengths[indices])


def find_best_local_alignments(
    patterns: SequenceSpans, passages: SequenceSpans
) -> np.ndarray:
    """Return a ``(3, num_pairs)`` array of each pair's best score and its start and end word offsets in the passage.

    Ties are broken by earliest end, then by shortest alignment.
    """
    result = np.zeros((3, len(patterns.starts)), int)
    longest_first = np.argsort(-patterns.lengths)
    for batch in batch_by_size(passages.lengths[longest_first], _MAX_CELLS_PER_BATCH):
        pair_indices = longest_first[batch]
        result[:, pair_indices] = _align(
            patterns.pick(pair_indices), passages.pick(pair_indices)
        )
    return result


def _align(
    patterns: SequenceSpans, passages: SequenceSpans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fill the scoring matrices of all pairs row by row, with their current rows concatenated in one array."""
    widths = passages.lengths
    end_offsets = widths.cumsum()
    start_offsets = end_offsets - widths
    columns = concat_ranges(np.zeros_like(widths), widths)
    words = passages.symbols[concat_ranges(passages.starts, widths)]
    pattern_starts = patterns.starts.repeat(widths)
    zero_score_row = columns + 1
    # This bias turns gap scoring within a row into a running maximum. It jumps enough between pairs to isolate them.
    gap_bias = (
        start_offsets.repeat(widths) * (MATCH - GAP + 1) - GAP * columns
    ) * _SCORE_SCALE
    row = zero_score_row
    column_max = zero_score_row.copy()
    for row_index, num_active in enumerate(
        (-patterns.lengths).searchsorted(-np.arange(patterns.lengths[0])).tolist()
    ):
        active = slice(end_offsets[num_active - 1])
        diagonal = np.concatenate([[0], row[active][:-1]])
        diagonal[start_offsets[:num_active]] = 0
        is_match = words[active] == patterns.symbols[pattern_starts[active] + row_index]
        row = np.maximum(
            diagonal
            + np.where(is_match, MATCH * _SCORE_SCALE, MISMATCH * _SCORE_SCALE),
            row[active] + GAP * _SCORE_SCALE,
        )
        row = (
            np.maximum.accumulate(
                np.maximum(row, zero_score_row[active]) + gap_bias[active]
            )
            - gap_bias[active]
        )
        np.maximum(column_max[active], row, out=column_max[active])
    scores = np.maximum.reduceat(column_max // _SCORE_SCALE, start_offsets)
    end_columns = np.minimum.reduceat(
        np.where(
            column_max // _SCORE_SCALE == scores.repeat(widths), columns, _SCORE_SCALE
        ),
        start_offsets,
    )
    return (
        scores,
        column_max[start_offsets + end_columns] % _SCORE_SCALE,
        end_columns + 1,
    )
