"""Non-recursive suffix array construction by grouping (Baier, "Linear-time suffix sorting", 2016).

Phase 1 sorts suffixes into groups with the same longest Lyndon prefix. It first groups suffixes by
their first byte, then visits the groups in descending order. Each suffix in the current group points
to its previous smaller suffix, whose prefix it extends; that suffix is then moved to a new group
directly above its old one. Phase 2 visits the groups in ascending order. Members of a group share a
prefix, so they are ordered by the suffixes after that prefix, which have already been ranked.

Both phases are sequential within a string, so the work is vectorized across strings: each NumPy
step processes the next group of every string.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import concat_ranges, find_runs, split_into_runs

# Bit width of each of the three fields packed into a sort key.
_BITS = 21
MAX_SYMBOLS = 1 << _BITS


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the strings concatenated in ``data``.

    Entries are positions in ``data``, and each suffix stops at the end of its own string. The number
    of bytes plus the number of strings must be less than ``MAX_SYMBOLS``.
    """
    if len(data) + len(lengths) >= MAX_SYMBOLS:
        raise ValueError(f"fewer than {MAX_SYMBOLS} symbols can be sorted at a time")
    # Number the suffixes to leave room for a sentinel, smaller than any byte, on both sides of each string.
    string_ids = np.arange(len(lengths)).repeat(lengths)
    suffixes = np.arange(len(data)) + string_ids + 1
    groups = _SuffixGroups(
        suffixes, string_ids << 8 | data, len(data) + len(lengths) + 1
    )
    steps = list(_visit_groups_descending(groups, lengths))

    rank = np.zeros(len(groups.of), int)
    for step in reversed(steps):
        order = _packed(step.groups, step.repeats, rank[step.rests]).argsort()
        run_starts, sizes = find_runs(step.groups)
        rank[step.suffixes[order]] = concat_ranges(step.groups[run_starts], sizes)
    result = np.empty(len(data), int)
    result[rank[suffixes] - 1] = np.arange(len(data))
    return result


class _FinishedGroups(NamedTuple):
    """Finalized groups. Each suffix is ``repeats`` copies of its group's Lyndon word, then the suffix at ``rests``."""

    suffixes: np.ndarray
    groups: np.ndarray
    repeats: np.ndarray
    rests: np.ndarray


class _SuffixGroups:
    """An ordered partition of suffixes. Each group covers a range of ranks and uses the lowest as its ID.

    Sentinels belong to group 0. Member lists are stored in the append-only ``_log``. Stale entries
    are skipped on read, so moving a suffix takes constant time.
    """

    def __init__(self, suffixes: np.ndarray, labels: np.ndarray, capacity: int):
        self.of = np.zeros(capacity, int)
        self.ending_at = np.zeros(capacity, int)
        self._size = np.zeros(capacity, int)
        self._list_start = np.zeros(capacity, int)
        self._list_length = np.zeros(capacity, int)
        self._log = np.zeros(2 * capacity, int)
        self._logged = 0
        keys = np.sort(labels << _BITS | suffixes)
        run_starts, sizes = find_runs(keys >> _BITS)
        self._create(run_starts + 1, keys & (MAX_SYMBOLS - 1), run_starts, sizes)

    def members(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes currently in the given groups, in text order, along with their group IDs."""
        lengths = self._list_length[group_ids]
        logged_suffixes = self._log[concat_ranges(self._list_start[group_ids], lengths)]
        current_groups = self.of[logged_suffixes]
        valid_idx = (current_groups == group_ids.repeat(lengths)).nonzero()[0]
        return logged_suffixes[valid_idx], current_groups[valid_idx]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old rank ranges, in ascending order of ``repeats``."""
        keys = np.sort(_packed(self.of[suffixes], repeats, suffixes))
        keys = keys[keys.searchsorted(1 << 2 * _BITS) :]
        run_starts, moved_counts = find_runs(keys >> 2 * _BITS)
        old_groups = keys[run_starts] >> 2 * _BITS
        remaining_counts = self._size[old_groups] - moved_counts
        self._size[old_groups] = remaining_counts
        self.ending_at[old_groups + np.maximum(remaining_counts - 1, 0)] = old_groups
        ranks = concat_ranges(old_groups + remaining_counts, moved_counts)
        run_starts, sizes = find_runs(keys >> _BITS)
        self._create(ranks[run_starts], keys & (MAX_SYMBOLS - 1), run_starts, sizes)

    def _create(
        self,
        group_ids: np.ndarray,
        suffixes: np.ndarray,
        run_starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[suffixes] = group_ids.repeat(sizes)
        self.ending_at[group_ids + sizes - 1] = group_ids
        self._size[group_ids] = self._list_length[group_ids] = sizes
        self._list_start[group_ids] = self._logged + run_starts
        self._log[self._logged : self._logged + len(suffixes)] = suffixes
        self._logged += len(suffixes)


def _visit_groups_descending(
    groups: _SuffixGroups, lengths: np.ndarray
) -> Iterator[_FinishedGroups]:
    """Run phase 1. A linked list of unvisited suffixes gives each previous smaller suffix without a search."""
    prev_suffix = np.arange(len(groups.of)) - 1
    next_suffix = np.arange(len(groups.of)) + 1
    max_ranks = lengths.cumsum()
    lower_bounds = max_ranks - lengths
    while len(active_idx := (max_ranks > lower_bounds).nonzero()[0]):
        current_groups = groups.ending_at[max_ranks[active_idx]]
        lower_bounds = lower_bounds[active_idx]
        suffixes, group_ids = groups.members(current_groups)
        # Adjacent members are repetitions of the same Lyndon word and share a pointer.
        pointers = prev_suffix[suffixes]
        run_starts, repeats = split_into_runs(
            pointers[1:] != suffixes[:-1], len(suffixes)
        )
        prev_smaller = pointers[run_starts]
        tails = next_suffix[suffixes[run_starts + repeats - 1]]
        next_suffix[prev_smaller], prev_suffix[tails] = tails, prev_smaller
        groups.promote(prev_smaller, repeats)
        remaining_repeats = (run_starts + repeats).repeat(repeats) - np.arange(
            len(suffixes)
        )
        yield _FinishedGroups(
            suffixes, group_ids, remaining_repeats, tails.repeat(repeats)
        )
        max_ranks = current_groups - 1


def _packed(major: np.ndarray, middle: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return (major << _BITS | middle) << _BITS | minor
