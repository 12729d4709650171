"""Tokenize Arrow text batches into flat arrays of characters, words and hashed n-grams.

Operators process one slice of a batch at a time, so a task's memory usage scales with its longest
text rather than its partition size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import HASH_BASE, batch_by_size, mix_hash_bits, hash_spans

SLICE_BYTES = 1 << 18
# Per-row overhead added to each text's size. Caps a slice at 4,096 texts, however short they are.
_BYTES_PER_ROW = 64
_SPACE = ord(" ")

Alphabet = Callable[[str], str]


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``SLICE_BYTES`` unless a single text is larger."""
    return batch_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, SLICE_BYTES
    )


def iter_chunks(count: int) -> Iterator[slice]:
    """Split a slice's characters or words into chunks. Only a very long text needs more than one."""
    return (
        slice(start, start + SLICE_BYTES)
        for start in range(0, max(count, 1), SLICE_BYTES)
    )


def as_written(character: str) -> str:
    """Normalize whitespace to a space, preserving case and punctuation."""
    return " " if character.isspace() else character


def letters(character: str) -> str:
    """Lowercase letters, keep combining marks and map everything else to a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def letters_and_digits(character: str) -> str:
    """Normalize like :func:`letters`, but also keep digits."""
    return character if character.isdigit() else letters(character)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Text t has word indices ``bounds[t]`` through ``bounds[t + 1] - 1``.

    ``owners`` holds each word's text index; ``starts`` and ``ends`` are code point offsets within that text.
    """

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text."""
        num_ngrams = max(len(self.hashes) - n + 1, 0)
        hashes = np.zeros(num_ngrams, np.uint64)
        for offset in range(n):
            hashes = mix_hash_bits(hashes) + self.hashes[offset : offset + num_ngrams]
        valid_starts = np.flatnonzero(self.owners[:num_ngrams] == self.owners[n - 1 :])
        return valid_starts, hashes[valid_starts]


@dataclass(frozen=True)
class Characters:
    """The code points of a batch of texts, each padded with a space on both sides. Text t starts at ``bounds[t]``."""

    points: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array, normalizer: Alphabet) -> Characters:
        """Decode and normalize texts. Null is treated as empty, and invalid UTF-8 is decoded as U+FFFD."""
        padded = [
            f" {(text.as_py() or b'').decode(errors='replace')} "
            for text in texts.cast(pa.large_binary())
        ]
        joined = "".join(padded)
        code_points = np.empty(len(joined), np.uint32)
        for chunk in iter_chunks(len(joined)):
            code_points[chunk] = _to_code_points(joined[chunk], normalizer)
        return Characters(code_points, np.cumsum([0, *map(len, padded)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> Words:
        """Split the texts into words on spaces."""
        is_word_char = self.points != _SPACE
        word_boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        bounds = starts.searchsorted(self.bounds)
        text_idx = np.arange(len(self)).repeat(np.diff(bounds))
        hashes = np.empty(len(starts), np.uint64)
        for chunk in iter_chunks(len(starts)):
            hashes[chunk] = self.hashes(starts[chunk], ends[chunk])
        text_starts = self.bounds[text_idx] + 1
        starts -= text_starts
        ends -= text_starts
        return Words(hashes, text_idx, starts, ends, bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the given spans of ``points``. The cost is proportional to the overall range they cover."""
        min_start = starts.min(initial=len(self.points))
        max_end = ends.max(initial=0)
        return hash_spans(
            self.points[min_start:max_end], starts - min_start, ends - min_start
        )

    def grams(self, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash of every character n-gram of each space-padded word, in chunks."""
        for chunk in iter_chunks(len(self.points)):
            code_points = self.points[chunk.start : chunk.stop + n - 1]
            num_ngrams = max(len(code_points) - n + 1, 0)
            is_word_char = code_points != _SPACE
            is_valid = (
                is_word_char[:num_ngrams] | is_word_char[n - 1 :]
                if n < 3
                else np.ones(num_ngrams, bool)
            )
            hashes = np.full(num_ngrams, n, np.uint64)
            for offset in range(n):
                hashes *= HASH_BASE
                hashes += code_points[offset : offset + num_ngrams]
                if 0 < offset < n - 1:
                    is_valid &= is_word_char[offset : offset + num_ngrams]
            valid_starts = is_valid.nonzero()[0]
            text_idx = np.arange(len(self)).repeat(
                np.diff(valid_starts.searchsorted(self.bounds - chunk.start))
            )
            yield text_idx, mix_hash_bits(hashes[valid_starts])


def _to_code_points(text: str, normalizer: Alphabet) -> np.ndarray:
    """Convert text to normalized code points, calling ``normalizer`` once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup_table = np.bincount(code_points).astype(np.uint32)
    distinct_points = lookup_table.nonzero()[0]
    lookup_table[distinct_points] = [
        ord(normalizer(chr(code_point))) for code_point in distinct_points.tolist()
    ]
    return lookup_table.take(code_points)
