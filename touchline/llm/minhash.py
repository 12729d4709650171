"""One-permutation MinHash document fingerprints, built from native column expressions.

Each shingle is hashed once. The high bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, 2012). Empty bins are filled from non-empty ones by optimal densification
(Shrivastava, 2017). Only a few low-order bits per bin are stored, and the similarity estimate
is corrected for random collisions (Li and König, 2010). No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.corpus import bind

_HASH_BITS = 63
_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_PROBES = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bins`` values of ``bits`` bits. Fingerprints are comparable only if all settings match."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.bins * self.bits < _WORD_BITS
        ):
            raise ValueError(
                "bins and bits must be powers of two, with bits at most 16 and at least 32 bits in all"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as ``bins * bits / 4`` lowercase hex digits.

        Case and whitespace are normalized. A text with fewer than ``shingle_words`` words is a single
        shingle, so null, empty and blank texts share a fingerprint distinct from all other texts.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0
        )
        hashes = bind(words, self._shingle_hashes)
        return bind(
            bind(bind(bind(hashes, self._minima), self._binned), self._densified),
            self._packed,
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))
        shifts = range(1, self.bits)

        def parse_word(fingerprint: Column, index: Column) -> Column:
            return F.conv(
                F.substring(fingerprint, index * _WORD_DIGITS + 1, _WORD_DIGITS), 16, 10
            ).cast("long")

        def count_mismatches(xor_bits: Column) -> Column:
            folded_bits = reduce(
                lambda acc, shift: acc.bitwiseOR(F.shiftright(xor_bits, shift)),
                shifts,
                xor_bits,
            )
            return F.bit_count(folded_bits.bitwiseAND(low_bit_mask))

        mismatched_bins = F.aggregate(
            _index_sequence(self.bins * self.bits // _WORD_BITS),
            F.lit(0),
            lambda acc, i: acc
            + bind(
                parse_word(left, i).bitwiseXOR(parse_word(right, i)), count_mismatches
            ),
        )
        estimate = 1 - mismatched_bins / (self.bins * (1 - 0.5**self.bits))
        return bind(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _bin(self, hash_value: Column) -> Column:
        return F.shiftright(hash_value, _HASH_BITS - self.bins.bit_length() + 1).cast(
            "int"
        )

    def _shingle_hashes(self, words: Column) -> Column:
        """Return the shingle hashes in ascending order, which also sorts them by bin."""

        def hash_shingle(start: Column) -> Column:
            shingle = F.slice(words, start, self.shingle_words)
            return F.shiftrightunsigned(
                F.xxhash64(F.lit(self.seed), shingle), 64 - _HASH_BITS
            )

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        )
        return F.sort_array(F.transform(starts, hash_shingle))

    def _minima(self, hashes: Column) -> Column:
        return F.filter(
            hashes,
            lambda value, i: (i == 0)
            | (self._bin(value) != self._bin(F.get(hashes, i - 1))),
        )

    def _binned(self, minima: Column) -> Column:
        """Return a struct of ``minima`` and ``by_bin``. Empty bins in ``by_bin`` are null, or omitted if trailing."""

        def pad_empty_bins(value: Column, i: Column) -> Column:
            num_empty = self._bin(value) - F.coalesce(
                self._bin(F.get(minima, i - 1)) + 1, F.lit(0)
            )
            return F.concat(
                F.array_repeat(F.lit(None).cast("long"), num_empty), F.array(value)
            )

        return F.struct(
            minima.alias("minima"),
            F.flatten(F.transform(minima, pad_empty_bins)).alias("by_bin"),
        )

    def _densified(self, binned: Column) -> Column:
        """Fill each empty bin using a bin-specific probe sequence that is the same for all texts."""
        by_bin = binned["by_bin"]

        def fill_bin(index: Column) -> Column:
            probes = [
                F.get(by_bin, F.pmod(F.hash(index, F.lit(attempt)), self.bins))
                for attempt in range(_PROBES)
            ]
            # If every probe misses, fall back to a permutation of all bins. Few are non-empty, so rank only those.
            ranked = F.transform(
                binned["minima"],
                lambda minimum: F.struct(
                    F.xxhash64(index, self._bin(minimum)).alias("turn"),
                    minimum.alias("least"),
                ),
            )
            donor_hash = F.coalesce(*probes, F.array_min(ranked)["least"])
            # Rehash so that a random low-bit collision does not repeat in every bin with the same donor.
            return F.coalesce(F.get(by_bin, index), F.xxhash64(donor_hash, index))

        return F.transform(_index_sequence(self.bins), fill_bin)

    def _packed(self, values: Column) -> Column:
        per_word = _WORD_BITS // self.bits

        def append_bits(word: Column, value: Column) -> Column:
            return F.shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        def encode_word(index: Column) -> Column:
            word = F.aggregate(
                F.slice(values, index * per_word + 1, per_word),
                F.lit(0).cast("long"),
                append_bits,
            )
            return F.lpad(F.hex(word), _WORD_DIGITS, "0")

        return F.lower(
            F.array_join(
                F.transform(_index_sequence(self.bins // per_word), encode_word), ""
            )
        )


def _index_sequence(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))
