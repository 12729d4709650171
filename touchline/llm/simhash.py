"""Near-duplicate detection using SimHash with deletion-variant signatures.

Fingerprints are split into only ``d // 2 + 1`` segments, so any two within Hamming distance d have
a segment that differs in at most one bit. Each distinct segment value is indexed once per bit, with
that bit as a wildcard. An equi-join on these variants finds values that differ by one bit. A variant
matches at most two values, so the join has no skew or row explosion. Fingerprints with equal or
neighbouring values are then compared in tiles of bounded size, and each task emits only a spanning
forest of the verified edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import batch_by_size, concat_ranges
from touchline.llm.components import EDGE_SCHEMA, find_component_roots, contract_edges
from touchline.llm.corpus import pack_rows, row_key, written
from touchline.operators.joins import lookup
from touchline.operators.ranking import top_k_per_group

_BITS = 64
_MAX_SHINGLES_PER_BATCH = 1 << 15
_MAX_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimHash:
    """SimHash over ``shingle_words``-word shingles, matching fingerprints within Hamming distance ``max_distance``.

    ``tile_size`` is the approximate maximum number of fingerprints per tile. It does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    tile_size: int = 256

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint: a long with the bits that are set in over half of all XXH64 shingle hashes.

        ASCII letters are lowercased, and words are split on ASCII whitespace. Every occurrence of a
        shingle counts. A text with too few words forms a single shingle; null, empty and blank texts
        have fingerprint 0.
        """

        @F.arrow_udf("long")
        def simhash(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.frombuffer(
                    b"".join(self._majority(text.as_py() or b"") for text in texts),
                    np.int64,
                )
            )

        return simhash(text.cast("binary"))

    def classes(self, documents: DataFrame) -> DataFrame:
        """Assign each row to a connected component of near-duplicates.

        Returns ``key``, ``doc_id``, ``fingerprint``, ``component_id`` and a ``represents`` flag that
        marks the component's representative. The component ID is its smallest ``doc_id``, nulls
        last. Rows that share a ``doc_id`` are matched independently on their own texts.
        """
        fingerprints_df = written(
            documents.select(
                row_key().alias("key"),
                self.fingerprint(F.col("text")).alias("fingerprint"),
            )
        )
        roots_df = find_component_roots(self.links(fingerprints_df)).withColumnRenamed(
            "node", "fingerprint"
        )
        components_df = fingerprints_df.join(
            roots_df, "fingerprint", "left"
        ).withColumn("root", F.coalesce("root", "fingerprint"))
        representatives_df = components_df.groupBy("root").agg(
            F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("first")
        )
        return lookup(components_df, representatives_df, ["root"]).selectExpr(
            "key",
            "key.doc_id",
            "fingerprint",
            "first.doc_id AS component_id",
            "key = first AS represents",
        )

    def deduplicated(self, documents: DataFrame) -> DataFrame:
        """Return one unmodified row per component: a single copy of the row with the smallest ``doc_id``."""
        representative_keys_df = (
            self.classes(documents).filter("represents").select("key").distinct()
        )
        distinct_df = top_k_per_group(
            pack_rows(documents, row_key()), ["key"], ["key"], 1
        )
        return distinct_df.join(representative_keys_df, "key").select("row.*")

    def links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return ``fingerprint`` edges with the same connected components as the full near-duplicate graph."""
        num_segments = min(self.max_distance // 2 + 1, _BITS)
        bit_ranges = list(
            pairwise(_BITS * i // num_segments for i in range(num_segments + 1))
        )
        segments = F.array(
            *(
                _extract_bits(F.col("fingerprint"), low, high)
                for low, high in bit_ranges
            )
        )
        members_df = fingerprints_df.select("fingerprint").distinct()
        members_df = members_df.select(
            "fingerprint", F.posexplode(segments).alias("segment", "value")
        )
        values_df = members_df.groupBy("segment", "value").agg(
            F.count("*").alias("members")
        )
        values_df = written(
            values_df.withColumn("tiles", F.ceil(F.col("members") / self.tile_size))
        )
        # Use sort-merge joins: values and tiles grow with the corpus and are far larger as hash tables than on disk.
        tiles_df = written(
            members_df.join(values_df.hint("merge"), ["segment", "value"])
            .groupBy(
                "segment",
                "value",
                F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"),
            )
            .agg(F.collect_list("fingerprint").alias("some"))
        ).hint("merge")

        self_pairs_df = values_df.filter("members > 1").select(
            "segment", "value", "tiles", "value", "tiles"
        )
        value_pairs_df = _find_one_bit_neighbours(
            values_df, [high - low for low, high in bit_ranges]
        ).union(self_pairs_df)
        # The first join distributes a skewed value's tiles across tasks before each is paired with all the others.
        tile_pairs_df = (
            value_pairs_df.withColumn(
                "tile", F.explode(F.expr("sequence(0, tiles - 1)"))
            )
            .join(tiles_df, ["segment", "value", "tile"])
            .withColumn(
                "other_tile",
                F.explode(
                    F.expr("sequence(IF(value = other, tile, 0), other_tiles - 1)")
                ),
            )
            .join(
                tiles_df.toDF("segment", "other", "other_tile", "others"),
                ["segment", "other", "other_tile"],
            )
        )
        forests_df = tile_pairs_df.select("some", "others").mapInArrow(
            lambda batches: contract_edges(self._verified(batches)), EDGE_SCHEMA
        )
        # Materialize: a retried task may emit a different spanning forest, and output from two attempts must not mix.
        return written(forests_df)

    def _majority(self, text: bytes) -> bytes:
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        bit_counts = np.zeros(_BITS, int)
        for start in range(0, len(hashes), _MAX_SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _MAX_SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def _verified(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the fingerprint pairs within ``max_distance`` from the cross product of each tile pair."""
        for batch in batches:
            left_sizes, right_sizes = (
                pc.list_value_length(tiles).to_numpy().astype(int)
                for tiles in batch.columns
            )
            for chunk in batch_by_size(left_sizes * right_sizes, _MAX_PAIRS_PER_BATCH):
                left, right = (
                    tiles[chunk].flatten().to_numpy() for tiles in batch.columns
                )
                pair_counts = right_sizes[chunk].repeat(left_sizes[chunk])
                right_starts = (
                    right_sizes[chunk].cumsum() - right_sizes[chunk]
                ).repeat(left_sizes[chunk])
                left = left.repeat(pair_counts)
                right = right[concat_ranges(right_starts, pair_counts)]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64))
                    <= self.max_distance
                )
                yield left[is_match], right[is_match]


def _extract_bits(fingerprint: Column, low: int, high: int) -> Column:
    """Extract bits ``low`` through ``high - 1``."""
    return F.shiftrightunsigned(
        F.shiftleft(fingerprint, _BITS - high), _BITS - high + low
    )


def _find_one_bit_neighbours(values: DataFrame, segment_widths: list[int]) -> DataFrame:
    """Return ``segment``, ``value``, ``tiles``, ``other`` and ``other_tiles`` for values that differ by one bit."""
    wildcards = F.sequence(F.lit(0), F.get(F.lit(segment_widths), "segment") - 1)
    variants_df = values.withColumn("wildcard", F.explode(wildcards)).selectExpr(
        "segment",
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS variant",
        "bit_get(value, wildcard) AS bit",
        "tiles",
    )
    bit_unset_df, bit_set_df = (
        variants_df.filter(F.col("bit") == bit).drop("bit") for bit in (0, 1)
    )
    # Force a sort-merge join: Spark uses the pre-explode size estimate and would broadcast far above its threshold.
    right_df = bit_set_df.withColumnRenamed("tiles", "other_tiles").hint("merge")
    joined_df = bit_unset_df.join(right_df, ["variant", "wildcard", "segment"])
    return joined_df.selectExpr(
        "segment",
        "variant AS value",
        "tiles",
        "variant | shiftleft(1L, wildcard) AS other",
        "other_tiles",
    )
