"""Detect benchmark items in training documents, including edited or paraphrased copies.

The word n-grams of the items serve as seeds. Joining them with a document's n-grams yields
candidate passages, and Smith-Waterman alignment scores each candidate against its item.

The corpus is never shuffled: the items are shipped to its tasks in blocks of bounded size. Each
block costs one corpus scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.alignment import MATCH, SequenceSpans, find_best_local_alignments
from touchline.llm.arrays import (
    batch_by_size,
    join_hashes,
    concat_ranges,
    find_runs,
    merge_spans,
)
from touchline.llm.corpus import (
    broadcast_if_small,
    pack_rows,
    row_key,
    text_or_empty,
    written,
)
from touchline.llm.text import Characters, Words, letters_and_digits, iter_slices
from touchline.operators.joins import union_by_name
from touchline.operators.sequences import sums_before

_MAX_HITS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection thresholds. Words are case-insensitive runs of letters and digits.

    A passage leaks an item if it scores at least as high as a verbatim copy of ``min_share`` of the
    item. That threshold is clamped between ``min_words`` and ``sure_words`` words, and capped at the
    item's length. Items with fewer than ``seed_words`` words are too short to detect.

    All of an item's n-grams of ``seed_words`` words are seeds, however many documents or items contain
    them, and every passage with at least ``min_seeds`` of them is aligned.

    N-grams found in more than ``rare_count`` benchmark items are not distinctive of an item, unless it has
    no rarer ones. They count as a template, such as an instruction, if they cover less than ``min_share`` of
    the item and fewer than ``template_words`` words. A template alone is not a leak: a passage matched
    only through it must reach the smaller of these two limits. Longer shared text, such as a
    reading passage, uses the normal threshold.
    """

    seed_words: int = 3
    min_seeds: int = 2
    rare_count: int = 10
    min_share: float = 0.4
    min_words: int = 8
    sure_words: int = 13
    block_bytes: int = 8 << 20
    template_words: int = 26


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the row ``key``, ``item_id``, ``score``, ``start`` and ``end`` of every leaking passage.

    The alignment score is normalized by that of a verbatim copy. Positions are zero-based code point
    offsets, end-exclusive. Null texts match nothing. Items are deduplicated by text, keeping the lowest ``item_id``.
    """
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    items = benchmark.groupBy(text_or_empty().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    sized_items = items.withColumns(
        {"bytes": F.octet_length("text") + 1, "digest": F.xxhash64("text")}
    )
    item_blocks = written(
        sums_before(sized_items, [], ["digest"], {"offset": "bytes"}).withColumn(
            "block", F.expr(f"offset div {settings.block_bytes}")
        )
    )
    key_type = texts.schema["key"].dataType.simpleString()
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"key {key_type}, item_id {id_type}, score double, start long, end long"
    results = [documents.sparkSession.createDataFrame([], schema).limit(0)]
    common_ngrams = written(_find_common_ngrams(item_blocks, settings))
    for (block,) in item_blocks.select("block").distinct().collect():
        block_items, block_ngrams = (
            df.filter(F.col("block") == block).toArrow()
            for df in (item_blocks, common_ngrams)
        )
        index = _SeedIndex.of(block_items.sort_by("digest"), block_ngrams, settings)
        results.append(written(texts.mapInArrow(index.align, schema)))
    return union_by_name(results)


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Report each row's ``doc_id``, ``contaminated`` flag, ``n_items`` leaked and best :func:`find_leaks` match.

    Clean rows have score 0 and a null item. Ties are broken by earliest passage, then lowest item id.
    """
    best_match = F.min(
        F.struct((-F.col("score")).alias("loss"), "start", "item_id", "end", "score")
    )
    leak_summary = (
        find_leaks(documents, benchmark, settings)
        .groupBy("key")
        .agg(
            best_match.alias("best"),
            F.count_distinct(F.struct("item_id")).alias("n_items"),
        )
    )
    return (
        documents.select(row_key().alias("key"))
        .join(leak_summary, "key", "left")
        .select(
            "key.doc_id",
            F.isnotnull("best").alias("contaminated"),
            F.zeroifnull("best.score").alias("score"),
            F.zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            F.col("best.start").alias("span_start"),
            F.col("best.end").alias("span_end"),
        )
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Each row is checked on its own text, regardless of its id."""
    contaminated_keys = broadcast_if_small(
        find_leaks(documents, benchmark, settings).select("key").distinct()
    )
    return (
        pack_rows(documents, row_key())
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _words(texts: pa.Array) -> Words:
    return Characters.of(texts, letters_and_digits).words()


def _find_first_ngram_occurrences(
    words: Words, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offset and hash of each n-gram's first occurrence in each text, sorted by hash."""
    starts, hashes = words.grams(length)
    order = hashes.argsort(kind="stable")
    distinct = order[
        find_runs(hashes[order] + words.owners[starts[order]].astype(np.uint64))[0]
    ]
    return starts[distinct], hashes[distinct]


def _find_common_ngrams(item_blocks: DataFrame, settings: LeakSettings) -> DataFrame:
    """Return, per ``block``, each ``gram`` found in more than ``rare_count`` ``items`` across the whole benchmark."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                words = _words(batch["text"][chunk])
                starts, hashes = _find_first_ngram_occurrences(
                    words, settings.seed_words
                )
                blocks = batch["block"][chunk].take(words.owners[starts])
                yield pa.record_batch({"block": blocks, "gram": hashes.view(np.int64)})

    return (
        item_blocks.select("block", "text")
        .mapInArrow(extract_ngrams, "block long, gram long")
        .groupBy("block", "gram")
        .count()
        .select(
            "block",
            "gram",
            F.sum("count").over(Window.partitionBy("gram")).alias("items"),
        )
        .filter(F.col("items") > settings.rare_count)
    )


@dataclass(frozen=True)
class _SeedIndex:
    """Seed index for one block of items.

    ``hashes`` holds the sorted seed hashes, ``first_words`` their word offsets, and ``own`` whether
    each seed is distinctive of its item.
    """

    settings: LeakSettings
    item_ids: pa.Array
    words: Words
    hashes: np.ndarray
    first_words: np.ndarray
    own: np.ndarray

    @staticmethod
    def of(
        items: pa.Table, common_ngrams: pa.Table, settings: LeakSettings
    ) -> _SeedIndex:
        """Build the index for a block from its items and its rows of :func:`_find_common_ngrams`."""
        words = _words(items["text"])
        starts, hashes = _find_first_ngram_occurrences(words, settings.seed_words)
        ngram_indices, seeds = join_hashes(
            common_ngrams["gram"].to_numpy().view(np.uint64), hashes
        )
        frequencies = np.zeros(len(hashes), int)
        frequencies[seeds] = common_ngrams["items"].to_numpy()[ngram_indices]
        min_frequencies = np.full(len(items), frequencies.max(initial=0))
        np.minimum.at(min_frequencies, words.owners[starts], frequencies)
        is_distinctive = frequencies == min_frequencies[words.owners[starts]]
        return _SeedIndex(
            settings,
            items["item_id"].combine_chunks(),
            words,
            hashes,
            starts,
            is_distinctive,
        )

    def align(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align batches of ``key`` and ``text`` against the indexed items and yield :func:`find_leaks` rows."""
        patterns = SequenceSpans(
            self.words.hashes, self.words.bounds[:-1], np.diff(self.words.bounds)
        )
        thresholds, template_thresholds = self._bars(patterns.lengths)
        min_hits = np.minimum(
            self._per_item(self.first_words[self.own]), self.settings.min_seeds
        )
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                words = _words(batch["text"][chunk])
                for positions, seeds in self._hits(words):
                    items, passages, is_distinctive = self._seeded_passages(
                        words, positions, seeds, patterns, min_hits
                    )
                    scores, starts, ends = find_best_local_alignments(
                        patterns.pick(items), passages
                    )
                    is_leak = scores >= np.where(
                        is_distinctive, thresholds[items], template_thresholds[items]
                    )
                    first = (passages.starts + starts)[is_leak]
                    last = (passages.starts + ends - 1)[is_leak]
                    yield pa.record_batch(
                        {
                            "key": batch["key"][chunk].take(words.owners[first]),
                            "item_id": self.item_ids.take(items[is_leak]),
                            "score": scores[is_leak]
                            / (MATCH * patterns.lengths[items[is_leak]]),
                            "start": words.starts[first],
                            "end": words.ends[last],
                        }
                    )

    def _per_item(self, word_indices: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.words.owners[word_indices], minlength=len(self.item_ids)
        )

    def _bars(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's score thresholds for passages with and without enough distinctive seeds."""
        share_words = lengths * self.settings.min_share
        thresholds = np.minimum(
            np.clip(share_words, self.settings.min_words, self.settings.sure_words),
            lengths,
        )
        is_common = np.zeros(len(self.words.hashes), bool)
        for offset in range(self.settings.seed_words):
            is_common[self.first_words[~self.own] + offset] = True
        template_limits = np.minimum(share_words, self.settings.template_words)
        is_template = self._per_item(np.flatnonzero(is_common)) < template_limits
        return MATCH * thresholds, MATCH * np.where(
            is_template, np.maximum(thresholds, template_limits), thresholds
        )

    def _hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word position and seed index of every hit, batched by item since one n-gram can match many items."""
        positions, hashes = words.grams(self.settings.seed_words)
        order = hashes.argsort()
        run_starts, counts = find_runs(hashes[order])
        ngram_indices, seeds = join_hashes(hashes[order[run_starts]], self.hashes)
        by_item = self.first_words[seeds].argsort()
        run_starts = run_starts[ngram_indices[by_item]]
        counts = counts[ngram_indices[by_item]]
        seeds = seeds[by_item]
        item_starts, item_sizes = find_runs(self.words.owners[self.first_words[seeds]])
        for item_batch in batch_by_size(
            np.add.reduceat(counts, item_starts), _MAX_HITS_PER_BATCH
        ):
            indices = concat_ranges(item_starts[item_batch], item_sizes[item_batch])
            yield positions[
                order[concat_ranges(run_starts[indices], counts[indices])]
            ], seeds[indices].repeat(counts[indices])

    def _seeded_passages(
        self,
        words: Words,
        positions: np.ndarray,
        seeds: np.ndarray,
        patterns: SequenceSpans,
        min_hits: np.ndarray,
    ) -> tuple[np.ndarray, SequenceSpans, np.ndarray]:
        """Return item indices, candidate passages with enough seed hits, and whether distinctive seeds alone suffice.

        A passage is the item's expected span, padded by half its length on each side.
        """
        texts = words.owners[positions]
        items = self.words.owners[self.first_words[seeds]]
        expected_starts = positions - (self.first_words[seeds] - patterns.starts[items])
        lengths = patterns.lengths[items]
        starts = np.maximum(expected_starts - lengths // 2, words.bounds[texts])
        ends = np.minimum(
            expected_starts + lengths + lengths // 2, words.bounds[texts + 1]
        )
        # Offset each item into a disjoint range. Ends are inclusive so that spans in adjacent texts do not merge.
        stride = len(words.hashes) + 1
        span_starts, span_ends = merge_spans(
            items * stride + starts, items * stride + ends - 1
        )
        span_indices = span_ends.searchsorted(items * stride + positions)
        is_candidate, is_distinctive = (
            np.bincount(hits, minlength=len(span_ends))
            >= min_hits[span_starts // stride]
            for hits in (span_indices, span_indices[self.own[seeds]])
        )
        passages = SequenceSpans(
            words.hashes,
            span_starts[is_candidate] % stride,
            (span_ends - span_starts + 1)[is_candidate],
        )
        return (
            span_starts[is_candidate] // stride,
            passages,
            is_distinctive[is_candidate],
        )
