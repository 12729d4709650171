"""Detect toxic passages as maximal-scoring segments of a text's words.

Each word is scored by its log-odds of occurring in toxic versus clean text, smoothed with a Dirichlet
prior. A single linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999). The top scores
in clean text follow an extreme-value distribution (Karlin and Altschul, 1990), which gives the number
of such segments expected by chance for a given text length. A short insult is therefore detectable
in a long text, and length alone does not make a text look toxic. The theory assumes that words are
independent, which they are not, so the scale and location are calibrated on the labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    KeyCounts,
    join_hashes,
    merge_counts,
    find_runs,
    mix_hash_bits,
    count_keys,
)
from touchline.llm.corpus import (
    get_binary_labels,
    broadcast_if_small,
    row_key,
    text_or_empty,
    written,
)
from touchline.llm.text import (
    Characters,
    Words,
    letters_and_digits,
    iter_chunks,
    iter_slices,
)

TOXICITY_THRESHOLD = 0.7

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_FINDINGS_SCHEMA = "surprise double, passages array<struct<start: long, end: long, log_odds: double, e_value: double>>"
# Above this surprise (negative log E-value), a text is toxic under any calibration.
_CERTAINTY_LIMIT = 50
# A term ID uses the high bits of a hash, leaving the low bits for the text's index within its slice.
_TEXT_INDEX_BITS = 13
_SHINGLE_WORDS = 5
_BANDS = 8
_NEAR_DUPLICATE_THRESHOLD = 0.8
# Number of join key salts, to avoid skew when comparing against a heavily duplicated text.
_SALTS = 64
_NEWTON_STEPS = 200


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for lexicon training and calibration.

    A word's terms are the word itself and its prefixes of ``shortest_stem`` to ``longest_stem`` characters,
    which cover inflections not seen in training. A term is added to the lexicon if it occurs in at least
    ``min_texts`` toxic texts, at significantly more than ``min_odds`` times its rate in clean texts. It must also
    account for ``min_share`` of the terms in toxic texts, which caps the lexicon at ``1 / min_share`` entries.
    The Dirichlet prior is a pseudocount of 0.5 per entry plus ``prior_words`` words from the pooled distribution.
    ``label_noise`` is the fraction of labels that calibration assumes are wrong; it must be between 0 and 0.5.
    """

    shortest_stem: int = 4
    longest_stem: int = 9
    min_texts: int = 2
    min_odds: float = 3.0
    min_share: float = 1e-6
    prior_words: float = 100.0
    label_noise: float = 0.01


@dataclass(frozen=True)
class _Lexicon:
    """Sorted ``terms`` and their entry indices. Entries are numbered in descending order of significance."""

    settings: ToxicitySettings
    terms: np.ndarray
    entries: np.ndarray

    def look_up(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Return the words and each word's most significant entry. Out-of-vocabulary words share the last entry."""
        characters = Characters.of(texts, letters_and_digits)
        words = characters.words()
        entries = np.full(len(words.hashes), len(self.terms))
        for word_idx, terms in _extract_terms(characters, words, self.settings):
            term_idx, lexicon_idx = join_hashes(terms, self.terms)
            np.minimum.at(entries, word_idx[term_idx], self.entries[lexicon_idx])
        return words, entries


@dataclass(frozen=True)
class _SegmentSearch:
    """Log-odds per lexicon entry and the Karlin-Altschul K, the per-word rate of chance high-scoring segments."""

    lexicon: _Lexicon
    log_odds: np.ndarray
    chance_rate: float

    def findings(self, text: Column) -> Column:
        """Return a struct of ``passages`` and their joint ``surprise`` (negative log E-value)."""

        @F.arrow_udf(_FINDINGS_SCHEMA)
        def toxic_segments(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._search(texts[row_slice]) for row_slice in iter_slices(texts)]
            )

        return toxic_segments(text.cast("string"))

    def _search(self, texts: pa.Array) -> pa.Array:
        words, entries = self.lexicon.look_up(texts)
        scores = self.log_odds[entries]
        thresholds = np.log1p(self.chance_rate * np.diff(words.bounds))
        surprises = -thresholds
        passages: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx in np.unique(words.owners[scores > 0]).tolist():
            word_slice = slice(words.bounds[text_idx], words.bounds[text_idx + 1])
            segments = find_maximal_segments(scores[word_slice])
            passages[text_idx] = [
                (
                    words.starts[word_slice][first],
                    words.ends[word_slice][last],
                    score,
                    math.exp(thresholds[text_idx] - score),
                )
                for first, last, score in segments
                if score > thresholds[text_idx]
            ]
            surprises[text_idx] = -joint_log_e_value(
                [score - thresholds[text_idx] for _, _, score in segments]
            )
        return pa.StructArray.from_arrays(
            [surprises, pa.array(passages, pa.list_(_PASSAGE_TYPE))],
            ["surprise", "passages"],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A segment search and a linear calibration that maps its surprise to the log-odds that a text is toxic."""

    search: _SegmentSearch
    scale: float
    location: float

    @staticmethod
    def learn(
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train on all documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Null and conflicting labels are ignored. Exact and near-duplicates under different IDs count once;
        otherwise the harmless words in a heavily duplicated insult would be learned too. Near-duplicates
        have the same label and a Jaccard similarity of at least 0.8 over five-word shingles. If either
        class has no examples, the lexicon is empty and no text is classified as toxic.
        """
        examples_df = _build_training_examples(
            documents, get_binary_labels(labels, "toxic")
        )
        lexicon = _learn_lexicon(examples_df, settings)
        counts = _count_lexicon_entries(examples_df, lexicon)
        smoothed = (
            counts
            + 0.5
            + settings.prior_words * counts.sum(axis=0) / max(counts.sum(), 1)
        )
        clean_probs, toxic_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
        log_odds = np.log(toxic_probs / clean_probs)
        # For log-odds scores the distribution's scale is 1. K has a closed form when negative scores are
        # constant and positive scores are rare.
        search = _SegmentSearch(
            lexicon,
            log_odds,
            (clean_probs @ log_odds) ** 2 / max(toxic_probs @ log_odds, 1e-12),
        )
        return ToxicityModel(
            search,
            *_fit_calibration(
                _build_surprise_histogram(examples_df, search), settings.label_noise
            ),
        )

    def assess(self, text: Column) -> Column:
        """Return a struct of ``score`` (0 to 1) and ``passages`` for each full text.

        A passage is a maximal segment expected less than once by chance, i.e. with an ``e_value``
        below 1. ``start`` and ``end`` are zero-based code point offsets, end exclusive. The score increases
        with the passages' joint surprise. Null and empty texts have no passages and score at most 0.5.
        """
        findings = self.search.findings(text)
        score = 1 / (1 + F.exp(-self.scale * findings["surprise"] - self.location))
        return F.struct(score.alias("score"), findings["passages"].alias("passages"))


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of each maximal-scoring segment, in order. Runs in linear time."""
    prefix_sums = scores.cumsum()
    positive_idx = np.flatnonzero(scores > 0)
    # Each candidate holds its first and last index, the prefix sums before and after it, and the stack
    # index of the nearest earlier candidate with a lower starting sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for last, end_sum, score in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        scores[positive_idx].tolist(),
    ):
        first, start_sum, lower_idx = last, end_sum - score, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= start_sum:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= end_sum:
                break
            merge_idx = lower_idx
            first, _, start_sum, _, lower_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, start_sum, end_sum, lower_idx))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


def joint_log_e_value(margins: Sequence[float]) -> float:
    """Return the joint log E-value of the top-scoring segments.

    A margin is a segment's score minus the score expected once by chance. Positive margins are
    exponentially distributed, so the E-value of r of them summing to at least t is
    ``exp(-t) * sum(t ** j / j! for j < r) / r!``. The r with the smallest E-value is used.
    """
    top_margin, *other_margins = sorted(margins, reverse=True)
    total, min_log_e_value = top_margin, -top_margin
    for count, margin in enumerate(other_margins, 2):
        if margin <= 0 or math.exp(min_log_e_value) == 0:
            break
        total += margin
        log_series = np.logaddexp.reduce(
            [j * math.log(total) - math.lgamma(j + 1) for j in range(count)]
        )
        min_log_e_value = min(
            min_log_e_value, log_series - total - math.lgamma(count + 1)
        )
    return min_log_e_value


def _extract_terms(
    characters: Characters, words: Words, settings: ToxicitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word index and hash of every term, in chunks."""
    stem_lengths = range(settings.shortest_stem, settings.longest_stem + 1)
    for chunk in iter_chunks(len(words.hashes)):
        word_lengths = words.ends[chunk] - words.starts[chunk]
        eligible_idx = [
            np.flatnonzero(word_lengths >= length) for length in stem_lengths
        ]
        word_idx = chunk.start + np.concatenate(
            [np.arange(len(word_lengths)), *eligible_idx]
        )
        # A whole word includes its trailing space to distinguish it from a stem.
        term_lengths = np.concatenate(
            [
                word_lengths + 1,
                *(
                    np.full(len(idx), length)
                    for idx, length in zip(eligible_idx, stem_lengths)
                ),
            ]
        )
        starts = characters.bounds[words.owners[word_idx]] + 1 + words.starts[word_idx]
        yield word_idx, (
            characters.hashes(starts, starts + term_lengths) >> _TEXT_INDEX_BITS
        ).view(np.int64)


def _count_terms(texts: pa.Array, settings: ToxicitySettings) -> KeyCounts:
    """Count term occurrences by packed (term, text index) key."""
    characters = Characters.of(texts, letters_and_digits)
    words = characters.words()
    term_chunks = _extract_terms(characters, words, settings)
    return merge_counts(
        count_keys(terms << _TEXT_INDEX_BITS | words.owners[word_idx])
        for word_idx, terms in term_chunks
    )


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``label`` and ``text`` of labelled documents, dropping exact and near-duplicates of earlier ones."""
    labelled_df = (
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast_if_small(labels), "doc_id")
        .select(row_key().alias("key"), "label", "text")
    )
    bands_udf = F.arrow_udf(_shingle_bands, "array<long>")
    distinct_df = written(
        labelled_df.select("key", "label", bands_udf("text").alias("bands"))
        .groupBy("label", "key.digest", "bands")
        .agg(F.min("key").alias("key"))
    )
    deduped_keys_df = broadcast_if_small(
        distinct_df.select("key").join(
            _find_near_duplicates(labelled_df, distinct_df), "key", "left_anti"
        )
    )
    return written(labelled_df.join(deduped_keys_df, "key").drop("key"))


def _find_near_duplicates(texts: DataFrame, bands_df: DataFrame) -> DataFrame:
    """Return the ``key`` of each text that is a near-duplicate of the first text in one of its LSH buckets."""
    members_df = bands_df.select(
        "key", "label", F.posexplode("bands").alias("band", "value")
    )
    buckets_df = members_df.groupBy("label", "band", "value").agg(
        F.min("key").alias("first"), F.count("*").alias("size")
    )
    pairs_df = written(
        members_df.join(buckets_df.filter("size > 1"), ["label", "band", "value"])
        .filter(F.col("key") != F.col("first"))
        .select("key", "first", F.pmod(F.xxhash64("key"), F.lit(_SALTS)).alias("salt"))
        .distinct()
    )
    candidate_keys_df = broadcast_if_small(
        pairs_df.select(F.explode(F.array("key", "first")).alias("key")).distinct()
    )
    candidates_df = written(
        texts.join(candidate_keys_df, "key").select("key", "text").distinct()
    ).hint("merge")
    representatives_df = candidates_df.toDF("first", "first_text").join(
        pairs_df.select("first", "salt").distinct(), "first"
    )
    similarity_udf = F.arrow_udf(_shingle_similarity, "double")
    return written(
        candidates_df.join(pairs_df, "key")
        .join(representatives_df.hint("merge"), ["first", "salt"])
        .filter(similarity_udf("text", "first_text") >= _NEAR_DUPLICATE_THRESHOLD)
        .select("key")
    )


def _shingle_similarity(texts: pa.Array, others: pa.Array) -> pa.Array:
    """Compute the exact Jaccard similarity between the shingle sets of each pair of texts."""
    pairs = zip(_shingle_sets(texts), _shingle_sets(others))
    return pa.array(
        (len(left & right) / len(left | right) for left, right in pairs), pa.float64()
    )


def _shingle_sets(texts: pa.Array) -> Iterator[set]:
    """Yield the shingle set of each text. A text with too few words is treated as a single shingle."""
    for row_slice in iter_slices(texts):
        words = Characters.of(texts[row_slice], letters_and_digits).words()
        shingle_starts, hashes = words.grams(_SHINGLE_WORDS)
        for word_range, shingle_range in zip(
            pairwise(words.bounds), pairwise(shingle_starts.searchsorted(words.bounds))
        ):
            yield set(hashes[slice(*shingle_range)].tolist()) or {
                words.hashes[slice(*word_range)].tobytes()
            }


def _shingle_bands(texts: pa.Array) -> pa.Array:
    """Compute ``_BANDS`` LSH bands per text, each a sum of two MinHashes. Near-duplicates almost always share one."""
    bands = np.zeros((len(texts), _BANDS), np.uint64)
    for row_slice in iter_slices(texts):
        words = Characters.of(texts[row_slice], letters_and_digits).words()
        shingle_starts, hashes = words.grams(_SHINGLE_WORDS)
        run_starts, _ = find_runs(words.owners[shingle_starts])
        for hash_idx in range(2 * _BANDS):
            hashes = mix_hash_bits(hashes)
            bands[row_slice][
                words.owners[shingle_starts[run_starts]], hash_idx // 2
            ] += np.minimum.reduceat(hashes, run_starts)
        in_short_text = np.diff(words.bounds)[words.owners] < _SHINGLE_WORDS
        np.add.at(
            bands[row_slice],
            words.owners[in_short_text],
            words.hashes[in_short_text, None],
        )
    return pa.FixedSizeListArray.from_arrays(bands.view(np.int64).ravel(), _BANDS).cast(
        pa.list_(pa.int64())
    )


def _learn_lexicon(examples_df: DataFrame, settings: ToxicitySettings) -> _Lexicon:
    """Select terms using a likelihood-ratio test whose threshold increases with the number of terms tested."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                keys, counts = _count_terms(batch["text"][row_slice], settings)
                terms = (keys.view(np.uint64) >> _TEXT_INDEX_BITS).view(np.int64)
                is_toxic = (
                    batch["label"][row_slice]
                    .to_numpy()[keys % (1 << _TEXT_INDEX_BITS)]
                    .astype(float)
                )
                # Use sublinear term frequency: a repeat within a text is weaker evidence than a use in another text.
                weights = 1 + np.log(counts)
                run_starts, _ = find_runs(terms)
                sums = (
                    np.add.reduceat(values, run_starts)
                    for values in (
                        weights * (1 - is_toxic),
                        weights * is_toxic,
                        is_toxic,
                    )
                )
                yield pa.record_batch(
                    [terms[run_starts], *sums], ["term", "clean", "toxic", "texts"]
                )

    counts_df = written(
        examples_df.mapInArrow(
            count_terms, "term long, clean double, toxic double, texts double"
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("clean", "toxic", "texts")))
    )
    num_terms, total_clean, total_toxic = counts_df.agg(
        F.count("*"), F.sum("clean"), F.sum("toxic")
    ).first()
    if not total_clean or not total_toxic:
        return _Lexicon(settings, np.zeros(0, int), np.zeros(0, int))
    expected = (
        settings.min_odds
        * total_toxic
        / (settings.min_odds * total_toxic + total_clean)
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    observed = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(observed / expected) + F.zeroifnull(
        clean * F.log((1 - observed) / (1 - expected))
    )
    selected_df = (
        counts_df.filter(
            (F.col("texts") >= settings.min_texts)
            & (toxic >= settings.min_share * total_toxic)
        )
        .withColumn("evidence", F.round(log_likelihood_ratio, 6))
        .filter((observed > expected) & (F.col("evidence") >= math.log(num_terms) / 2))
    )
    terms = (
        selected_df.toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])["term"]
        .to_numpy()
    )
    entries = terms.argsort()
    return _Lexicon(settings, terms[entries], entries)


def _count_lexicon_entries(examples_df: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    """Count the words mapped to each lexicon entry, separately for clean and toxic examples."""
    num_entries = len(lexicon.terms) + 1

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                words, entries = lexicon.look_up(batch["text"][row_slice])
                cells, counts = count_keys(
                    batch["label"][row_slice].to_numpy()[words.owners] * num_entries
                    + entries
                )
                yield pa.record_batch({"cell": cells, "count": counts})

    totals = (
        examples_df.mapInArrow(count_entries, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), 2 * num_entries
    ).reshape(2, num_entries)


def _build_surprise_histogram(
    examples_df: DataFrame, search: _SegmentSearch
) -> np.ndarray:
    """Build a histogram of the examples as (surprise, label, count) rows."""
    surprise = F.round(
        F.least(search.findings(F.col("text"))["surprise"], F.lit(_CERTAINTY_LIMIT)), 1
    )
    histogram_df = (
        examples_df.select(surprise.alias("surprise"), "label")
        .groupBy("surprise", "label")
        .count()
    )
    return np.array(sorted(histogram_df.collect())).reshape(-1, 3)


def _fit_calibration(histogram: np.ndarray, label_noise: float) -> tuple[float, float]:
    """Fit the scale and location by logistic regression on a surprise histogram.

    A Gaussian prior around the theoretical values regularizes the fit on small samples. Labels are
    treated as noisy; otherwise a few harmless texts mislabelled as toxic would flatten the slope.
    """
    surprises, labels, counts = histogram.T
    label_log_odds = (2 * labels - 1) * math.log(1 / label_noise - 1)
    features = np.column_stack([surprises, np.ones_like(surprises)])
    coefs = prior_mean = np.array(
        [1, math.log((counts @ labels + 1) / (counts @ (1 - labels) + 1))]
    )
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        posteriors = np.exp(-np.logaddexp(0, -features @ coefs - label_log_odds))
        gradient = features.T @ (counts * (probs - posteriors)) + coefs - prior_mean
        step = np.linalg.solve(
            features.T * (counts * probs * (1 - probs)) @ features + np.eye(2), gradient
        )
        coefs = coefs - step / (1 + 4 * np.abs(step).max())
    return max(float(coefs[0]), 0.0), min(float(coefs[1]), 0.0)
