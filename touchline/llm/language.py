"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text or a language. Each text is assigned
the language whose profile has the smallest out-of-place distance to its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    KeyCounts,
    join_hashes,
    merge_counts,
    concat_ranges,
    find_runs,
    count_keys,
)
from touchline.llm.text import Characters, letters, iter_slices
from touchline.operators.ranking import top_k_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_GRAM_LENGTHS = (1, 2, 3, 4, 5)
# An n-gram is encoded as its length followed by 40 bits of its hash, so shorter n-grams win ties in a profile.
_HASH_BITS = 40
_GRAM_BITS = _HASH_BITS + 3
_PARTS = 256


@dataclass(frozen=True)
class LanguageProfiles:
    """The profiles of all languages as parallel arrays of n-gram, language and rank, sorted by n-gram."""

    names: list[str]
    size: int
    grams: np.ndarray
    languages: np.ndarray
    ranks: np.ndarray

    @staticmethod
    def learn(documents: DataFrame, size: int = 3000) -> LanguageProfiles:
        """Count the n-grams in ``text`` per ``lang`` and keep the ``size`` most frequent for each language.

        Rows with no language or no letters are ignored; duplicate rows count each time.
        The model holds at most ``size`` n-grams for each of at most ``MAX_LANGUAGES`` languages.
        """
        counts = (
            documents.select(F.col("lang").cast("string"), F.col("text").cast("string"))
            .dropna()
            .mapInArrow(_count_per_language, "lang string, gram long, count long")
            .groupBy("lang", "gram")
            .agg(F.sum("count").alias("count"))
        )
        # Take the top k per hash bucket first, so that no single task ranks all of a language's n-grams.
        order = [F.desc("count"), "gram"]
        candidates = top_k_per_group(
            counts.withColumn("part", F.col("gram") % _PARTS),
            ["lang", "part"],
            order,
            size,
        )
        ranked = top_k_per_group(candidates.drop("part"), ["lang"], order, size)
        table = ranked.limit(MAX_LANGUAGES * size + 1).toArrow().sort_by("gram")
        names, languages = np.unique(table["lang"].to_pylist(), return_inverse=True)
        if len(names) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        return LanguageProfiles(
            names.tolist(),
            size,
            table["gram"].to_numpy(),
            languages,
            table["rank_no"].to_numpy(),
        )

    def identify(self, text: Column, text_profile_size: int = 400) -> Column:
        """Identify the language of each full text and return a struct of ``lang`` and ``score``.

        The score is 1 minus the out-of-place distance normalized by its maximum possible value. Ties
        go to the language whose name sorts first. Null texts and texts without letters get ``und``
        with score 0, as does every text if the model has no languages.
        """

        @F.arrow_udf("lang string, score double")
        def nearest_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._nearest(texts[chunk], text_profile_size)
                    for chunk in iter_slices(texts)
                ]
            )

        # Combining marks count as word characters, so explicitly require at least one letter.
        return nearest_language(F.when(text.rlike(r"\p{L}"), text.cast("string")))

    def _nearest(self, texts: pa.Array, profile_size: int) -> pa.Array:
        text_indices, ngrams, ranks = _build_profiles(
            texts, min(profile_size, self.size)
        )
        names = self.names or [UNDETERMINED]
        # An n-gram missing from a language's profile incurs the maximum penalty, ``size``; a match reduces it.
        text_matches, language_matches = join_hashes(ngrams, self.grams)
        similarity = np.bincount(
            text_indices[text_matches] * len(names) + self.languages[language_matches],
            self.size - np.abs(ranks[text_matches] - self.ranks[language_matches]),
            len(texts) * len(names),
        ).reshape(len(texts), -1)
        max_distance = np.bincount(text_indices, minlength=len(texts)) * self.size
        predictions = np.where(
            max_distance > 0, np.array(names)[similarity.argmax(axis=1)], UNDETERMINED
        )
        scores = similarity.max(axis=1) / np.maximum(max_distance, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang", "score"]
        )


def _count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> KeyCounts:
    """Count by packed (group, n-gram) key, given each text's group id. N-grams are sorted within each group."""
    characters = Characters.of(texts, letters)
    prefixes = group_ids.astype(np.int64) << _GRAM_BITS
    counts_by_length = [
        merge_counts(
            count_keys(
                (prefixes | length << _HASH_BITS)[text_indices]
                | (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
            )
            for text_indices, hashes in characters.grams(length)
        )
        for length in _GRAM_LENGTHS
    ]
    keys, counts = map(np.concatenate, zip(*counts_by_length))
    return keys, counts


def _build_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, n-gram and one-based rank of each text's ``size`` most frequent n-grams."""
    keys, counts = _count_ngrams(texts, np.arange(len(texts)))
    text_indices = keys >> _GRAM_BITS
    max_count = counts.max(initial=1)
    n_entries = max(len(counts), 1)
    sort_keys = np.sort(
        (text_indices * max_count + max_count - counts) * n_entries
        + np.arange(len(counts))
    )
    starts, lengths = find_runs(sort_keys // (max_count * n_entries))
    lengths = np.minimum(lengths, size)
    top_indices = sort_keys[concat_ranges(starts, lengths)] % n_entries
    return (
        text_indices[top_indices],
        keys[top_indices] % (1 << _GRAM_BITS),
        concat_ranges(np.ones_like(starts), lengths),
    )


def _count_per_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        texts, language_ids = batch["text"], languages.indices.to_numpy()
        keys, counts = merge_counts(
            _count_ngrams(texts[chunk], language_ids[chunk])
            for chunk in iter_slices(texts)
        )
        group_ids, ngrams = np.divmod(keys, 1 << _GRAM_BITS)
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(group_ids),
                "gram": ngrams,
                "count": counts,
            }
        )
