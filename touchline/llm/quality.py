"""A document quality classifier using subword embeddings (Joulin et al., "Bag of tricks", 2016).

Words, word bigrams and character n-grams are hashed into one embedding table. A document is
represented by its mean embedding, which a softmax layer maps to the probability of high quality.
Case and punctuation are preserved because they are strong quality signals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import merge_counts, mix_hash_bits, count_keys
from touchline.llm.corpus import get_binary_labels, text_or_empty
from touchline.llm.text import Characters, as_written, iter_slices

QUALITY_THRESHOLD = 0.7

_NUM_CLASSES = 2
# Prior pseudocounts for the low-quality and high-quality classes.
_PRIOR_EXAMPLES = (1, 9)
# Learning rate multiplier for embeddings relative to the output layer, since each is updated only rarely.
_EMBEDDING_GAIN = 20
# Sentinel feature added once per text, so the mean is defined even for empty texts.
_END_OF_TEXT = np.uint64(1 << 63)

FeatureBag = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters. ``max_examples`` caps the number of labelled training documents."""

    max_examples: int = 5000
    bucket_bits: int = 18
    dimensions: int = 8
    shortest_gram: int = 3
    longest_gram: int = 4
    epochs: int = 5
    learning_rate: float = 0.3
    seed: int = 7


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model with one ``embeddings`` row per hash bucket and a softmax layer (``output``, ``bias``)."""

    settings: QualitySettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @staticmethod
    def learn(
        documents: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> QualityClassifier:
        """Train on a seeded sample of the documents whose ``quality`` in ``labels`` is 0 or 1.

        Gradient descent is sequential, so it runs in a single task on the bounded sample. The result
        does not depend on partitioning. Null and conflicting labels are ignored, and rows are
        deduplicated by id. Without negative examples, the model accepts everything.
        """
        sample_key = F.xxhash64(F.lit(settings.seed), "doc_id")
        sample = (
            get_binary_labels(labels, "quality")
            .join(documents.select("doc_id"), "doc_id", "left_semi")
            .orderBy(sample_key, "doc_id")
            .limit(settings.max_examples)
        )
        examples = (
            documents.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
        )

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bags, targets = [], []
            for batch in batches:
                targets += batch["label"].to_pylist()
                for chunk in iter_slices(batch["text"]):
                    bags += _build_feature_bags(batch["text"][chunk], settings)
            yield pa.record_batch(
                {
                    "weights": [
                        layer.tobytes() for layer in _train_sgd(bags, targets, settings)
                    ]
                }
            )

        layers = (
            examples.repartition(1)
            .sortWithinPartitions("doc_id")
            .mapInArrow(train, "weights binary")
            .collect()
        )
        if not layers:
            return QualityClassifier(settings, *_train_sgd([], [], settings))
        embeddings, output, bias = (
            np.frombuffer(layer.weights, np.float32) for layer in layers
        )
        dim = settings.dimensions
        return QualityClassifier(
            settings, embeddings.reshape(-1, dim), output.reshape(dim, -1), bias
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is scored as an empty string."""
        # Averaging and the output layer are both linear, so tasks need only one logit per bucket.
        logits = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        bias = self.bias[1] - self.bias[0]
        settings = self.settings

        def compute_mean_logits(texts: pa.Array) -> np.ndarray:
            sums, counts = np.zeros((2, len(texts)))
            for rows, buckets in _extract_features(texts, settings):
                sums += np.bincount(rows, logits[buckets], len(texts))
                counts += np.diff(rows.searchsorted(np.arange(len(texts) + 1)))
            return sums / counts

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = bias + np.concatenate(
                [compute_mean_logits(texts[chunk]) for chunk in iter_slices(texts)]
            )
            return pa.array(np.exp(-np.logaddexp(0, -margins)))

        return quality_score(text.cast("string"))

    def accepted(
        self, documents: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose text scores at least ``threshold``. Each row is scored independently."""
        return documents.filter(self.score(F.col("text")) >= threshold)


def _extract_features(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hash buckets of all features in chunks, each sorted by row index."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - settings.bucket_bits)).view(np.int64)

    characters = Characters.of(texts, as_written)
    words = characters.words()
    yield np.arange(len(texts)), to_buckets(np.full(len(texts), _END_OF_TEXT))
    yield words.owners, to_buckets(words.hashes)
    # Using the difference of the word hashes maps every repeated-word bigram to the same feature.
    bigrams = np.flatnonzero(words.owners[1:] == words.owners[:-1])
    yield words.owners[bigrams], to_buckets(
        mix_hash_bits(words.hashes[bigrams + 1] - words.hashes[bigrams])
    )
    for length in range(settings.shortest_gram, settings.longest_gram + 1):
        for rows, hashes in characters.grams(length):
            yield rows, to_buckets(hashes)


def _build_feature_bags(texts: pa.Array, settings: QualitySettings) -> list[FeatureBag]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    bits = settings.bucket_bits
    keys, counts = merge_counts(
        count_keys(rows << bits | buckets)
        for rows, buckets in _extract_features(texts, settings)
    )
    offsets = keys.searchsorted(np.arange(1, len(texts)) << bits)
    buckets = np.split((keys & ((1 << bits) - 1)).astype(np.int32), offsets)
    return list(
        zip(
            buckets,
            (
                (freqs / freqs.sum()).astype(np.float32)
                for freqs in np.split(counts, offsets)
            ),
        )
    )


def _train_sgd(
    bags: list[FeatureBag], targets: list[int], settings: QualitySettings
) -> tuple[np.ndarray, ...]:
    """Minimize cross-entropy by stochastic gradient descent, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, _NUM_CLASSES)
    ).astype(np.float32)
    bias = np.log(
        np.bincount(np.array(targets, int), minlength=_NUM_CLASSES) + _PRIOR_EXAMPLES
    ).astype(np.float32)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(settings.epochs)])
    for step, example_index in enumerate(order.tolist()):
        buckets, freqs = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = freqs @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[targets[example_index]] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        # Normalize each layer's update by its input magnitude; otherwise long texts give negligible updates.
        embeddings[buckets] = vectors - np.outer(
            freqs * (_EMBEDDING_GAIN / np.linalg.norm(freqs)), output @ error
        )
        output -= np.outer(hidden / (1 + hidden @ hidden), error)
    return embeddings, output, bias
