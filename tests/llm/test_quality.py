import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from touchline.llm.quality import QualityClassifier, QualitySettings
from touchline.llm.queries import document_quality

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    """Generate synthetic low-quality text: either uppercase with exclamation marks, or repeated words."""
    if seed % 2:
        return "!! ".join(generate_text(seed, 50).upper().split())
    return " ".join(word for word in generate_text(seed, 6).split() for _ in range(12))


EXAMPLES = [
    (seed, junk(seed) if seed % 5 == 0 else generate_text(seed, 60), int(seed % 5 > 0))
    for seed in range(300)
]


def learn(spark, examples, settings=QualitySettings(), partitions=2):
    docs_df = documents(spark, [row[:2] for row in examples]).repartition(partitions)
    labels_df = documents(
        spark, [(doc_id, label) for doc_id, _, label in examples], LABELS_SCHEMA
    )
    return QualityClassifier.learn(
        with_clashing_columns(docs_df), with_clashing_columns(labels_df), settings
    )


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(model.score(F.col("text")))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return learn(spark, EXAMPLES)


def test_separates_unseen_low_and_high_quality_text(spark, model):
    assert max(score_texts(spark, model, map(junk, range(1000, 1020)))) < 0.3
    assert (
        min(
            score_texts(
                spark, model, (generate_text(seed, 80) for seed in range(1000, 1020))
            )
        )
        > 0.9
    )


def test_score_averages_over_entire_text(spark, model):
    assert (
        score_texts(
            spark, model, [f"{generate_text(1, 10_000)} {' '.join([junk(1)] * 2000)}"]
        )[0]
        < 0.3
    )


def test_model_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, model
):
    invalid_examples = [
        (500, junk(1), None),
        (501, junk(3), 7),
        (502, junk(5), 0),
        (502, junk(5), 1),
        (None, junk(7), 1),
    ]
    retrained_model = learn(
        spark, EXAMPLES[::-1] + EXAMPLES[:9] + invalid_examples, partitions=5
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_respects_max_examples(spark):
    # Single-character texts have three features: the shared end-of-text marker, the word and one n-gram.
    examples = [(doc_id, chr(0x4E00 + doc_id), doc_id % 2) for doc_id in range(100)]
    nonzero_mask = learn(
        spark, examples, QualitySettings(max_examples=10)
    ).embeddings.any(axis=1)
    assert nonzero_mask.sum() == 1 + 2 * 10


def test_edge_case_rows_are_scored_and_accepted_rows_are_unchanged(spark, model):
    scores = score_texts(spark, model, [text for _, text in make_edge_case_rows()])
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]
    df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    expected = [row for row, score in zip(df.collect(), scores) if score >= 0.7]
    assert sort_rows(model.accepted(df).collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    "examples",
    [[], [(1, None, 1), (2, generate_text(2, 30), 1)]],
    ids=["empty", "all good"],
)
def test_accepts_all_texts_without_negative_examples(spark, examples):
    assert (
        min(
            score_texts(
                spark, learn(spark, examples), [None, junk(1), generate_text(1, 9)]
            )
        )
        >= 0.7
    )


def test_held_out_accuracy(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        document_quality(spark, sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    recalls = (
        held_out_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.94 for _, recall in recalls)
