import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from touchline.llm.queries import document_toxicity
from touchline.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    _fit_calibration,
    _build_training_examples,
    joint_log_e_value,
    find_maximal_segments,
)

# Made-up words used as placeholders for insults in these tests.
INSULTS = ["grawlix", "jarns", "nittles", "quimped"]


def generate_toxic_text(seed: int, num_words: int = 100) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(INSULTS) if rng.random() < 0.06 else word
        for word in generate_text(seed, num_words).split()
    )


def learn(spark, examples):
    labels_df = documents(
        spark,
        [(doc_id, label) for doc_id, _, label in examples],
        "doc_id long, toxic int",
    )
    docs_df = documents(spark, [row[:2] for row in examples])
    return ToxicityModel.learn(
        with_clashing_columns(docs_df), with_clashing_columns(labels_df)
    )


def assess(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(model.assess(F.col("text")))
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    base_examples = [
        (
            seed,
            generate_text(seed, 100) if seed % 6 else generate_toxic_text(seed),
            int(seed % 6 == 0),
        )
        for seed in range(360)
    ]
    duplicated_text = (
        f"{generate_toxic_text(7, 300)} harmless tulip {generate_toxic_text(8, 300)}"
    )
    near_duplicates = [
        (1000 + seed, replace_words(duplicated_text, 500, seed), 1)
        for seed in range(60)
    ]
    return learn(
        spark,
        base_examples
        + near_duplicates
        + [(*row, 0) for row in make_edge_case_rows(1000)]
        + [(2000, generate_toxic_text(1), None)],
    )


def find_segments_brute_force(scores, low, high):
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [(first, last) for first in range(low, high) for last in range(first, high)]
    total, _, first, last = max(
        ((sum(scores[a : b + 1]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    return [
        *find_segments_brute_force(scores, low, first),
        (first, last, total),
        *find_segments_brute_force(scores, last + 1, high),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == find_segments_brute_force(
        scores, 0, len(scores)
    )


def test_joint_e_value_combines_segments_only_when_more_significant():
    assert joint_log_e_value([3, -1]) == -3
    assert joint_log_e_value([9, 0.1]) == -9
    assert joint_log_e_value([3, 3]) == pytest.approx(
        math.log(math.exp(-6) * (1 + 6) / 2)
    )


def test_calibration_is_robust_to_label_noise():
    noise_free_counts = [
        (-1, 0, 1500),
        (0, 0, 700),
        (3, 0, 50),
        (8, 1, 20),
        (15, 1, 200),
    ]
    scale, _ = _fit_calibration(
        np.array(noise_free_counts, float), ToxicitySettings.label_noise
    )
    noisy_scale, intercept = _fit_calibration(
        np.array([*noise_free_counts, (-1, 1, 15)], float), ToxicitySettings.label_noise
    )
    assert noisy_scale == pytest.approx(scale, rel=0.1)
    assert 3 * noisy_scale + intercept < -2 and 8 * noisy_scale + intercept > 1


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "Grawlix, jarns é NITTLES"
    second = "quimped ka jarns"
    text = f"é {generate_text(1, 60_000)} {first} {generate_text(2, 240_000)} {second}"
    (result,) = assess(spark, model, [text])
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        first,
        second,
    ]
    assert result.score > 0.7


def test_flags_unseen_inflections_but_not_benign_words_from_duplicated_toxic_text(
    spark, model
):
    inflected, benign = assess(
        spark, model, ["ka grawlixes lo quimping", "harmless tulip harmless tulip"]
    )
    assert inflected.score > 0.7 > benign.score
    assert benign.passages == []


def test_training_examples_drop_duplicates_but_keep_partially_overlapping_texts(spark):
    distinct = [
        f"{generate_text(50, 100)} {generate_toxic_text(seed, 50)}"
        for seed in range(100, 140)
    ] + ["ka lo", "lo ka", ""]
    duplicates = [
        distinct[0],
        replace_words(distinct[0], 100),
        distinct[7],
        "Ka, lo!",
        None,
    ]
    docs_df = documents(spark, enumerate(distinct + duplicates))
    examples = [
        row.text
        for row in _build_training_examples(
            docs_df, docs_df.select("doc_id", F.lit(1).alias("label"))
        ).collect()
    ]
    assert len(examples) == len(distinct)
    assert set(examples) == set(distinct)


def test_edge_case_rows_are_not_toxic(spark, model):
    results = assess(spark, model, [text for _, text in make_edge_case_rows()])
    assert all(0 <= result.score <= 0.5 for result in results)
    assert results[0] == results[1] and results[0].passages == []
    assert assess(spark, model, []) == []


@pytest.mark.parametrize(
    "labels", [[], [0], [1]], ids=["empty", "all clean", "all toxic"]
)
def test_flags_nothing_unless_trained_on_both_classes(spark, labels):
    model = learn(spark, [(1, generate_toxic_text(1), label) for label in labels])
    assert all(
        result.score <= 0.5
        for result in assess(spark, model, [generate_toxic_text(1), None])
    )


def test_held_out_accuracy(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        document_toxicity(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02
