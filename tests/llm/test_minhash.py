import re
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    replace_words,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from touchline.llm.minhash import MinHash


def jaccard(text_a: str, text_b: str) -> float:
    shingles_a, shingles_b = (
        set(zip(*(text.split()[offset:] for offset in range(5))))
        for text in (text_a, text_b)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def estimate_similarities(spark, sketch, pairs):
    pairs_df = documents(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(sketch.fingerprint(F.col(col_name)).alias(col_name) for col_name in "ab")
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            sketch.similarity(F.col("a"), F.col("b"))
        ).collect()
    ]


@pytest.mark.parametrize(
    "sketch",
    [MinHash(), MinHash(bins=512, bits=1), MinHash(bins=128, bits=16)],
    ids=str,
)
def test_estimates_are_unbiased_for_sparse_and_dense_sketches(spark, sketch):
    edit_intervals = {10: 10, 40: 20, 150: 15, 3000: 25}
    pairs = [
        (
            generate_text(seed, num_words),
            replace_words(generate_text(seed, num_words), edit_intervals[num_words]),
        )
        for num_words in edit_intervals
        for seed in range(30)
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, sketch, pairs), pairs)
    ]
    assert max(map(abs, errors)) < 0.17
    assert all(
        abs(mean(errors[start : start + 30])) < 0.025
        for start in range(0, len(errors), 30)
    )


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(
            estimate_similarities(
                spark, MinHash(), [(f"word{i}", f"other{i}") for i in range(100)]
            )
        )
        < 0.08
    )


def test_non_empty_bins_store_low_bits_of_min_hash(spark):
    words = generate_text(1, 700).split()
    shingles_df = documents(
        spark, [(words[i : i + 5],) for i in range(696)], "words array<string>"
    )
    hashes = sorted(
        (
            row[0] % 2**64 >> 1
            for row in shingles_df.select(F.xxhash64(F.lit(0), "words")).collect()
        )
    )
    min_hash_by_bin = {value >> 55: value for value in reversed(hashes)}
    fingerprint = (
        spark.range(1).select(MinHash().fingerprint(F.lit(" ".join(words)))).first()[0]
    )
    assert all(
        int(fingerprint[bin_index], 16) == value % 16
        for bin_index, value in min_hash_by_bin.items()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(9007, 60).upper().replace(" ", "\n ")),
    ]
    fingerprints_df = with_clashing_columns(documents(spark, rows)).select(
        MinHash().fingerprint(F.col("text"))
    )
    fingerprints = [row[0] for row in fingerprints_df.collect()]
    assert all(
        re.fullmatch("[0-9a-f]{256}", fingerprint) for fingerprint in fingerprints
    )
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] != fingerprints[3]
    assert fingerprints[6] == fingerprints[7] == fingerprints[8] == fingerprints[-1]
    assert fingerprints_df.limit(0).collect() == []
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(fingerprints_df))


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(1, 60_000)
    pairs = [
        (
            f"{prefix} {generate_text(2, 60_000)}",
            f"{prefix} {generate_text(3, 60_000)}",
        ),
        (None, ""),
    ]
    assert estimate_similarities(spark, MinHash(), pairs) == [
        pytest.approx(1 / 3, abs=0.1),
        1.0,
    ]


def test_rejects_bin_count_that_cannot_be_packed():
    with pytest.raises(ValueError):
        MinHash(bins=100)
