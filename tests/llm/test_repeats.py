import hashlib
import random
import re
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    documents,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from touchline.llm.queries import repeated_substrings
from touchline.llm.repeats import remove_repeats
from touchline.llm.suffix_array import build_suffix_arrays


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.binary(max_size=20) | st.text("ab\0", max_size=40).map(str.encode),
        max_size=5,
    )
)
def test_suffix_arrays_equal_sorted_suffixes(strings):
    lengths = [len(string) for string in strings]
    expected = [
        offset + start
        for string, offset in zip(strings, accumulate(lengths, initial=0))
        for _, start in sorted((string[start:], start) for start in range(len(string)))
    ]
    assert (
        build_suffix_arrays(
            np.frombuffer(b"".join(strings), np.uint8), np.array(lengths, int)
        ).tolist()
        == expected
    )


def remove_repeats_brute_force(rows, min_length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, min_length=100, **options):
    result_rows = remove_repeats(
        with_clashing_columns(documents(spark, rows)), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(remove_repeats_brute_force(rows, min_length))


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    text = generate_text(1, 200)
    assert_matches_brute_force(
        spark,
        [
            (5, text),
            (-3, f"<{text[:100]}>"),
            (6, f"<{text[200:299]}>"),
            (7, text[400:460]),
            (8, text[460:520]),
            (2**40, replace_words(text, 40)),
            (9, "ab" * 51),
            (10, f"é{text[600:700]}é"),
            (11, f"©{text[600:700]}è"),
            (12, text[800:900] + text[:100]),
        ],
    )


@pytest.mark.parametrize(
    ("length", "max_group"), [(1, 64), (6, 2), (12, 3), (12, 5000)]
)
def test_two_letter_alphabet_matches_brute_force_for_any_group_size(
    spark, length, max_group
):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aé", k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(spark, rows, length, max_group=max_group)


def test_handles_line_and_passage_shared_by_most_documents(spark):
    line = generate_text(1, 30)[:90]
    passage = generate_text(2, 60)
    rows = [
        (
            seed,
            f"{generate_text(seed, 25)} {line} {generate_text(-seed, 25)} {passage * (seed % 3)}",
        )
        for seed in range(10, 700)
    ]
    assert_matches_brute_force(
        spark, rows + [(doc_id, passage) for doc_id in range(1000, 1400)]
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(9005, 40_000)
    assert_matches_brute_force(
        spark,
        [
            *make_edge_case_rows(40_000),
            (None, generate_text(9007, 70)),
            (9500, replace_words(long_text, 15_000)),
        ],
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in remove_repeats_brute_force(
            list(map(tuple, rows)), 100
        )
    ]
    assert sort_rows(repeated_substrings(spark, sample_dir).collect()) == sort_rows(
        expected
    )
