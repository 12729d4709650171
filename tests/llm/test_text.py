from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import generate_text
from touchline.llm.arrays import batch_by_size, merge_counts, count_keys, merge_spans
from touchline.llm.text import Characters, as_written, letters_and_digits

checked = settings(deadline=None, database=None)
texts = st.lists(st.none() | st.text("abÉ1 ,\n😀", max_size=12), min_size=1, max_size=5)


@checked
@given(texts)
def test_tokenization_matches_str_split_with_one_unique_hash_per_word(values):
    words = Characters.of(pa.array(values, pa.string()), as_written).words()
    tokens = [
        values[text_index][start:end]
        for text_index, start, end in zip(words.owners, words.starts, words.ends)
    ]
    assert tokens == [word for value in values for word in (value or "").split()]
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_letters_and_digits_folds_case_and_drops_punctuation():
    words = Characters.of(pa.array(["Été, 42!", "été 42"]), letters_and_digits).words()
    assert words.hashes[:2].tolist() == words.hashes[2:].tolist()


def test_invalid_utf8_is_read_as_a_replacement_character():
    assert len(Characters.of(pa.array([b"a\xff b"]), as_written).words().hashes) == 2


def test_word_hashes_are_independent_of_text_length():
    short, long = (
        Characters.of(pa.array(["a bé c " * repeats]), as_written).words()
        for repeats in (1, 200_000)
    )
    assert (
        np.array_equal(long.hashes, np.tile(short.hashes, 200_000))
        and long.ends[-1] == 7 * 200_000 - 1
    )


def test_character_ngrams_in_long_text_are_counted_exactly_once():
    text = generate_text(1, 100_000)
    expected = Counter(
        f" {word} "[i : i + 4] for word in text.split() for i in range(len(word) - 1)
    )
    _, counts = merge_counts(
        count_keys(hashes)
        for _, hashes in Characters.of(pa.array([text]), as_written).grams(4)
    )
    assert sorted(counts) == sorted(expected.values())


@checked
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_separated_by_gaps(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    covered = {
        position for start, length in spans for position in range(start, start + length)
    }
    assert [
        position
        for span in zip(merged_starts, merged_ends)
        for position in range(*span)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_oversized_item_gets_its_own_batch():
    assert list(batch_by_size(np.array([2, 3, 9, 1, 4, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
