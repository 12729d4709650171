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
from touchline.llm.alignment import SequenceSpans, find_best_local_alignments
from touchline.llm.decontamination import (
    LeakSettings,
    build_contamination_report,
    decontaminate,
)
from touchline.llm.queries import benchmark_contamination

BENCHMARK_ITEMS = [
    (item_id, generate_text(500 + item_id, 30 + item_id)) for item_id in range(12)
]
BENCHMARK_TEXT = BENCHMARK_ITEMS[0][1]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(documents(spark, items, "item_id long, text string"))


def embed_passage(passage: str, seed: int = 0, padding_words: int = 80) -> str:
    return f"{generate_text(seed, padding_words)} {passage} {generate_text(seed + 10_000, padding_words)}"


def collect_contamination_report(
    spark, texts, items=BENCHMARK_ITEMS, rules=LeakSettings()
):
    return (
        build_contamination_report(
            documents(spark, enumerate(texts)), benchmark(spark, items), rules
        )
        .orderBy("doc_id")
        .collect()
    )


def smith_waterman(pattern, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for pattern_word in pattern:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if pattern_word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def stretches(sequences) -> SequenceSpans:
    lengths = np.array([len(sequence) for sequence in sequences])
    return SequenceSpans(np.concatenate(sequences), lengths.cumsum() - lengths, lengths)


sequences = st.lists(st.integers(0, 3), min_size=1, max_size=14)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=6))
def test_alignments_match_reference_smith_waterman(pairs):
    alignments = find_best_local_alignments(*map(stretches, zip(*pairs)))
    for (pattern, passage), (score, start, end) in zip(pairs, alignments.T):
        assert (
            score
            == smith_waterman(pattern, passage)
            == smith_waterman(pattern, passage[start:end])
        )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 1000], ids=["one block", "several blocks"]
)
def test_detects_exact_fuzzy_and_partial_matches(spark, block_bytes):
    words = BENCHMARK_TEXT.split()
    reformatted = ", ".join(words).upper()
    variants = [
        reformatted,
        replace_words(BENCHMARK_TEXT, 4),
        " ".join(word for i, word in enumerate(words) if i % 5),
        " ".join(
            f"{word} indeed" if i % 4 == 0 else word for i, word in enumerate(words)
        ),
        " ".join(words[15:] + words[:15]),
        f"{replace_words(BENCHMARK_ITEMS[3][1], 9)} {BENCHMARK_TEXT} {BENCHMARK_ITEMS[7][1]}",
    ]
    texts = [embed_passage(variant) for variant in variants] + [
        embed_passage(" ".join(words[:6])),
        embed_passage(" ".join(sorted(words))),
    ]
    rows = collect_contamination_report(
        spark, texts, rules=LeakSettings(block_bytes=block_bytes)
    )
    assert [(row.contaminated, row.item_id) for row in rows] == [(True, 0)] * 6 + [
        (False, None)
    ] * 2
    assert [row.n_items for row in rows] == [1, 1, 1, 1, 1, 3, 0, 0]
    assert texts[0][rows[0].span_start : rows[0].span_end] == reformatted
    for row, text in zip(rows[1:6], texts[1:]):
        assert row.score == smith_waterman(words, text.split()) / (2 * len(words))


def test_detects_all_leaks_when_items_appear_in_a_third_of_corpus(spark):
    passages = [BENCHMARK_TEXT, replace_words(BENCHMARK_ITEMS[1][1], 5), ""]
    rows = collect_contamination_report(
        spark,
        [embed_passage(passages[seed % 3], seed, 20) for seed in range(1000, 1600)],
    )
    assert [row.item_id for row in rows] == [
        [0, 1, None][seed % 3] for seed in range(1000, 1600)
    ]


@pytest.mark.parametrize("copies", [10, 11, 1000])
def test_detects_partial_leak_regardless_of_document_frequency(spark, copies):
    item = generate_text(40, 400)
    passage = " ".join(item.split()[100:155])
    rows = collect_contamination_report(
        spark,
        [embed_passage(passage, seed, 20) for seed in range(1000, 1000 + copies)],
        [(0, item)],
    )
    assert sum(row.contaminated for row in rows) == copies
    assert min(row.score for row in rows) == 55 / 400


def test_shared_template_is_not_flagged_as_contamination(spark):
    template = generate_text(77, 15)
    items = [(item_id, f"{template} {text}") for item_id, text in BENCHMARK_ITEMS]
    assert [
        row.item_id
        for row in collect_contamination_report(
            spark, [embed_passage(template), embed_passage(items[5][1])], items
        )
    ] == [None, 5]


@pytest.mark.parametrize(("family", "question_words"), [(10, 8), (11, 8), (11, 200)])
def test_reading_passage_matches_all_items_that_share_it(spark, family, question_words):
    passage = generate_text(78, 50)
    items = [
        (
            item_id,
            f"{passage} q{item_id} {generate_text(600 + item_id, question_words - 1)}",
        )
        for item_id in range(family)
    ]
    texts = [
        embed_passage(excerpt)
        for excerpt in (
            passage,
            replace_words(passage, 6),
            " ".join(passage.split()[20:35]),
        )
    ]
    rows = collect_contamination_report(spark, texts, items)
    assert [row.n_items for row in rows] == [family] * 3
    for row, text in zip(rows, texts):
        best_score = max(
            smith_waterman(item.split(), text.split()) for _, item in items
        )
        assert row.score == best_score / (2 * (50 + question_words))


def test_detects_many_near_duplicate_items_across_many_documents(spark):
    prefix = generate_text(79, 20)
    suffix = generate_text(80, 20)
    items = [(item_id, f"{prefix} {item_id} {suffix}") for item_id in range(200)]
    rows = collect_contamination_report(
        spark,
        [
            embed_passage(f"{prefix} 999 {suffix}", seed, 5)
            for seed in range(1000, 1200)
        ],
        items,
    )
    assert [row.n_items for row in rows] == [200] * 200


def test_template_detection_spans_blocks_and_preserves_fuzzy_matches(spark):
    template = generate_text(77, 15)
    items = [(item_id, f"{template} {text}") for item_id, text in BENCHMARK_ITEMS]
    texts = [
        embed_passage(template),
        embed_passage(f"{template} {replace_words(BENCHMARK_ITEMS[5][1], 3, 2)}"),
    ]
    rows = collect_contamination_report(
        spark, texts, items, LeakSettings(block_bytes=1500)
    )
    assert [(row.item_id, row.n_items) for row in rows] == [(None, 0), (5, 1)]
    assert rows == collect_contamination_report(spark, texts, items)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (7, BENCHMARK_TEXT),
        (3, BENCHMARK_TEXT),
        (3, BENCHMARK_TEXT),
        (None, BENCHMARK_ITEMS[1][1]),
        (4, None),
        (5, ""),
        (6, "ka"),
    ]
    contaminated_rows = [
        (None, BENCHMARK_TEXT),
        (9009, BENCHMARK_ITEMS[1][1]),
        (1, f"{generate_text(1, 120_000)} {BENCHMARK_TEXT}"),
        (2, BENCHMARK_TEXT),
        (2, BENCHMARK_TEXT),
    ]
    docs_df = with_clashing_columns(
        documents(spark, make_edge_case_rows() + contaminated_rows)
    )
    flagged_df = (
        build_contamination_report(docs_df, benchmark(spark, items))
        .filter("contaminated")
        .select("doc_id", "item_id")
    )
    assert sort_rows(flagged_df.collect()) == sort_rows(
        [(None, 3), (9009, None), (1, 3), (2, 3), (2, 3)]
    )
    clean_df = decontaminate(docs_df, benchmark(spark, items))
    assert sort_rows(clean_df.collect()) == sort_rows(
        docs_df.collect()[: len(make_edge_case_rows())]
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert collect_contamination_report(spark, []) == []
    assert [
        row.contaminated
        for row in collect_contamination_report(spark, [BENCHMARK_TEXT], items=[])
    ] == [False]
    assert [
        row.contaminated
        for row in collect_contamination_report(
            spark, [BENCHMARK_TEXT, None], items=[(1, None)]
        )
    ] == [False, False]


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    items = [
        " ".join(row.text.split())
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    report_df = benchmark_contamination(spark, sample_dir).join(docs_df, "doc_id")
    actual_vs_expected = {
        (row.contaminated, any(item in " ".join(row.text.split()) for item in items))
        for row in report_df.collect()
    }
    assert actual_vs_expected == {(True, True), (False, False)}
