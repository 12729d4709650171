from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from touchline.llm.language import LanguageProfiles
from touchline.llm.queries import document_languages
from touchline.llm.text import Characters, letters

LANGUAGES = {
    "aa": SYLLABLES[:10],
    "bb": SYLLABLES[6:],
    "ru": "на то ско при ве ль".split(),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (seed, generate_text(seed, 80, syllables), lang)
    for lang, syllables in LANGUAGES.items()
    for seed in range(5)
]


def predict_languages(profiles, df, *identify_args):
    return [
        tuple(row[0])
        for row in df.select(profiles.identify(F.col("text"), *identify_args)).collect()
    ]


def build_reference_profile(text: str, size: int) -> dict[str, int]:
    """Rank the top ``size`` character n-grams by frequency, breaking ties by length and then by hash."""
    counts, hashes = Counter(), {}
    for length in range(1, 6):
        ngrams = [
            f" {word} "[i : i + length]
            for word in text.split()
            for i in range(len(word) + 3 - length)
        ]
        ngrams = [ngram for ngram in ngrams if ngram.strip()]
        counts.update(ngrams)
        hashes.update(
            zip(
                ngrams,
                next(Characters.of(pa.array([text]), letters).grams(length))[1],
                strict=True,
            )
        )
    ranked = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), hashes[ngram])
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_scores_match_brute_force_out_of_place_distance(spark):
    profiles = LanguageProfiles.learn(
        documents(spark, TRAINING_ROWS, LABELLED_SCHEMA), size=120
    )
    reference_profiles = {
        lang: build_reference_profile(
            " ".join(text for _, text, label in TRAINING_ROWS if label == lang), 120
        )
        for lang in LANGUAGES
    }
    texts = [
        generate_text(99 + num_words, num_words, syllables)
        for syllables in LANGUAGES.values()
        for num_words in (1, 6, 200)
    ]
    for text, (lang, score) in zip(
        texts, predict_languages(profiles, documents(spark, enumerate(texts)), 50)
    ):
        doc_profile = build_reference_profile(text, 50)
        distances = {
            candidate_lang: sum(
                abs(rank - ranks[ngram]) if ngram in ranks else 120
                for ngram, rank in doc_profile.items()
            )
            for candidate_lang, ranks in reference_profiles.items()
        }
        assert lang == min(distances, key=distances.get)
        assert score == pytest.approx(1 - distances[lang] / (120 * len(doc_profile)))


def test_prediction_uses_full_text(spark):
    profiles = LanguageProfiles.learn(documents(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    text = f"{generate_text(1, 20_000, LANGUAGES['aa'])} {generate_text(2, 200_000, LANGUAGES['ru'])}"
    assert predict_languages(profiles, documents(spark, [(1, text)]))[0][0] == "ru"


def test_handles_edge_case_rows_in_training_and_prediction(spark):
    docs_df = with_clashing_columns(
        documents(
            spark,
            [(*row, None) for row in make_edge_case_rows()] + TRAINING_ROWS,
            LABELLED_SCHEMA,
        )
    )
    predictions = predict_languages(LanguageProfiles.learn(docs_df), docs_df)
    assert predictions[:3] == [("und", 0.0)] * 3
    assert predictions[6] == predictions[7] == predictions[8]
    assert all(
        lang in LANGUAGES and 0 <= score <= 1 for lang, score in predictions[3:12]
    )


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = documents(
        spark,
        [(1, "same words", "zz"), (2, "same words", "bb"), (3, "12 ...", "aa")],
        LABELLED_SCHEMA,
    )
    assert predict_languages(LanguageProfiles.learn(docs_df), docs_df) == [
        ("bb", 1.0),
        ("bb", 1.0),
        ("und", 0.0),
    ]


def test_combining_marks_digits_and_symbols_do_not_count_as_letters(spark):
    profiles = LanguageProfiles.learn(documents(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    predictions = predict_languages(
        profiles, documents(spark, enumerate(["❤\ufe0f \u0301 42 ½ _", "42 語"]))
    )
    assert [lang for lang, _ in predictions] == ["und", "aa"]


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    profiles = LanguageProfiles.learn(empty_df)
    assert predict_languages(profiles, empty_df) == []
    assert predict_languages(profiles, documents(spark, [(1, "words")])) == [
        ("und", 0.0)
    ]


def test_held_out_accuracy(spark, sample_dir):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
