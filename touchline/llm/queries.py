"""Queries that run each corpus operator on a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.corpus import HoldoutSplit, read_table, text_or_empty
from touchline.llm.decontamination import build_contamination_report
from touchline.llm.extraction import main_text
from touchline.llm.language import LanguageProfiles
from touchline.llm.minhash import MinHash
from touchline.llm.mixing import assign_cyclic_weights, build_mixing_plan
from touchline.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from touchline.llm.repeats import remove_repeats
from touchline.llm.sharding import minimax_partition, text_group_key, stored_size
from touchline.llm.simhash import SimHash
from touchline.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel

LANGUAGE_TEST_SET = HoldoutSplit(folds=4, remainder=2)
QUALITY_TEST_SET = HoldoutSplit(folds=4, remainder=2)
TOXICITY_TEST_SET = HoldoutSplit(folds=3, remainder=1)
NUM_SHARDS = 24


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles built from the training split."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = LANGUAGE_TEST_SET.contains()
    prediction = LanguageProfiles.learn(documents.filter(~is_holdout)).identify(
        F.col("text")
    )
    scored = documents.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def train_quality_classifier(documents: DataFrame, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on labelled documents, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return QualityClassifier.learn(
        documents, labels.filter(~QUALITY_TEST_SET.contains())
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it meets the threshold."""
    documents = read_table(spark, data_dir, "documents")
    score = train_quality_classifier(documents, data_dir).score(F.col("text"))
    scored = documents.select(
        "doc_id", QUALITY_TEST_SET.contains().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text(F.col("html")).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list its toxic passages."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = TOXICITY_TEST_SET.contains()
    model = ToxicityModel.learn(
        documents, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    scored = documents.select(
        "doc_id",
        is_holdout.alias("held_out"),
        model.assess(F.col("text")).alias("found"),
    )
    predicted = (F.col("found.score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        "held_out",
        "found.score",
        predicted.alias("predicted"),
        "found.passages",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's MinHash fingerprint."""
    fingerprint = MinHash().fingerprint(F.col("text")).alias("fingerprint")
    return read_table(spark, data_dir, "documents").select("doc_id", fingerprint)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document is contaminated by a benchmark item."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and summarize each document's removed and retained content."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    items = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        text_group_key().alias("group"),
    )
    return minimax_partition(items, NUM_SHARDS, ["doc_id"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3 and report the sampled word count per document."""
    documents = read_table(spark, data_dir, "documents")
    plan = build_mixing_plan(documents, assign_cyclic_weights(documents))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document its SimHash fingerprint and the least id among its near duplicates."""
    clusters = SimHash().classes(read_table(spark, data_dir, "documents"))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
