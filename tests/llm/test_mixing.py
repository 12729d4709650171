from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support.comparison import assert_matches_sql
from touchline.llm import sql
from touchline.llm.mixing import (
    assign_cyclic_weights,
    mixed,
    build_mixing_plan,
    pivotal_sample,
)
from touchline.llm.queries import source_mix

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_sample_targets_match_reference_sql_and_are_met(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    assert_matches_sql(
        mix_df.select("doc_id", "size", "source_size", "target"),
        sample_dir,
        sql.MIX_TARGETS,
    )
    grouped_by_source = mix_df.join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    ).groupBy("source", "target")
    for (
        _,
        target,
        sampled_size,
        max_doc_size,
        copy_count_range,
    ) in grouped_by_source.agg(
        F.sum("taken"), F.max("size"), F.max("copies") - F.min("copies")
    ).collect():
        assert (
            abs(sampled_size - target) <= max_doc_size / 2 + 1e-6
            and copy_count_range <= 1
        )


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # Weights are 1, 2, 3, 1. Initially only "b" exceeds its cap; redistributing the excess pushes "a" over its cap too.
    word_counts = {"Z": 50, "a": 12, "b": 2, None: 36}
    docs_df = documents(
        spark,
        [
            (size, generate_text(size, size), source)
            for source, size in word_counts.items()
        ],
        DOCUMENTS_SCHEMA,
    )
    plan = build_mixing_plan(docs_df, assign_cyclic_weights(docs_df)).collect()
    assert {row["size"]: (row.target, row.copies) for row in plan} == {
        50: (29, 1),
        12: (36, 3),
        2: (6, 3),
        36: (29, 1),
    }


def test_pivotal_sample_matches_inclusion_probabilities_and_stratum_sample_sizes(spark):
    probabilities = [0.1, 0.9, 0.25, 0.75, 0.5, 0.3, 0.2]
    items_df = spark.range(7 * 3000).select(
        F.col("id").alias("key"),
        F.expr("id div 7 AS stratum"),
        F.lit(5).alias("size"),
        F.lit(7).alias("members"),
        F.get(F.lit(probabilities), F.expr("int(id % 7)")).alias("chance"),
    )
    sampled_keys = [
        row.key for row in pivotal_sample(items_df, 7, seed=1, fan_in=2).collect()
    ]
    assert Counter(key // 7 for key in sampled_keys) == dict.fromkeys(range(3000), 3)
    assert [
        Counter(key % 7 for key in sampled_keys)[i] / 3000 for i in range(7)
    ] == pytest.approx(probabilities, abs=0.03)


def test_rounding_is_unbiased_and_deterministic_with_skewed_sources(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', IF(id % 2 = 0, 1, 20)) AS text",
        "IF(id < 24000, 'hot', 'rest') AS source",
    )
    weights_df = documents(
        spark,
        [("hot", 0.24), ("rest", 0.26), ("absent", 5.0)],
        "source string, weight double",
    )
    plan = build_mixing_plan(docs_df, weights_df, budget_share=0.5).collect()
    assert sorted(plan) == sorted(
        build_mixing_plan(
            docs_df.repartition(7), weights_df, budget_share=0.5
        ).collect()
    )
    hot_copies_by_size = defaultdict(list)
    for row in plan:
        if row.doc_id < 24000:
            hot_copies_by_size[row["size"]].append(row.copies)
    assert (
        abs(
            sum(hot_copies_by_size[1])
            + 20 * sum(hot_copies_by_size[20])
            - 0.24 * 315_000
        )
        <= 10 + 1e-6
    )
    assert [
        sum(copies) / len(copies) for copies in hot_copies_by_size.values()
    ] == pytest.approx([0.3, 0.3], abs=0.015)


def test_edge_case_rows_are_upsampled_unchanged(spark):
    rows = [(*row, None) for row in make_edge_case_rows()] + [
        (1, generate_text(1, 1_000_000), "unweighted")
    ]
    docs_df = with_clashing_columns(documents(spark, rows, DOCUMENTS_SCHEMA))
    weights_df = documents(spark, [(None, 1.0)], "source string, weight double")
    expected = [
        row
        for row in docs_df.collect()
        if row.source is None and (row.text or "").strip()
    ]
    assert sort_rows(mixed(docs_df, weights_df).collect()) == sort_rows(expected * 3)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "a"), (2, " ", None)]], ids=["empty", "no words"]
)
def test_empty_or_blank_corpus_yields_zero_targets_and_copies(spark, rows):
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    plan = build_mixing_plan(docs_df, assign_cyclic_weights(docs_df)).collect()
    assert [(row.target, row.copies) for row in plan] == [(0, 0)] * len(rows)
