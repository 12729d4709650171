from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_quality import EXAMPLES, junk
from tests.llm.texts import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(777, 40)


def write_corpus(spark, data_dir, texts, labels, benchmark_items) -> str:
    rows = [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], None)
        for doc_id, text in texts
    ]
    tables = {
        "documents": documents(spark, rows, DOCUMENTS_SCHEMA),
        "labels": documents(spark, labels, "doc_id long, quality int"),
        "benchmark": documents(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        with_clashing_columns(df).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = generate_text(400, 3000)
    injected_rows = [
        (400, original),
        (401, replace_words(original, 2500)),
        (402, original),
        (403, junk(403)),
    ]
    injected_rows.append(
        (404, f"{generate_text(404, 200)} {replace_words(BENCHMARK_TEXT, 8)}")
    )
    texts = [row[:2] for row in EXAMPLES] + injected_rows + make_edge_case_rows(2000)
    data_dir = write_corpus(
        spark,
        tmp_path,
        texts,
        [(doc_id, label) for doc_id, _, label in EXAMPLES],
        [(1, BENCHMARK_TEXT)],
    )

    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_dtypes or name == "sharding"
        ids_by_stage[name] = Counter(
            row.doc_id
            for row in docs_df.filter("doc_id < 9000").select("doc_id").collect()
        )

    high_quality_ids = Counter(doc_id for doc_id, _, label in EXAMPLES if label)
    assert ids_by_stage["quality"] == high_quality_ids + Counter([400, 401, 402, 404])
    assert ids_by_stage["near_dedup"] == high_quality_ids + Counter([400, 404])
    assert ids_by_stage["decontamination"] == high_quality_ids + Counter([400])
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
        and 1 < max(ids_by_stage["mixing"].values()) <= 3
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert docs_df.select("shard").distinct().count() == 24
    assert docs_df.select("shard", "slot").distinct().count() == docs_df.count()


def test_drop_near_duplicates_does_not_broadcast_variants(spark, simhash_joins):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id % 5, 50)) for doc_id in range(10)]
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, "")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(5))
    assert {
        strategy for strategy, join_keys in simhash_joins if "variant" in join_keys
    } == {"SortMergeJoin"}


@pytest.mark.parametrize("texts", [[], [(None, None)]], ids=["empty", "all null"])
def test_empty_or_null_corpus_produces_no_shards(spark, tmp_path, texts):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, [], []))
    assert result_df.columns[-2:] == ["shard", "slot"]
    assert result_df.collect() == []
