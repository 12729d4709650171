import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import (
    documents,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from touchline.llm.components import find_component_roots
from touchline.llm.queries import near_duplicate_classes
from touchline.llm.simhash import SimHash
from touchline.session import session_setting


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def compute_reference_components(fingerprints: dict, max_distance: int) -> dict:
    """Map each node to the smallest node in its connected component.

    Two nodes are adjacent if the Hamming distance between their fingerprints is at most ``max_distance``.
    """
    roots = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += [
                    other
                    for other in fingerprints
                    if (fingerprints[node] ^ fingerprints[other]).bit_count()
                    <= max_distance
                ]
    return roots


def test_fingerprints_match_reference_implementation(spark):
    texts = [text for _, text in make_edge_case_rows(70_000)] + [
        "One",
        "ONE two",
        "É a\x0bb\x1cc\xa0d e",
        "a b c d",
        "a a a a b",
    ]
    actual = (
        documents(spark, enumerate(texts))
        .select(SimHash().fingerprint(F.col("text")))
        .collect()
    )
    assert [row[0] % 2**64 for row in actual] == list(map(fingerprint, texts))


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(1, 256), (3, 256), (3, 8), (4, 16)]
)
def test_links_preserve_connectivity_in_dense_clusters(spark, distance, tile_size):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(700):
        base = fingerprints[0] if rng.random() < 0.4 else rng.choice(fingerprints)
        fingerprints.append(
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 2))
            )
        )
    signed_to_unsigned = {value - 2**63: value for value in fingerprints}
    edges_df = SimHash(max_distance=distance, tile_size=tile_size).links(
        documents(spark, zip(signed_to_unsigned), "fingerprint long")
    )
    expected = {
        node: root
        for node, root in compute_reference_components(
            signed_to_unsigned, distance
        ).items()
        if node != root
    }
    assert sorted(map(tuple, find_component_roots(edges_df).collect())) == sorted(
        expected.items()
    )


def test_finds_chain_and_star_components_across_partitions(spark):
    nodes = random.Random(1).sample(range(5000), 3000)
    chain = nodes[:1500]
    hub = nodes[1500]
    spokes = nodes[1501:]
    edges = [*zip(chain, chain[1:]), *((hub, spoke) for spoke in spokes), (9000, 9000)]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = find_component_roots(
            documents(spark, edges, "a long, b long")
        ).collect()
    expected = [
        (node, min(component))
        for component in (chain, nodes[1500:])
        for node in component
        if node != min(component)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 4000)
    near_duplicates = [
        (3, replace_words(text, 3000)),
        (2, text),
        (None, text),
        (4, text.upper()),
    ]
    df = with_clashing_columns(
        documents(spark, make_edge_case_rows() + near_duplicates)
    )
    rows = df.collect()
    expected = [rows[i] for i in (0, 3, 4, 5, 6, 9, 10, 11, 14)]
    assert sort_rows(SimHash().deduplicated(df).collect()) == sort_rows(expected)


def test_segment_index_is_not_broadcast(spark, simhash_joins):
    components_df = SimHash().classes(
        documents(
            spark, [(doc_id, generate_text(doc_id % 5, 50)) for doc_id in range(10)]
        )
    )
    assert {row.doc_id: row.component_id for row in components_df.collect()} == {
        doc_id: doc_id % 5 for doc_id in range(10)
    }
    assert {
        strategy for strategy, join_keys in simhash_joins if "segment" in join_keys
    } == {"SortMergeJoin"}


def test_handles_empty_input(spark):
    assert SimHash().deduplicated(documents(spark, [])).collect() == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    fingerprints = {row.doc_id: fingerprint(row.text) for row in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in compute_reference_components(fingerprints, 3).items()
    ]
    assert sort_rows(near_duplicate_classes(spark, sample_dir).collect()) == sort_rows(
        expected
    )
