import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest

from tests.llm.texts import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from touchline.llm.queries import document_shards
from touchline.llm.sharding import minimax_partition, sharded, write_shards


def compute_min_capacity(sizes, num_shards):
    """Return the minimum size of the largest shard, using dynamic programming over all contiguous partitions."""
    prefix_sums = list(accumulate(sizes, initial=0))
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split])
                for split in range(count + 1)
            )
            for count, total in enumerate(prefix_sums)
        ]
    return best[-1]


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    assert list(shards) == list(range(len(shards)))
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return list(shards.values())


def partition(spark, items, num_shards, **options):
    df = documents(
        spark,
        [(*item, row_id) for row_id, item in enumerate(items)],
        "group long, size long, id long",
    )
    shards = group_by_shard(
        minimax_partition(df, num_shards, ["id"], **options).collect()
    )
    assert [
        (row.group, row.id) for shard_rows in shards for row in shard_rows
    ] == sorted((group, row_id) for row_id, (group, _) in enumerate(items))
    assert all(
        prev_shard[-1].group != next_shard[0].group
        for prev_shard, next_shard in zip(shards, shards[1:])
    )
    return [sum(row["size"] for row in shard_rows) for shard_rows in shards]


@pytest.mark.parametrize(("shards", "fan_out"), [(1, 256), (7, 4), (24, 256), (24, 8)])
def test_minimizes_largest_shard_size(spark, shards, fan_out):
    rng = random.Random(shards)
    sizes = [int(rng.lognormvariate(5, 1)) + 1 for _ in range(300)]
    shard_sizes = partition(spark, list(enumerate(sizes)), shards, fan_out=fan_out)
    assert (len(shard_sizes), max(shard_sizes)) == (
        shards,
        compute_min_capacity(sizes, shards),
    )


def test_isolates_skewed_group_and_balances_remaining_shards(spark):
    items = [(group, 10) for group in range(601) if group != 200] + [(200, 10)] * 300
    assert partition(spark, items, 7) == [1000, 1000, 3000, 1000, 1000, 1000, 1000]


def test_all_shards_are_used_if_there_are_enough_groups(spark):
    assert sorted(partition(spark, [(group, 5) for group in range(7)], 6)) == [
        5,
        5,
        5,
        5,
        5,
        10,
    ]
    assert partition(spark, [(1, 5), (2, 1), (2, 1)], 6) == [5, 2]
    assert partition(spark, [(1, 1)], 6) == [1]
    assert partition(spark, [], 6) == []


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    df = with_clashing_columns(
        documents(
            spark,
            make_edge_case_rows()
            + [(seed, generate_text(seed % 9, 50)) for seed in range(30)],
        )
    )
    write_shards(sharded(df, 6), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    shards = group_by_shard(stored_df.collect())
    assert len(shards) == 6
    assert (
        sum(len({row.text or "" for row in shard_rows}) for shard_rows in shards)
        == 9 + 9
    )
    assert sort_rows(stored_df.drop("shard", "slot").collect()) == sort_rows(
        df.drop("shard", "slot").collect()
    )


def test_sample_data_produces_balanced_shards(spark, sample_dir):
    sharded_df = document_shards(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    shards = group_by_shard(sharded_df.collect())
    shard_sizes = [sum(row["size"] for row in shard_rows) for shard_rows in shards]
    assert len(shard_sizes) == 24 and max(shard_sizes) < 1.05 * sum(shard_sizes) / 24
    for row in shards[0]:
        assert (row["size"], row.text_crc32) == (
            len(row.text.encode()) + 8,
            zlib.crc32(row.text.encode()),
        )
