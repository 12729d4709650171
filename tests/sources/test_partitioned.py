from pathlib import Path

import pytest

from touchline.sources.partitioned import BatchLog, BucketedTable
from touchline.sources.warehouse import Table, Warehouse

NOTES = Table("silver.notes", "silver", "Rows for the tests")


@pytest.fixture
def notes(spark):
    return lambda keys, text="old": spark.createDataFrame(
        [(key, text) for key in keys], "key bigint, text string"
    )


@pytest.fixture
def open_table(spark, warehouse_dir, notes):
    return lambda buckets=4: BucketedTable.by(
        "key", Warehouse(spark, warehouse_dir), NOTES, notes([]).schema, buckets
    )


def list_data_files(warehouse_dir):
    return set(Path(warehouse_dir, "silver/notes").glob("*/*.parquet"))


def test_replace_rewrites_only_affected_bucket(spark, warehouse_dir, open_table, notes):
    open_table().overwrite(notes(range(20)))
    files_before = list_data_files(warehouse_dir)

    open_table(buckets=99).replace(notes([3]).select("key"), notes([3], "new"))

    assert len(files_before - list_data_files(warehouse_dir)) == 1
    stored_df = spark.table(NOTES.name).select("key", "text")
    assert sorted(stored_df.collect()) == [
        (key, "new" if key == 3 else "old") for key in range(20)
    ]


def test_replace_can_delete_last_row_in_bucket(open_table, notes):
    table = open_table()
    table.overwrite(notes([1]))
    table.replace(notes([1]).select("key"), notes([]))
    assert table.read().isEmpty()


def test_opening_table_recovers_interrupted_overwrite(
    warehouse_dir, open_table, notes, monkeypatch
):
    table = open_table(buckets=1)
    table.overwrite(notes([1, 2]))

    def fail_after_clearing_bucket(*_):
        for file in list_data_files(warehouse_dir):
            file.unlink()
        raise InterruptedError

    monkeypatch.setattr(table, "write_buckets", fail_after_clearing_bucket)
    with pytest.raises(InterruptedError):
        table.replace(notes([2]).select("key"), notes([2], "new"))

    assert sorted(open_table().read().collect()) == [(1, "old"), (2, "new")]


def test_new_period_preserves_old_buckets_and_old_keys_remain_updatable(
    spark, warehouse_dir, notes
):
    table = BucketedTable.by(
        "key",
        Warehouse(spark, warehouse_dir),
        NOTES,
        notes([]).schema,
        2,
        period="key div 6",
    )
    table.replace(notes(range(6)).select("key"), notes(range(6)))
    files_before = list_data_files(warehouse_dir)

    table.replace(notes(range(6, 12)).select("key"), notes(range(6, 12)))
    assert (
        files_before < list_data_files(warehouse_dir)
        and len(list_data_files(warehouse_dir)) == 4
    )

    table.replace(notes([0]).select("key"), notes([0], "new"))
    assert sorted(table.read().collect()) == [
        (key, "old" if key else "new") for key in range(12)
    ]


def test_batch_replay_is_idempotent(spark, warehouse_dir, notes):
    log = BatchLog(Warehouse(spark, warehouse_dir), NOTES, notes([]).schema)
    for batch_id in (0, 1, 1):
        log.write(notes([batch_id]), batch_id)
    assert sorted(log.read().collect()) == [(0, "old"), (1, "old")]
    assert spark.table(NOTES.name).count() == 2
