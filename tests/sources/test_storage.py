from types import SimpleNamespace

import pytest

from touchline.sources.storage import materialize, get_shared_dir
from touchline.sources.warehouse import Table, Warehouse

NUMBERS = Table("gold.numbers", "gold", "A test's numbers")


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_configured_shared_dir():
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(stub_spark)


def test_replacing_table_updates_catalog_schema(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(NUMBERS, spark.range(5))
    written_df = warehouse.replace(
        NUMBERS, spark.sql("SELECT 'one' AS word"), stamp="last_updated"
    )

    assert written_df.collect() == [("one",)]
    assert spark.table(NUMBERS.name).dtypes == [
        ("word", "string"),
        ("last_updated", "timestamp_ntz"),
    ]
    assert warehouse.describe(NUMBERS)["Comment"] == NUMBERS.comment
    assert warehouse.describe(NUMBERS)["Table Properties"] == "[quality=gold]"
