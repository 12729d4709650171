"""The warehouse: Parquet tables under one root, each registered in the session's catalog."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.functions.clock import utc_now
from touchline.sources.storage import Location, new_scratch_path

log = logging.getLogger(__name__)

NAMESPACES = ("bronze", "silver", "gold", "ml", "live")


@dataclass(frozen=True)
class Table:
    """A warehouse table definition: its ``namespace.name``, quality level and description.

    ``checks`` are SQL aggregates that are evaluated and logged after the table is overwritten.
    """

    name: str
    quality: str
    comment: str
    checks: tuple[str, ...] = ()

    @property
    def namespace(self) -> str:
        return self.name.partition(".")[0]


class Warehouse:
    """Manages tables stored at ``root/namespace/name``. ``root`` defaults to a new shared scratch directory.

    Tables are read by path, so existing DataFrames are unaffected if another warehouse later
    registers the same catalog name.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouses")
        )

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name.replace('.', '/')}"

    def state(self, table: Table) -> Location:
        """Return the directory for a table's checkpoint, layout and staged changes, separate from its data."""
        return Location(self.spark, f"{self.root}/_state/{table.name}")

    def checkpoint(self, table: Table) -> Location:
        """Return the checkpoint location of the streaming query that writes the table."""
        return self.state(table) / "checkpoint"

    def completion_mark(self, table: Table) -> Location:
        """Return the location of the ``_SUCCESS`` marker created at the end of each write."""
        return Location(self.spark, f"{self.path(table)}/_SUCCESS")

    def has(self, table: Table) -> bool:
        """Return whether a write to the table has completed."""
        return self.completion_mark(table).exists()

    def read(self, table: Table, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. If ``schema`` is given, a missing table returns an empty DataFrame."""
        path = self.path(table)
        if schema is None:
            return self.spark.read.parquet(path)
        paths = [path] if Location(self.spark, path).exists() else []
        return self.spark.read.schema(schema).parquet(*paths)

    def read_or(self, table: Table, fallback: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it exists, otherwise return the result of ``fallback``."""
        return self.read(table) if self.has(table) else fallback()

    def replace(
        self, table: Table, df: DataFrame, stamp: str | None = None
    ) -> DataFrame:
        """Overwrite a table's data and schema, log its checks and return ``df`` as read back from storage.

        ``stamp`` names an optional audit column for the write timestamp.
        """
        output_df = df.withColumn(stamp, utc_now()) if stamp else df
        output_df.write.mode("overwrite").option("compression", "snappy").parquet(
            self.path(table)
        )
        self.register(table, output_df.schema)
        written_df = self.read(table, df.schema)
        if table.checks:
            log.info(
                "%s holds %s",
                table.name,
                written_df.selectExpr(*table.checks).first().asDict(),
            )
        return written_df

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return the full table."""
        df.write.mode("append").parquet(self.path(table))
        self.register(table, df.schema)
        return self.read(table, df.schema)

    def register(
        self, table: Table, schema: StructType, partition_column: str | None = None
    ) -> None:
        """Register the table's directory as an external table, creating the namespace if needed."""
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({partition_column} bigint)" if partition_column else ""
        )
        location = Location(self.spark, self.path(table)).full_path()
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {table.namespace}")
        self.spark.sql(f"DROP TABLE IF EXISTS {table.name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.name} ({columns}) USING parquet {partition_clause} "
            f"LOCATION {_quote_sql_string(location)} COMMENT {_quote_sql_string(table.comment)} "
            f"TBLPROPERTIES ('quality' = {_quote_sql_string(table.quality)})"
        )

    def attach(self) -> None:
        """Register stored tables missing from the catalog, which starts empty when there is no metastore."""
        catalog = self.spark.catalog
        for namespace in NAMESPACES:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
            namespace_dir = Location(self.spark, f"{self.root}/{namespace}")
            for table_name in namespace_dir.child_names():
                qualified_name = f"{namespace}.`{table_name}`"
                if catalog.tableExists(qualified_name):
                    continue
                try:
                    catalog.createTable(
                        qualified_name,
                        (namespace_dir / table_name).full_path(),
                        "parquet",
                    )
                except AnalysisException as error:
                    log.warning(
                        "%s is not attached: %s", qualified_name, error.getCondition()
                    )
                    continue
                if any(
                    column.isPartition for column in catalog.listColumns(qualified_name)
                ):
                    catalog.recoverPartitions(qualified_name)

    def describe(self, table: Table) -> dict[str, str]:
        """Return a table's catalog metadata: column types, location, comment and properties."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table.name}").collect()
        return {row.col_name: row.data_type for row in rows if row.data_type}


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
