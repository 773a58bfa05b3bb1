"""Warehouse backed by Spark catalog tables, which can be queried with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from weirflow.frames import quoted
from weirflow.sinks.warehouse import LOAD_ID_COLUMN, Warehouse


class CatalogWarehouse(Warehouse):
    """Managed tables in an existing namespace, such as `events` or `lake.events`.

    Each table is partitioned by load ID, and loads already present are skipped. Writes are
    exactly-once if `table_format` appends atomically, as Delta Lake and Iceberg do even on
    object stores.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, table_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self._namespace = ".".join(map(quoted, namespace.split(".")))
        self._format = table_format

    def tables(self) -> list[str]:
        catalog_tables = self.spark.catalog.listTables(self._namespace)
        return sorted(table.name for table in catalog_tables if not table.isTemporary)

    def schema(self, table: str) -> StructType:
        return self.read(table).schema

    def create(
        self, table: str, schema: StructType, generated_key: str | None = None
    ) -> None:
        table_schema = StructType(
            [*schema, StructField(LOAD_ID_COLUMN, StringType())]
        ).toNullable()
        self.spark.sql(
            f"CREATE TABLE {self._name(table)} ({table_schema.toDDL()}) "
            f"USING {quoted(self._format)} PARTITIONED BY ({LOAD_ID_COLUMN})"
        )

    def add_columns(self, table: str, columns: StructType) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._name(table)} ADD COLUMNS ({columns.toDDL()})"
        )

    def append(self, table: str, df: DataFrame, load_id: str) -> None:
        self.check_columns(table, df)
        if self.read(table, load_id).isEmpty():
            load_df = df.withColumn(LOAD_ID_COLUMN, lit(load_id))
            load_df.to(self._current(table).schema).write.insertInto(self._name(table))

    def read(self, table: str, load_id: str | None = None) -> DataFrame:
        df = self._current(table)
        return (df.filter(col(LOAD_ID_COLUMN) == load_id) if load_id else df).drop(
            LOAD_ID_COLUMN
        )

    def _current(self, table: str) -> DataFrame:
        # Streaming queries write through their own session, leaving this one's file listing stale.
        self.spark.catalog.refreshTable(self._name(table))
        return self.spark.table(self._name(table))

    def _name(self, table: str) -> str:
        return f"{self._namespace}.{quoted(table)}"
