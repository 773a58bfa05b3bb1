"""Warehouse backed by folders of Parquet files."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from weirflow.sinks.warehouse import DIVERTED_COLUMN, IS_DIVERTED_COLUMN, Warehouse
from weirflow.storage import RunFolderRegistry, StoragePath, write_by_value

_VISIBLE_FOLDER_PATTERN = re.compile(r"[^\W_][\w. -]*")


class ParquetWarehouse(Warehouse):
    """A warehouse with one folder per table and one subfolder per load.

    Each table's schema is stored alongside its data files, so adding a column is a metadata-only
    change and reads need no schema inference from Parquet footers. Files have no auto-increment
    support, so `generated_key` is ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = StoragePath(spark, path)
        self._routing = RunFolderRegistry(self._root / "_routing")

    def tables(self) -> list[str]:
        return [name for name in self._root.names() if self._schemas(name).names()]

    def schema(self, table: str) -> StructType:
        folder = self._schemas(table)
        versions = folder.names()
        if not versions:
            raise KeyError(f"There is no table {table} in {self._root}")
        return StructType.fromJson((folder / versions[-1]).read_json())

    def create(
        self, table: str, schema: StructType, generated_key: str | None = None
    ) -> None:
        if not _VISIBLE_FOLDER_PATTERN.fullmatch(table):
            raise ValueError(f"The table name {table!r} cannot be the name of a folder")
        if (self._root / table).names():
            raise FileExistsError(f"{self._root / table} holds files of something else")
        self._save_schema(table, schema)

    def add_columns(self, table: str, columns: StructType) -> None:
        self._save_schema(table, StructType([*self.schema(table), *columns]))

    def append(self, table: str, df: DataFrame, load_id: str) -> None:
        self.check_columns(table, df)
        self._load(table, load_id).create_once(df.write.parquet)

    def append_routed(
        self, table: str, side_table: str, df: DataFrame, load_id: str
    ) -> None:
        """Stage both outputs in a single pass without caching, to support loads of any size.

        The main output's files are then moved into their table; only diverted rows are copied.
        The moved files therefore retain an all-null `__diverted` column, which `read` omits.
        """
        if self._load(side_table, load_id).exists():
            return
        self.check_columns(table, df.drop(DIVERTED_COLUMN))
        flagged_df = df.withColumn(IS_DIVERTED_COLUMN, col(DIVERTED_COLUMN).isNotNull())
        staging_path = self._routing.create(
            load_id, partial(write_by_value, flagged_df, IS_DIVERTED_COLUMN)
        )
        main_path, side_path = (
            staging_path / f"{IS_DIVERTED_COLUMN}={flag}" for flag in ("false", "true")
        )
        if not self._load(table, load_id).exists():
            main_path.make_folder()
            main_path.move_to(self._load(table, load_id))
        side_path.make_folder()
        diverted_df = self.spark.read.schema(df.select(DIVERTED_COLUMN).schema).parquet(
            str(side_path)
        )
        self.append(side_table, diverted_df.select(f"{DIVERTED_COLUMN}.*"), load_id)
        self._routing.remove(load_id)

    def read(self, table: str, load_id: str | None = None) -> DataFrame:
        folder = self._load(table, load_id) if load_id else self._root / table
        reader = self.spark.read.schema(self.schema(table))
        return reader.parquet(str(folder), recursiveFileLookup=True)

    def _load(self, table: str, load_id: str) -> StoragePath:
        return self._root / f"{table}/load={load_id}"

    def _schemas(self, table: str) -> StoragePath:
        return self._root / f"{table}/_schema"

    def _save_schema(self, table: str, schema: StructType) -> None:
        folder = self._schemas(table)
        if not (folder / f"{len(folder.names()) + 1:06d}.json").create_json(
            schema.jsonValue()
        ):
            raise RuntimeError(
                f"Another job changed the columns of {table} at the same moment"
            )
