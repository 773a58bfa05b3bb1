"""The interface the loader uses to create tables, evolve their schemas and append rows."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from weirflow.declarations import DeclaredTable, to_declared_type
from weirflow.frames import cached, compute_rows_digest, create_local_dataframe, quoted
from weirflow.operators.schemas import CATALOG_SCHEMA
from weirflow.session import CASE_SENSITIVE, find_ambiguous_columns

logger = logging.getLogger(__name__)

DIVERTED_COLUMN = "__diverted"
IS_DIVERTED_COLUMN = "__is_diverted"
# Stores each row's load ID in backends that do not use one folder per load.
LOAD_ID_COLUMN = "__load_id"
INTERNAL_COLUMNS = (DIVERTED_COLUMN, IS_DIVERTED_COLUMN, LOAD_ID_COLUMN)


class Warehouse(ABC):
    """A collection of append-only tables with additive schema evolution."""

    spark: SparkSession
    # Whether a loader may add metadata columns, such as each row's log position.
    takes_extra_columns = True

    @abstractmethod
    def tables(self) -> list[str]:
        """Return the names of the existing tables."""

    @abstractmethod
    def schema(self, table: str) -> StructType:
        """Return the schema of an existing table, as reported by the backend."""

    @abstractmethod
    def create(
        self, table: str, schema: StructType, generated_key: str | None = None
    ) -> None:
        """Create an empty table, with `generated_key` as an auto-increment column if supported."""

    @abstractmethod
    def add_columns(self, table: str, columns: StructType) -> None:
        """Add nullable columns after the existing ones, without rewriting any data."""

    @abstractmethod
    def append(self, table: str, df: DataFrame, load_id: str) -> None:
        """Append rows, matching columns by name. Idempotent for a given `load_id`."""

    @abstractmethod
    def read(self, table: str, load_id: str | None = None) -> DataFrame:
        """Read a table or a single load. Columns added after a row was written are null."""

    def append_routed(
        self, table: str, side_table: str, df: DataFrame, load_id: str
    ) -> None:
        """Route each row to one of two tables, evaluating `df` only once.

        If a row's `DIVERTED_COLUMN` struct is non-null, that struct goes to `side_table` instead.
        """
        is_diverted = col(DIVERTED_COLUMN).isNotNull()
        with cached(df):
            self.append(table, df.filter(~is_diverted).drop(DIVERTED_COLUMN), load_id)
            self.append(
                side_table,
                df.filter(is_diverted).select(f"{DIVERTED_COLUMN}.*"),
                load_id,
            )

    def catalog(self, database_name: str) -> DataFrame:
        """Return one row per existing column, for comparison with the declarations."""
        rows = [
            (
                database_name,
                table,
                field.name,
                ordinal,
                to_declared_type(field.dataType),
                field.nullable,
            )
            for table in self.tables()
            for ordinal, field in enumerate(self.schema(table), start=1)
        ]
        return create_local_dataframe(self.spark, rows, CATALOG_SCHEMA)

    def reconcile(
        self, declaration: DeclaredTable, extra_fields: Iterable[StructField] = ()
    ) -> list[str]:
        """Create a declared table or add its missing columns; return the added column names.

        Columns are never dropped, renamed or retyped. Added columns are nullable even if declared
        required, because existing rows have no value for them. `extra_fields` are included
        alongside the declared columns.
        """
        return self.ensure(
            declaration.name,
            StructType([*extra_fields, *declaration.schema]),
            declaration.primary_key,
        )

    def ensure(
        self, table: str, target_schema: StructType, generated_key: str | None = None
    ) -> list[str]:
        """Like `reconcile`, for a table described by a Spark schema."""
        if table not in self.tables():
            self._check_names(table, target_schema.names)
            self.create(table, target_schema, generated_key)
            logger.info("Created table %s", table)
            return []
        missing_fields = self.missing_columns(table, target_schema)
        if not missing_fields:
            logger.info("Table %s lacks no column", table)
            return []
        self._check_names(table, self.schema(table).names + missing_fields.names)
        self.add_columns(table, missing_fields.toNullable())
        for name in missing_fields.names:
            logger.info("Table %s has the new column %s", table, name)
        return missing_fields.names

    def missing_columns(self, table: str, target_schema: StructType) -> StructType:
        """Return the fields of `target_schema` missing from an existing table, by exact name."""
        existing_names = self.schema(table).names
        return StructType(
            [field for field in target_schema if field.name not in existing_names]
        )

    def check_columns(self, table: str, df: DataFrame) -> None:
        """Raise ValueError if any column of `df` is missing from the table or differs in type."""
        column_types = {
            field.name: field.dataType.simpleString() for field in self.schema(table)
        }
        if mismatches := [
            name for name, dtype in df.dtypes if column_types.get(name) != dtype
        ]:
            raise ValueError(
                f"Table {table} lacks these columns or has other types: {mismatches}"
            )

    def copy_in(self, table: str, df: DataFrame) -> None:
        """Initialize a table from `df`; raise if it was already initialized with different rows."""
        table_existed = table in self.tables()
        self.ensure(table, df.schema)
        self.append(table, df, "initial")
        if table_existed:
            initial_df = self.read(table, "initial").select(*map(quoted, df.columns))
            if compute_rows_digest(initial_df) != compute_rows_digest(df):
                raise FileExistsError(f"Table {table} began as a copy of other rows")

    def _check_names(self, table: str, names: list[str]) -> None:
        if reserved := [name for name in names if name.lower() in INTERNAL_COLUMNS]:
            raise ValueError(f"The column names {reserved} of {table} are reserved")
        if ambiguous := find_ambiguous_columns(self.spark, names):
            raise ValueError(
                f"Set {CASE_SENSITIVE} to tell the columns {ambiguous} of {table} apart"
            )
