"""Test helpers for writing, reading and querying captured tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import ADDED_COLUMNS, Row
from weirflow.topics import APP_EVENTS

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_STORED_STRING_COLUMNS = [
    *APP_EVENTS.without(*ADDED_COLUMNS).field_names,
    "legacy_source",
]
SCHEMAS = {
    "topic_log": {
        "msg_offset": _LONG,
        "topic": _TEXT,
        "partition_no": _INT,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "msg_time": _TIME,
        "timestamp_type": _INT,
        "headers": pa.list_(pa.struct({"key": _TEXT, "value": pa.binary()})),
    },
    "collector_requests": {
        "request_id": _LONG,
        "received_at": _TIME,
        "path_name": _TEXT,
        "remote_ip": _TEXT,
        "body": _TEXT,
    },
    "stored_events": {"row_id": _LONG, **dict.fromkeys(_STORED_STRING_COLUMNS, _TEXT)},
    "stored_rejects": {
        "row_id": _LONG,
        "json_data_string": _TEXT,
        "error_reason": _TEXT,
        "path": _TEXT,
        "event_time": pa.date32(),
    },
    "checkpoint_offsets": {
        "batch_id": _LONG,
        "query_name": _TEXT,
        "topic": _TEXT,
        "partition_no": _INT,
        "start_offset": _LONG,
        "end_offset": _LONG,
        "planned_at": _TIME,
        "committed_at": _TIME,
    },
    "declared_columns": {
        "table_name": _TEXT,
        "column_name": _TEXT,
        "ordinal": _INT,
        "declared_type": _TEXT,
        "is_nullable": pa.bool_(),
        "is_primary_key": pa.bool_(),
    },
    "catalog_columns": {
        "database_name": _TEXT,
        "table_name": _TEXT,
        "column_name": _TEXT,
        "ordinal": _INT,
        "data_type": _TEXT,
        "is_nullable": pa.bool_(),
    },
}


def make_arrow_table(table: str, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table with the captured table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table]))


def make_dataframe(spark: SparkSession, table: str, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame with the captured table's schema, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(table, rows))


@dataclass(frozen=True)
class Capture:
    folder: Path

    @classmethod
    def create(cls, folder: Path, **tables: list[Row]) -> Capture:
        """Create a capture with the given rows, leaving unspecified tables empty."""
        capture = cls(folder)
        capture.add(**{**dict.fromkeys(SCHEMAS, ()), **tables})
        return capture

    def __str__(self) -> str:
        return str(self.folder)

    def path(self, table: str) -> Path:
        return self.folder / f"{table}.parquet"

    def add(self, **tables: list[Row]) -> None:
        """Append rows by writing one new Parquet file to each of the given tables."""
        for table, rows in tables.items():
            folder = self.path(table)
            folder.mkdir(parents=True, exist_ok=True)
            file_name = f"part-{len(list(folder.glob('*.parquet')))}.parquet"
            pq.write_table(make_arrow_table(table, rows), folder / "_arriving")
            (folder / "_arriving").rename(folder / file_name)

    def rows(self, table: str) -> list[Row]:
        return pq.read_table(self.path(table)).to_pylist()

    def query(self, sql: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                path = self.path(table)
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table)
            return connection.sql(sql).to_arrow_table()
