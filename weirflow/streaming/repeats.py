"""Streaming deduplication without a watermark, so duplicates are dropped however late they are."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_json, when

from weirflow.declarations import DeclaredTable
from weirflow.frames import evaluate_once, get_first_per_key
from weirflow.functions.messages import parse_message
from weirflow.functions.values import UTC_TIMESTAMP_OPTIONS, bind, fingerprint
from weirflow.offsets import POSITION_COLUMNS
from weirflow.operators.schemas import topic_to_table_name
from weirflow.operators.validation import has_required_fields


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per key over the lifetime of a stream, storing each key once in state."""
    return deduplicate_within_partitions(stream, key).dropDuplicates([key])


def deduplicate_within_partitions(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle or state.

    Streaming queries do not deduplicate before the shuffle, so a hot key would overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_keys = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            yield batch.take(np.unique(encoded_keys, return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_events(
    records: DataFrame, tables: Iterable[DeclaredTable]
) -> DataFrame:
    """Deduplicate valid records, using their table's required fields as the event key.

    Records without an event key pass through and are not stored in state.
    """
    key_hashes = [_hash_event_key(table) for table in tables if table.required_names]
    if not key_hashes:
        return records
    keyed_df = evaluate_once(records, "identity", coalesce(*key_hashes))
    valid_df = keyed_df.filter("identity IS NOT NULL")
    if records.isStreaming:
        deduplicated = deduplicate_stream(valid_df, "identity")
    else:
        deduplicated = get_first_per_key(
            valid_df, ["identity"], POSITION_COLUMNS, records.columns
        )
    return deduplicated.unionByName(keyed_df.filter("identity IS NULL")).drop(
        "identity"
    )


def _hash_event_key(table: DeclaredTable) -> Column:
    """Hash the required fields, or return null unless the record is a valid one for this table."""

    def hash_if_valid(fields: Column) -> Column:
        key_hash = fingerprint(lit(table.name), to_json(fields, UTC_TIMESTAMP_OPTIONS))
        return when(has_required_fields(fields, table), key_hash)

    parsed = parse_message(col("msg_value").cast("string"), table.narrowed().fields)
    return when(topic_to_table_name() == table.name, bind(parsed, hash_if_valid))
