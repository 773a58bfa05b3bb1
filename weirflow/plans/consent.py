"""Enforce user consent on stored historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirflow.frames import union_by_name
from weirflow.operators import consent
from weirflow.sources.captured import (
    resolve_output_folder,
    read_log,
    read_table,
    table_path,
)
from weirflow.storage import StoragePath, materialize
from weirflow.topics import APP_EVENTS, APP_TOPIC, QUARANTINE

_ERASURE_TARGETS = {
    "stored_events": (APP_EVENTS.name, consent.erase_from_events, consent.PERSONAL_IDS),
    "stored_rejects": (
        QUARANTINE.name,
        consent.erase_from_rejects,
        ("json_data_string",),
    ),
}


def erase_without_consent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the events and quarantine tables without the personal IDs of opted-out installs.

    Each table is written under its original name, alongside a list of the changed rows, and then
    rescanned to verify that the erasure is complete. Returns the values as written.
    """
    output_dir = resolve_output_folder(
        spark, data_dir, output_dir, "erased", "topic_log", *_ERASURE_TARGETS
    )
    records_df = read_log(spark, data_dir, APP_TOPIC)
    opted_out_df = materialize(
        consent.refusing_installs(records_df), "refusing-installs"
    )

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        StoragePath(spark, table_path(output_dir, name)).create_once(df.write.parquet)
        return read_table(spark, output_dir, name)

    reports = []
    for source, (table_name, erase, columns) in _ERASURE_TARGETS.items():
        erasure = erase(read_table(spark, data_dir, source), opted_out_df)
        written_df = write_and_reload(erasure.rows, source)
        changed_df = write_and_reload(
            erasure.changed.distinct(), f"erased_from_{source}"
        )
        if not erase(written_df, opted_out_df).changed.isEmpty():
            raise RuntimeError(
                f"The rewritten {source} still hold ids of refusing installs"
            )
        flagged_df = written_df.join(
            changed_df.withColumn("erased", lit(True)), "row_id", "left"
        )
        is_erased = col("erased").isNotNull().alias("erased")
        reports.append(
            flagged_df.select(
                lit(table_name).alias("table_name"), "row_id", is_erased, *columns
            )
        )
    return union_by_name(*reports)
