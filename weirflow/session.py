"""SparkSession setup for the CLI, and configuration scoped to a single job step."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

CASE_SENSITIVE = "spark.sql.caseSensitive"


def build_session(
    app_name: str = "weirflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    log_level: str = "WARN",
) -> SparkSession:
    """Get or create a SparkSession. Jobs do not depend on these settings and can use any session.

    Unspecified settings, such as the master or connector packages, come from spark-submit.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def find_ambiguous_columns(spark: SparkSession, names: Sequence[str]) -> list[str]:
    """Return the column names that collide ignoring case, unless the session is case-sensitive."""
    name_counts = Counter(name.lower() for name in names)
    collisions = [name for name in names if name_counts[name.lower()] > 1]
    return (
        []
        if collisions and spark.conf.get(CASE_SENSITIVE).lower() == "true"
        else collisions
    )


def get_session_for_columns(
    spark: SparkSession, columns_per_table: Iterable[Sequence[str]]
) -> SparkSession:
    """Return `spark`, or a case-sensitive copy if any table's column names are ambiguous in it."""
    if not any(find_ambiguous_columns(spark, names) for names in columns_per_table):
        return spark
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    new_session.conf.set(CASE_SENSITIVE, "true")
    return new_session
