"""Payload profiling reports for maintaining the table declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weirflow.operators import profiling
from weirflow.sources.captured import (
    read_declaration,
    read_declarations,
    read_log,
    read_log_repartitioned,
)
from weirflow.topics import APP_EVENTS, APP_TOPIC


def field_presence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each declared app event field is missing, null, empty or populated."""
    table = read_declaration(spark, data_dir, APP_EVENTS.name)
    return profiling.profile_field_presence(
        read_log_repartitioned(spark, data_dir, APP_TOPIC), table
    )


def required_field_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records whose validity would change if a column became required or optional."""
    table = read_declaration(spark, data_dir, APP_EVENTS.name)
    return profiling.compute_nullability_impact(
        read_log_repartitioned(spark, data_dir, APP_TOPIC), table
    )


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undeclared payload fields, which the loader silently drops."""
    tables = list(read_declarations(spark, data_dir).values())
    return profiling.find_dropped_fields(
        read_log_repartitioned(spark, data_dir), tables
    )


def rescue_undeclared_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the values the loader drops, by log position, before log retention expires."""
    tables = list(read_declarations(spark, data_dir).values())
    return profiling.extract_dropped_values(
        read_log_repartitioned(spark, data_dir), tables
    )


def type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values parsed as null because of a type mismatch, by column and JSON type."""
    tables = list(read_declarations(spark, data_dir).values())
    return profiling.find_type_mismatches(read_log(spark, data_dir), tables)


def propose_declaration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a table declaration for each undeclared topic from all of its messages."""
    return profiling.propose_columns(
        read_log(spark, data_dir), read_declarations(spark, data_dir)
    )


def message_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group messages by their set of field names to identify the payload versions in use."""
    return profiling.group_by_field_set(read_log_repartitioned(spark, data_dir))


def nested_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON leaf path in the messages, since the loader stores nested values as strings."""
    return profiling.extract_leaf_paths(read_log_repartitioned(spark, data_dir))
