"""Profile message payloads against their declared schemas.

Each profile scans the log once and pre-aggregates within each task before shuffling.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    when,
)

from weirflow.declarations import PARSED_TYPES, DeclaredTable
from weirflow.frames import evaluate_once, string_array_literal
from weirflow.functions.messages import (
    field_names,
    parse_json_integer,
    json_kind,
    members,
    cast_to_declared_type,
)
from weirflow.functions.nested import LEAF_COUNTS_SCHEMA, count_leaves
from weirflow.functions.values import ascii_lower, bind, fingerprint, total
from weirflow.offsets import POSITION_COLUMNS
from weirflow.operators.schemas import (
    declarations_to_df,
    topic_to_table_name,
    find_topics_by_table,
)
from weirflow.operators.validation import flatten, validate

_DIGEST_BYTES = 32


def _message_text() -> Column:
    return col("msg_value").cast("string")


def _declared_fields(
    records_df: DataFrame, tables: Iterable[DeclaredTable]
) -> DataFrame:
    return declarations_to_df(records_df.sparkSession, tables).filter(
        ~col("is_primary_key")
    )


def _filter_records_for_tables(
    records_df: DataFrame, tables: Iterable[DeclaredTable]
) -> DataFrame:
    table_names = {table.name for table in tables}
    return records_df.filter(
        col("topic").isin(
            find_topics_by_table(records_df, lambda name: name in table_names)
        )
    )


def _explode_members_with_sentinel(*, marked: bool = False) -> Column:
    """Explode JSON members into rows, adding a null-named sentinel row for counting objects."""
    return inline(array_append(members(_message_text(), marked=marked), None))


def _explode_undeclared_members(
    records_df: DataFrame, tables: list[DeclaredTable]
) -> DataFrame:
    """Explode records of declared topics into one row per JSON member not in the table schema."""

    def is_undeclared(name: Column) -> Column:
        table_checks = (
            when(col("table_name") == table.name, ~name.isin(table.field_names))
            for table in tables
        )
        return coalesce(*table_checks, lit(False))

    return (
        _filter_records_for_tables(records_df, tables)
        .select("*", topic_to_table_name())
        .select("*", inline(members(_message_text(), named=is_undeclared)))
    )


def profile_field_presence(records_df: DataFrame, table: DeclaredTable) -> DataFrame:
    """Count the JSON objects in which each declared field is absent, null, empty or populated."""
    name = col("name")
    text = col("text")
    occurrences = col("count")
    is_shorter_than_digest = coalesce(octet_length(text), lit(0)) < _DIGEST_BYTES
    value_counts_df = (
        records_df.select(_explode_members_with_sentinel())
        .filter(name.isNull() | name.isin(table.field_names))
        .withColumn(
            "text",
            when(is_shorter_than_digest, text.cast("binary")).otherwise(
                fingerprint(text)
            ),
        )
        .groupBy("name", "text")
        .count()
    )
    length = octet_length(text)
    object_count = value_counts_df.agg(total(when(name.isNull(), occurrences))).scalar()
    field_counts_df = value_counts_df.groupBy(name.alias("column_name")).agg(
        F.sum(when(text.isNull(), occurrences)).alias("json_null"),
        F.sum(when(length == 0, occurrences)).alias("empty"),
        F.sum(when(length > 0, occurrences)).alias("filled"),
        count_if(length > 0).alias("distinct_values"),
    )
    count_cols = field_counts_df.columns[1:]
    totals = (total(column).alias(column) for column in count_cols)
    return (
        _declared_fields(records_df, [table])
        .select("column_name")
        .unionByName(field_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*totals, count("column_name").alias("named"))
        .filter(col("named") > 0)
        .withColumn(
            "absent", object_count - col("json_null") - col("empty") - col("filled")
        )
        .select("column_name", "absent", *count_cols)
    )


def find_dropped_fields(
    records_df: DataFrame, tables: list[DeclaredTable]
) -> DataFrame:
    """Find top-level fields that are sent to declared topics but are not in the table schema.

    `case_twin` is a declared field that differs only in case and is likely the intended name.
    """
    fields_df = _declared_fields(records_df, tables)
    case_variants_df = fields_df.groupBy(
        "table_name", ascii_lower(col("column_name")).alias("folded")
    ).agg(F.min("column_name").alias("case_twin"))
    dropped_fields_df = (
        _explode_undeclared_members(records_df, tables)
        .groupBy("topic", col("name").alias("field_name"))
        .agg(
            count("*").alias("records"),
            count("text").alias("non_null"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    return (
        dropped_fields_df.select(
            "*", topic_to_table_name(), ascii_lower(col("field_name")).alias("folded")
        )
        .join(case_variants_df, ["table_name", "folded"], "left")
        .select(*dropped_fields_df.columns, "case_twin")
    )


def extract_dropped_values(
    records_df: DataFrame, tables: list[DeclaredTable]
) -> DataFrame:
    """Return one row per non-null value of an undeclared field, without a shuffle."""
    return (
        _explode_undeclared_members(records_df, tables)
        .filter(col("text").isNotNull())
        .select(
            *POSITION_COLUMNS,
            col("name").alias("field_name"),
            col("text").alias("field_text"),
        )
    )


def find_type_mismatches(
    records_df: DataFrame, tables: list[DeclaredTable]
) -> DataFrame:
    """Count failed casts to the declared type by column and JSON type, with an example value."""
    typed_tables = [
        table for table in tables if not all(field.is_text for field in table.fields)
    ]
    # Safe to broadcast: these rows are literals in the query plan and do not grow with the log.
    typed_columns_df = _declared_fields(records_df, typed_tables).filter(
        col("declared_type").isin(*PARSED_TYPES)
    )
    marked = col("marked")
    mismatch_checks = (
        when(
            col("declared_type") == type_name,
            cast_to_declared_type(marked, type_name).isNull(),
        )
        for type_name in PARSED_TYPES
    )
    return (
        _filter_records_for_tables(records_df, typed_tables)
        .select("topic", topic_to_table_name(), "msg_value")
        .select("topic", "table_name", inline(members(_message_text(), marked=True)))
        .withColumnRenamed("name", "column_name")
        .join(broadcast(typed_columns_df), ["table_name", "column_name"])
        .filter(marked.isNotNull() & coalesce(*mismatch_checks))
        .groupBy("topic", "column_name", json_kind(marked).alias("json_kind"))
        .agg(
            count("*").alias("records"),
            F.min("text").alias("example"),
            every(~col("is_nullable")).alias("rejects_record"),
        )
    )


def _infer_narrowest_type(marked: Column) -> Column:
    kind = json_kind(marked)
    return (
        when(marked.isNull(), None)
        .when(kind == "boolean", "BOOLEAN")
        .when(kind.isin("object", "array"), "JSON")
        .when(cast_to_declared_type(marked, "DATE").isNotNull(), "DATE")
        .when(
            (kind == "string") & cast_to_declared_type(marked, "DATETIME").isNotNull(),
            "DATETIME",
        )
        .when(kind == "string", "VARCHAR")
        .when(parse_json_integer(marked, "int").isNotNull(), "INTEGER")
        .when(parse_json_integer(marked, "bigint").isNotNull(), "BIGINT")
        .otherwise("FLOAT")
    )


# Candidate column types in priority order, each mapped to the inferred value types it accepts.
_PROPOSED_TYPES = {
    "BOOLEAN": ["BOOLEAN"],
    "INTEGER": ["INTEGER"],
    "BIGINT": ["INTEGER", "BIGINT"],
    "FLOAT": ["INTEGER", "BIGINT", "FLOAT"],
    "DATE": ["DATE"],
    "DATETIME": ["DATETIME"],
    "JSON": ["JSON"],
}


def propose_columns(records_df: DataFrame, declared_names: Iterable[str]) -> DataFrame:
    """Infer a schema for each undeclared topic that preserves every value in its JSON objects."""
    declared_table_names = set(declared_names)
    undeclared_topics = find_topics_by_table(
        records_df, lambda name: name not in declared_table_names
    )
    type_counts_df = (
        records_df.filter(col("topic").isin(undeclared_topics))
        .select(topic_to_table_name(), "msg_value")
        .select("table_name", _explode_members_with_sentinel(marked=True))
        .groupBy(
            "table_name",
            "name",
            _infer_narrowest_type(col("marked")).alias("value_type"),
        )
        .count()
    )
    object_counts_df = type_counts_df.groupBy("table_name").agg(
        F.sum(when(col("name").isNull(), col("count"))).alias("objects")
    )
    compatible_types = (
        when(size(array_except("value_types", lit(accepted_types))) == 0, proposed_type)
        for proposed_type, accepted_types in _PROPOSED_TYPES.items()
    )
    inferred_type = when(col("non_null") > 0, coalesce(*compatible_types))
    return (
        type_counts_df.groupBy("table_name", col("name").alias("column_name"))
        .agg(
            collect_set("value_type").alias("value_types"),
            total(when(col("value_type").isNotNull(), col("count"))).alias("non_null"),
            count("name").alias("named"),
        )
        .filter(col("named") > 0)
        .join(object_counts_df, "table_name")
        .select(
            "table_name",
            "column_name",
            coalesce(inferred_type, lit("VARCHAR")).alias("declared_type"),
            (col("non_null") < col("objects")).alias("is_nullable"),
            "non_null",
        )
    )


def compute_nullability_impact(
    records_df: DataFrame, table: DeclaredTable
) -> DataFrame:
    """Count the records and senders affected by toggling each field's nullability on its own.

    A valid record becomes invalid if any of its null fields is made required. An invalid record
    becomes valid only if its sole null required field is made nullable. Records are counted by
    null mask (one digit per field) before the masks are exploded.
    """
    # Refer to fields by position, since two names may differ only in case.
    positional_cols = [f"field_{index}" for index in range(len(table.fields))]
    null_flags_sql = "".join(
        f", if({column} IS NULL, '1', '0')" for column in positional_cols
    )
    all_names, required_names = (
        string_array_literal(names)
        for names in (table.field_names, table.required_names)
    )

    def get_null_fields(null_mask: Column) -> Column:
        return F.filter(all_names, lambda _, index: null_mask[index] == "1")

    missing_required = array_intersect("null_fields", required_names)
    is_valid = size(missing_required) == 0
    has_one_missing = size(missing_required) == 1
    affected_fields = when(is_valid, col("null_fields")).when(
        has_one_missing, missing_required
    )
    impact_df = (
        flatten(validate(records_df, table), "msg_key")
        .toDF("msg_key", *positional_cols)
        .groupBy("msg_key", expr(f"concat(''{null_flags_sql})").alias("pattern"))
        .count()
        .withColumn("null_fields", bind(split("pattern", ""), get_null_fields))
        .select("msg_key", "count", explode(affected_fields).alias("column_name"))
        .groupBy("column_name", "msg_key")
        .agg(F.sum("count").alias("count"))
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("records_moved"),
            count("msg_key").alias("senders_moved"),
        )
    )
    return (
        _declared_fields(records_df, [table])
        .select("column_name", (~col("is_nullable")).alias("required_now"))
        .join(impact_df, "column_name", "left")
        .fillna(0)
    )


def group_by_field_set(records_df: DataFrame) -> DataFrame:
    """Group each topic's JSON objects by `shape`: their sorted, comma-separated top-level keys."""
    shape = array_join(sort_array(field_names(_message_text())), ",")
    return (
        evaluate_once(records_df, "shape", shape)
        .filter(col("shape").isNotNull())
        .groupBy("topic", "shape")
        .agg(
            count("*").alias("records"),
            count_distinct("msg_key").alias("senders"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def extract_leaf_paths(records_df: DataFrame) -> DataFrame:
    """Count paths to scalars and empty containers, such as data.lines[].sku, by JSON type."""
    return (
        records_df.select("topic", "msg_value")
        .mapInArrow(count_leaves, LEAF_COUNTS_SCHEMA)
        .groupBy("topic", "leaf_path", "json_kind")
        .agg(F.sum("leaves").alias("leaves"), F.sum("records").alias("records"))
    )
