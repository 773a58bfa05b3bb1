"""Compare declared table schemas against the catalog, across any number of databases.

`declared_df` has one row per declared column and `catalog_df` one row per existing column. Name
matching is exact and case-sensitive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    format_string,
    inline,
    lit,
    posexplode,
    replace,
    row_number,
    struct,
    when,
)

from weirflow.declarations import PARSED_TYPES, DeclaredColumn, DeclaredTable
from weirflow.frames import (
    collect_metadata,
    map_columns_to_array,
    create_local_dataframe,
    make_unique_name,
)

DECLARED_SCHEMA = (
    "table_name string, column_name string, ordinal int, declared_type string, "
    "is_nullable boolean, is_primary_key boolean"
)
CATALOG_SCHEMA = (
    "database_name string, table_name string, column_name string, ordinal int, data_type string, "
    "is_nullable boolean"
)
_TABLE_KEY = ["database_name", "table_name"]
_COLUMN_KEY = [*_TABLE_KEY, "column_name"]


def declarations_from_df(declared_df: DataFrame) -> dict[str, DeclaredTable]:
    """Collect the declared columns into table declarations, keyed by table name."""
    rows = collect_metadata(declared_df, "declared columns")
    rows.sort(key=lambda row: (row.table_name, row.ordinal, row.column_name))
    return {
        name: DeclaredTable(
            name,
            tuple(
                DeclaredColumn(
                    c.column_name, c.declared_type, c.is_nullable, c.is_primary_key
                )
                for c in columns
            ),
        )
        for name, columns in groupby(rows, lambda row: row.table_name)
    }


def declarations_from_proposal(
    proposal_df: DataFrame, reserved: Sequence[str]
) -> dict[str, DeclaredTable]:
    """Build table declarations from proposed columns, ordered by descending non-null count.

    Every field gets a column. A name that collides case-insensitively with a `reserved` name or an
    earlier column gets a numeric suffix, e.g. `Price_2`. Fractional values are kept as text because
    FLOAT has only seven digits of precision.
    """
    rows = collect_metadata(proposal_df, "proposed columns")
    rows.sort(key=lambda row: (row.table_name, -row.non_null, row.column_name))
    tables = {}
    for table_name, proposed_columns in groupby(rows, lambda row: row.table_name):
        used_names = {name.lower() for name in reserved}
        columns = []
        for row in proposed_columns:
            name = make_unique_name(row.column_name, used_names)
            used_names.add(name.lower())
            declared_type = (
                "NUMERIC" if row.declared_type == "FLOAT" else row.declared_type
            )
            source_name = None if name == row.column_name else row.column_name
            columns.append(
                DeclaredColumn(
                    name, declared_type, row.is_nullable, sent_as=source_name
                )
            )
        tables[table_name] = DeclaredTable(table_name, tuple(columns))
    return tables


def declarations_to_df(
    spark: SparkSession, tables: Iterable[DeclaredTable]
) -> DataFrame:
    """Convert table declarations to one row per column; the inverse of `declarations_from_df`."""
    rows = [
        (table.name, c.name, ordinal, c.declared_type, c.nullable, c.primary_key)
        for table in tables
        for ordinal, c in enumerate(table.columns, start=1)
    ]
    return create_local_dataframe(spark, rows, DECLARED_SCHEMA)


def topic_to_table_name() -> Column:
    """Derive `table_name` from a record's topic by removing hyphens."""
    return replace("topic", lit("-"), lit("")).alias("table_name")


def find_topics_by_table(
    records_df: DataFrame, table_filter: Callable[[str], bool]
) -> list[str]:
    """Return the topics whose table name passes `table_filter`, reading only the topic column.

    A filter on these names is pushed down to the scan, unlike one on `topic_to_table_name`.
    """
    topics_df = (
        records_df.select("topic")
        .dropna()
        .distinct()
        .select("topic", topic_to_table_name())
    )
    return sorted(
        topic
        for topic, table in collect_metadata(topics_df, "topics")
        if table_filter(table)
    )


def build_parse_schemas(declared_df: DataFrame) -> DataFrame:
    """Return the position, parsed type and required flag of each non-primary-key column."""
    type_cases = (
        when(col("declared_type") == name, spark_type.simpleString())
        for name, spark_type in PARSED_TYPES.items()
    )
    ordinal_window = Window.partitionBy("table_name").orderBy("ordinal", "column_name")
    return declared_df.filter(~col("is_primary_key")).select(
        "table_name",
        "column_name",
        row_number().over(ordinal_window).alias("field_no"),
        coalesce(*type_cases, lit("string")).alias("field_type"),
        (~col("is_nullable")).alias("required"),
    )


def missing_columns(declared_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the declared columns missing from each database, with a `table_exists` flag."""
    table_rows = collect_metadata(
        declared_df.select("table_name").distinct(), "declared tables"
    )
    declared_tables = lit([row.table_name for row in table_rows]).cast("array<string>")
    existing_table = when(
        array_contains(declared_tables, col("table_name")), col("table_name")
    )
    return (
        catalog_df.groupBy("database_name")
        .agg(collect_set(existing_table).alias("existing"))
        .withColumn("table_name", explode(declared_tables))
        .select(
            *_TABLE_KEY,
            array_contains("existing", col("table_name")).alias("table_exists"),
        )
        .join(declared_df, "table_name")
        .join(catalog_df, _COLUMN_KEY, "left_anti")
    )


def plan_migration(declared_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return one row per table to create and one per column to add, the latter with its DDL."""
    table_exists = col("table_exists")
    statement = format_string(
        "alter table %s add column %s %s", "table_name", "column_name", "declared_type"
    )
    steps_df = missing_columns(declared_df, catalog_df).select(
        *_TABLE_KEY,
        when(table_exists, col("column_name")).otherwise("").alias("column_name"),
        when(table_exists, "add_column").otherwise("create_table").alias("action"),
        when(table_exists, statement).alias("statement"),
    )
    return steps_df.distinct()


def reconcile_catalog(declared_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the reconciled catalog, with each column marked as kept, created or added.

    New columns follow the existing ones. A column added to an existing table is nullable even if
    declared as required, because existing rows have no value for it.
    """
    table_exists = col("table_exists")
    existing_df = catalog_df.select(*_COLUMN_KEY, "ordinal", "data_type", "is_nullable")
    new_df = missing_columns(declared_df, catalog_df).select(
        *_COLUMN_KEY,
        "ordinal",
        col("declared_type").alias("data_type"),
        (col("is_nullable") | table_exists).alias("is_nullable"),
        when(table_exists, "added").otherwise("created").alias("action"),
    )
    ordinal_window = Window.partitionBy(*_TABLE_KEY).orderBy(
        col("action") != "kept", "ordinal", "column_name"
    )
    return (
        existing_df.withColumn("action", lit("kept"))
        .unionByName(new_df)
        .withColumn("column_no", row_number().over(ordinal_window))
        .select(*_COLUMN_KEY, "column_no", "data_type", "is_nullable", "action")
    )


def find_unresolved_drift(declared_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Find schema drift that reconciliation does not fix.

    This covers undeclared tables and columns, and type and nullability mismatches.
    """

    def build_finding(
        name: str, condition: Column, expected: Column, actual: Column
    ) -> Column:
        values = expected.alias("declared_as"), actual.alias("found_as")
        return when(condition, struct(lit(name).alias("finding"), *values))

    def label_nullability(flag_col: str) -> Column:
        return when(col(flag_col), "nullable").when(~col(flag_col), "required")

    is_table_declared = col("table_declared").isNotNull()
    null_string = lit(None).cast("string")
    types = col("declared_type"), col("data_type")
    nullabilities = label_nullability("declared_nullable"), label_nullability(
        "is_nullable"
    )
    findings = array(
        build_finding("undeclared_table", ~is_table_declared, null_string, null_string),
        build_finding(
            "undeclared_column",
            is_table_declared & types[0].isNull(),
            null_string,
            null_string,
        ),
        build_finding("type_differs", types[0] != types[1], *types),
        build_finding(
            "nullability_differs", nullabilities[0] != nullabilities[1], *nullabilities
        ),
    )
    tables_df = declared_df.select(
        "table_name", lit(True).alias("table_declared")
    ).distinct()
    columns_df = declared_df.withColumnRenamed("is_nullable", "declared_nullable")
    return (
        catalog_df.join(tables_df, "table_name", "left")
        .join(columns_df, ["table_name", "column_name"], "left")
        .withColumn(
            "column_name", when(is_table_declared, col("column_name")).otherwise("")
        )
        .select(*_COLUMN_KEY, inline(array_compact(findings)))
        .distinct()
    )


def map_topics(
    records_df: DataFrame, declared_df: DataFrame, allowed_topics: Sequence[str]
) -> DataFrame:
    """Map each allowed or non-empty topic to its table and flag whether the table is declared."""
    zero_counts_df = create_local_dataframe(
        records_df.sparkSession,
        [(topic, 0) for topic in allowed_topics],
        "topic string, records bigint",
    )
    is_required = ~col("is_nullable") & ~col("is_primary_key")
    tables_df = declared_df.groupBy("table_name").agg(
        count_if(is_required).alias("required")
    )
    return (
        records_df.select("topic", lit(1).alias("records"))
        .unionByName(zero_counts_df)
        .groupBy("topic")
        .agg(F.sum("records").alias("records"))
        .select("*", topic_to_table_name())
        .join(tables_df, "table_name", "left")
        .select(
            "topic",
            "table_name",
            col("topic").isin(*allowed_topics).alias("allowed"),
            col("required").isNotNull().alias("declared"),
            coalesce("required", lit(0)).cast("int").alias("required_columns"),
            "records",
        )
    )


def count_non_nulls_before_and_after(
    df: DataFrame, old_key_col: str, added_columns: Sequence[str]
) -> DataFrame:
    """Count each column's non-null values in the old and new rows after schema evolution.

    Old rows are those where `old_key_col` is non-null. That column is excluded from the result.
    """
    column_metadata = [
        (name, ordinal, name in added_columns)
        for ordinal, name in enumerate(df.columns, start=1)
    ]
    schema = "column_name string, column_no int, added boolean"
    is_old = col("is_old")
    non_null_count = col("filled")
    counts_df = (
        df.groupBy(col(old_key_col).isNotNull().alias("is_old"))
        .agg(map_columns_to_array("count({0})", df.columns).alias("counts"))
        .select("is_old", posexplode("counts").alias("index", "filled"))
        .groupBy((col("index") + 1).alias("column_no"))
        .agg(
            F.sum(when(is_old, non_null_count)).alias("old_filled"),
            F.sum(when(~is_old, non_null_count)).alias("new_filled"),
        )
    )
    return (
        create_local_dataframe(df.sparkSession, column_metadata, schema)
        .filter(col("column_name") != old_key_col)
        .join(counts_df, "column_no", "left")
        .select("column_name", "column_no", "added", "old_filled", "new_filled")
        .fillna(0)
    )
