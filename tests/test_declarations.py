import pytest
from pyspark.sql.types import IntegerType, StringType, TimestampType

from weirflow.declarations import (
    DeclaredColumn,
    DeclaredTable,
    generated_key,
    optional,
    required,
)
from weirflow.frames import create_local_dataframe
from weirflow.operators.schemas import (
    declarations_from_proposal,
    declarations_from_df,
    declarations_to_df,
)
from weirflow.sources.captured import read_declarations
from weirflow.topics import APPLE_TOPIC, DEFAULT_DECLARATIONS, get_tables_for_topics

TABLE = DeclaredTable(
    "orders",
    (
        generated_key(),
        required("at", "DATETIME"),
        optional("n", "INTEGER"),
        optional("x", "JSON"),
    ),
)


def test_schema_excludes_primary_key_and_preserves_order_and_nullability():
    assert [(field.name, field.dataType, field.nullable) for field in TABLE.schema] == [
        ("at", TimestampType(), False),
        ("n", IntegerType(), True),
        ("x", StringType(), True),
    ]
    assert (TABLE.primary_key, TABLE.required_names) == ("row_id", ["at"])


def test_column_pruning_keeps_required_fields():
    assert TABLE.narrowed("x").field_names == ["at", "x"]
    with pytest.raises(KeyError, match="misspelt"):
        TABLE.narrowed("misspelt")


def test_only_required_fields_can_be_made_nullable():
    assert TABLE.relaxed("at").required_names == []
    with pytest.raises(KeyError, match="row_id"):
        TABLE.relaxed("row_id")


def test_table_lookup_raises_for_allowed_topic_without_table():
    with pytest.raises(KeyError, match="applestoretransaction"):
        get_tables_for_topics([APPLE_TOPIC])


def test_declarations_round_trip_through_dataframe(spark):
    assert declarations_from_df(declarations_to_df(spark, [TABLE])) == {"orders": TABLE}


def test_default_declarations_match_sample(spark, captures):
    assert read_declarations(spark, str(captures["sample"])) == DEFAULT_DECLARATIONS


def test_declarations_from_proposal_suffixes_conflicting_column_names(spark):
    proposal_df = create_local_dataframe(
        spark,
        [
            ("t", "ID", "VARCHAR", True, 1),
            ("t", "id", "INTEGER", False, 9),
            ("t", "Log_Offset", "VARCHAR", True, 5),
        ],
        "table_name string, column_name string, declared_type string, is_nullable boolean, "
        "non_null bigint",
    )
    declarations = declarations_from_proposal(proposal_df, reserved=["log_offset"])
    renamed = (
        DeclaredColumn(f"{name}_2", sent_as=name) for name in ("Log_Offset", "ID")
    )
    assert declarations == {
        "t": DeclaredTable("t", (required("id", "INTEGER"), *renamed))
    }
