"""Table schema declarations used to parse and validate a topic's messages."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Declared types that are parsed into a matching Spark type. All others are kept as strings.
PARSED_TYPES: dict[str, DataType] = {
    "INTEGER": IntegerType(),
    "FLOAT": FloatType(),
    "DATE": DateType(),
    "DATETIME": TimestampType(),
    "BOOLEAN": BooleanType(),
}


def to_declared_type(data_type: DataType) -> str:
    """Return the declared type name for a Spark data type."""
    type_names = {spark_type: name for name, spark_type in PARSED_TYPES.items()} | {
        StringType(): "VARCHAR"
    }
    return type_names.get(data_type, data_type.simpleString().upper())


@dataclass(frozen=True)
class DeclaredColumn:
    """A column definition. Messages must provide a value unless it is nullable or the primary key.

    `sent_as` is the source field name in the messages, if it differs from the column name.
    """

    name: str
    declared_type: str = "VARCHAR"
    nullable: bool = True
    primary_key: bool = False
    sent_as: str | None = None

    @property
    def sent_name(self) -> str:
        return self.name if self.sent_as is None else self.sent_as

    @property
    def is_text(self) -> bool:
        return self.declared_type not in PARSED_TYPES

    @property
    def spark_type(self) -> DataType:
        return PARSED_TYPES.get(self.declared_type, StringType())


def required(name: str, declared_type: str = "VARCHAR") -> DeclaredColumn:
    """Declare a non-nullable column. Messages missing the field are quarantined."""
    return DeclaredColumn(name, declared_type, nullable=False)


def optional(name: str, declared_type: str = "VARCHAR") -> DeclaredColumn:
    """Declare a column that is null when the field is missing from a message."""
    return DeclaredColumn(name, declared_type)


def generated_key(name: str = "row_id") -> DeclaredColumn:
    """Declare a database-generated primary key, which is never read from messages."""
    return DeclaredColumn(name, "INTEGER", nullable=False, primary_key=True)


@dataclass(frozen=True)
class DeclaredTable:
    """A table definition with a name and ordered columns."""

    name: str
    columns: tuple[DeclaredColumn, ...]

    @property
    def fields(self) -> tuple[DeclaredColumn, ...]:
        """The columns populated from messages: all except the primary key."""
        return tuple(column for column in self.columns if not column.primary_key)

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_names(self) -> list[str]:
        return [field.name for field in self.fields if not field.nullable]

    @property
    def primary_key(self) -> str | None:
        return next(
            (column.name for column in self.columns if column.primary_key), None
        )

    @property
    def schema(self) -> StructType:
        """The fields as a Spark schema, with required fields marked non-nullable."""
        return StructType(
            [
                StructField(field.name, field.spark_type, field.nullable)
                for field in self.fields
            ]
        )

    def narrowed(self, *optional_names: str) -> DeclaredTable:
        """Return a copy pruned to the required columns and the given optional columns.

        This reduces parsing work without changing validation results.
        """
        unknown = set(optional_names) - set(self.field_names)
        if unknown:
            raise KeyError(f"Table {self.name} declares no column {sorted(unknown)}")
        selected_columns = (
            c for c in self.columns if not c.nullable or c.name in optional_names
        )
        return replace(self, columns=tuple(selected_columns))

    def relaxed(self, *names: str) -> DeclaredTable:
        """Return a copy with the given required columns made nullable."""
        if unknown := set(names) - set(self.required_names):
            raise KeyError(f"Table {self.name} requires no column {sorted(unknown)}")
        columns = (
            replace(c, nullable=True) if c.name in names else c for c in self.columns
        )
        return replace(self, columns=tuple(columns))

    def without(self, *names: str) -> DeclaredTable:
        """Return a copy with the given columns dropped."""
        return replace(
            self, columns=tuple(c for c in self.columns if c.name not in names)
        )
