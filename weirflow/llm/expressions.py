"""Column expressions over texts, for the work that stays in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    lower,
    sequence,
    split,
    transform,
    when,
)

WHITE_SPACE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once for a body that uses it inside a lambda.

    Catalyst copies an expression into the lambda that mentions it, where it would be computed
    again for every element of the array. It does not copy the variable of an outer lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(end: Column) -> Column:
    """The integers from 0 to just before `end`, and none if it is not positive."""
    return when(end > 0, sequence(lit(0), end - 1)).otherwise(
        array().cast("array<int>")
    )


def split_on_whitespace(text: Column) -> Column:
    """The runs between ASCII white space, as they are written. A null text has none."""
    return array_remove(split(coalesce(text, lit("")), f"[{WHITE_SPACE}]+"), "")


def extract_normalized_words(text: Column) -> Column:
    """The runs of letters and digits, in lower case. A null text has none."""
    lowered = lower(coalesce(text, lit("")))
    return array_remove(split(lowered, r"[^a-z\p{L}\p{M}\p{N}]+"), "")


def has_word(text: Column) -> Column:
    return text.rlike(f"[^{WHITE_SPACE}]")
