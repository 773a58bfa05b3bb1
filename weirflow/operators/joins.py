"""Joins that handle key skew on the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

ROWS_PER_SALT = 20_000
MAX_SALTS = 4_096
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_BROADCAST_ROW = 64
_SALTS_WITHOUT_BROADCAST = 64
_MAX_MEMOIZED_KEY_BYTES = 1_024


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counted_on: DataFrame | None = None,
    at_most: int | None = None,
    shuffled: bool = False,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner- or left-join distinct rows to a lookup table with one row per key, salting hot keys.

    Rows with hot keys are spread across several tasks, and the matching lookup row is replicated
    for each salt. Other keys join as usual. Only the bounded list of hot keys is broadcast.
    Detecting them scans `rows` a second time, unless `counted_on` provides a cheaper source of the
    keys or `at_most`, an upper bound on the row count, is too low for any key to be hot.

    Spark may also auto-broadcast a side that is small on disk but many times larger in memory.
    `shuffled` prevents this by forcing a sort-merge join, unless `at_most` rules out hot keys.
    """
    keys = list(keys)
    if at_most is not None and at_most <= rows_per_salt:
        return rows.join(table, keys, how)
    salt_count = least(ceil(col("count") / rows_per_salt), lit(MAX_SALTS))
    hot_keys = broadcast(
        (rows if counted_on is None else counted_on)
        .groupBy(*keys)
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, salt_count.alias("salts"))
    )
    key_salt_count = coalesce("salts", lit(1))
    # Rows with a null join key never match, so they can go to any task.
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    row_salt_count = when(has_null_key, MAX_SALTS).otherwise(key_salt_count)
    salted = rows.join(hot_keys, keys, "left").select(
        *rows.columns, pmod(xxhash64(*rows.columns), row_salt_count).alias("salt")
    )
    replicated = table.join(hot_keys, keys, "left").select(
        *table.columns, explode(sequence(lit(0), key_salt_count - 1)).alias("salt")
    )
    if shuffled:
        salted = salted.hint("merge")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def flag_matching_keys(rows: DataFrame, lookup_keys: DataFrame, flag: str) -> DataFrame:
    """Add a boolean `flag` column indicating whether each row's key is in `lookup_keys`.

    `lookup_keys` must be a materialized table with one string or binary column of unique values.
    It is broadcast if its estimated size is small enough, which avoids shuffling wide rows.
    Otherwise `salted_lookup_join` is used to handle hot keys.
    """
    (key,) = lookup_keys.columns
    estimated_bytes = (
        lookup_keys.agg(F.sum(octet_length(key) + _BYTES_PER_BROADCAST_ROW)).first()[0]
        or 0
    )
    flags = lookup_keys.withColumn(flag, lit(True))
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        joined = rows.join(broadcast(flags), key, "left")
    else:
        joined = salted_lookup_join(rows, flags, [key], "left")
    return joined.withColumn(flag, col(flag).isNotNull())


def join_small(
    rows: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join to a narrow, usually small table on low-cardinality keys such as partitions.

    The table is counted and broadcast if it is small enough. Otherwise rows are salted by a hash
    of `salt_by`, since a plain shuffle would send each key to a single task.
    """
    if small.count() <= max_broadcast_rows:
        return rows.join(broadcast(small), list(keys))
    salt_count = lit(_SALTS_WITHOUT_BROADCAST)
    salted = rows.withColumn("salt", pmod(F.hash(salt_by), salt_count))
    replicated = small.withColumn("salt", explode(sequence(lit(0), salt_count - 1)))
    return salted.join(replicated, [*keys, "salt"]).drop("salt")


def with_memoized_column(
    rows: DataFrame, name: str, value: Column, key: str
) -> DataFrame:
    """Add an expensive expression `value` that depends only on the string or binary column `key`.

    Results for the most frequent keys are computed once and broadcast as a bounded lookup table.
    All other keys are evaluated row by row.
    """
    precomputed = (
        rows.filter(octet_length(key) <= _MAX_MEMOIZED_KEY_BYTES)
        .groupBy(key)
        .count()
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, value.alias(name))
    )
    joined = rows.join(broadcast(precomputed), key, "left")
    return joined.select(*rows.columns, coalesce(name, value).alias(name))
