import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when, xxhash64

from tests.support.compare import (
    count_values,
    collect_rows,
    measure_max_broadcast_rows,
    get_physical_plan,
)
from weirflow.operators.joins import (
    join_small,
    salted_lookup_join,
    with_memoized_column,
)


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session without auto-broadcast or partition coalescing, to simulate large joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def rows(shuffling):
    """Return skewed rows: half have join key 0, and some have null or unmatched keys."""
    key = when(col("id") < 3_000, 0).when(col("id") < 5_990, col("id") % 500)
    return shuffling.range(6_000).withColumn("key", key)


@pytest.fixture(scope="module")
def table(shuffling):
    return shuffling.range(400).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_hot_key(rows, table, how):
    joined_df = salted_lookup_join(rows, table, ["key"], how, rows_per_salt=50)
    actual = collect_rows(joined_df.withColumn("task", spark_partition_id()))
    columns = ("id", "key", "found")
    assert count_values(actual, *columns) == count_values(
        rows.join(table, "key", how), *columns
    )
    assert max(count_values(actual, "task").values()) < 1_500


def test_salted_left_join_distributes_null_keys_across_partitions(rows, table):
    joined_df = salted_lookup_join(
        rows.withColumn("key", nullif("key", lit(0))), table, ["key"], "left"
    )
    partition_sizes = count_values(
        collect_rows(joined_df.withColumn("task", spark_partition_id())), "task"
    )
    assert partition_sizes.total() == 6_000 and max(partition_sizes.values()) < 1_500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_shuffle_join_broadcasts_only_hot_key(spark, how):
    skewed_df = spark.range(1_000).selectExpr(
        "id", "nullif(greatest(id, 500), 600) AS key"
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS found")
    joined_df = salted_lookup_join(
        skewed_df, lookup_df, ["key"], how, shuffled=True, rows_per_salt=50
    )
    columns = ("id", "key", "found")
    assert count_values(joined_df, *columns) == count_values(
        skewed_df.join(lookup_df, "key", how), *columns
    )
    assert measure_max_broadcast_rows(joined_df) == 1


@pytest.mark.parametrize("most", [0, 400])
def test_small_table_is_broadcast_only_within_row_limit(rows, table, most):
    joined_df = join_small(rows, table, ["key"], "id", max_broadcast_rows=most)
    columns = ("id", "key", "found")
    assert count_values(joined_df, *columns) == count_values(
        rows.join(table, "key"), *columns
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == (most == 400)


def test_memoized_column_is_correct_for_frequent_rare_long_and_null_keys(spark):
    key = "CASE WHEN id < 15000 THEN string(id) WHEN id < 16000 THEN repeat('x', 5000) END AS key"
    value = xxhash64("key")
    result_df = with_memoized_column(
        spark.range(17_000).selectExpr(key), "value", value, "key"
    )
    assert count_values(
        result_df.select((col("value") == value).alias("right")), "right"
    ) == {True: 17_000}
