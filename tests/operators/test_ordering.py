import math
import random
from itertools import accumulate as running

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, xxhash64

from tests.support import plain
from tests.support.compare import collect_rows
from weirflow.frames import create_local_dataframe
from weirflow.operators import ordering

SLICING_STRATEGIES = {
    "by sequence": lambda df: ordering.slice_by_sequence(df, "step", bits=4),
    "by range": lambda df: ordering.slice_by_range(df, ["team"], ["step"]),
}


@pytest.fixture(scope="module")
def steps(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), step, rng.choice([None, *range(-5, 20)]))
        for step in rng.sample(range(-200, 400), 300)
    ]
    return create_local_dataframe(
        spark, [*rows, ("alone", 0, 4)], "team string, step bigint, value int"
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("slicing", SLICING_STRATEGIES)
def test_running_aggregates_accumulate_across_slices(steps, slicing, descending):
    value = col("value")
    aggregates = {
        "sum": ordering.running_sum(value),
        "max": ordering.running_max(value),
    }
    sliced_df = SLICING_STRATEGIES[slicing](steps)
    actual = collect_rows(
        ordering.with_running_aggregates(
            sliced_df, ["team"], ["step"], aggregates, descending=descending
        )
    )
    assert len(actual) == 301
    for rows in plain.group_rows(actual, lambda row: row["team"]).values():
        rows.sort(key=lambda row: row["step"], reverse=descending)
        prefixes = list(
            running([] if row["value"] is None else [row["value"]] for row in rows)
        )
        assert [row["sum"] for row in rows] == [sum(values) for values in prefixes]
        assert [row["max"] for row in rows] == [
            max(values, default=None) for values in prefixes
        ]
        assert {row["sum_overall"] for row in rows} == {sum(prefixes[-1])}


def test_global_row_numbers_are_consecutive(steps):
    order_by = ["step", "team"]
    numbered_df = ordering.number_rows(
        ordering.slice_by_range(steps, [], order_by), [], order_by, "number"
    )
    assert [
        row["number"] for row in collect_rows(numbered_df.orderBy(order_by))
    ] == list(range(1, 302))


def test_large_group_is_split_into_bounded_ordered_slices(spark):
    df = spark.range(500_000).select(
        lit("all").alias("team"), xxhash64("id").alias("step")
    )
    slices = (
        ordering.slice_by_range(df, ["team"], ["step"])
        .groupBy(ordering.SLICE)
        .agg(
            count("*").alias("rows"), array(F.min("step"), F.max("step")).alias("ends")
        )
        .orderBy(ordering.SLICE)
        .collect()
    )
    assert max(stats.rows for stats in slices) <= 2**ordering.SLICE_BITS
    bounds = [bound for stats in slices for bound in stats.ends]
    assert bounds == sorted(bounds)


def test_exact_percentile_uses_nearest_rank(steps):
    non_null_df = steps.filter("value IS NOT NULL")
    percents = (1, 50, 95, 100)
    percentiles = array(*(ordering.exact_percentile("value", p) for p in percents))
    result_df = (
        ordering.rank_values(non_null_df, ["team"], "value")
        .groupBy("team")
        .agg(percentiles)
    )
    expected = {}
    for team, rows in plain.group_rows(
        collect_rows(non_null_df), lambda row: row["team"]
    ).items():
        sorted_values = sorted(row["value"] for row in rows)
        expected[team] = [
            sorted_values[math.ceil(len(rows) * p / 100) - 1] for p in percents
        ]
    assert dict(result_df.collect()) == expected
