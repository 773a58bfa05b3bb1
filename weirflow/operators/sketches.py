"""Compact, mergeable sketches for approximate queries over large tables."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    length,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from weirflow.frames import map_columns_to_array, create_local_dataframe
from weirflow.functions.values import utc_date
from weirflow.operators.events import INSTALL_ID, with_valid_event_time
from weirflow.operators.joins import MAX_BROADCAST_ROWS, salted_lookup_join
from weirflow.storage import StoragePath, materialize

# HyperLogLog with 2**14 registers: at most 16 KB, with a standard error of 0.8%.
REGISTER_BITS = 14
DAYS_PER_WEEK = 7


def build_daily_install_sketches(events_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of active installs per day."""
    return (
        with_valid_event_time(events_df)
        .groupBy(utc_date(col("event_at")).alias("event_date"))
        .agg(hll_sketch_agg(INSTALL_ID, REGISTER_BITS).alias("sketch"))
    )


def estimate_active_installs(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active installs for each day that has a sketch."""
    daily_estimate = when(col("days_later") == 0, hll_sketch_estimate("sketch"))
    return (
        sketches_df.withColumn("days_later", explode(lit(list(range(DAYS_PER_WEEK)))))
        .groupBy(date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.max(daily_estimate).alias("daily_active"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_active"),
        )
        .filter(col("daily_active").isNotNull())
        .withColumn("weekly_active", greatest("daily_active", "weekly_active"))
    )


def estimate_column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's non-null count, approximate distinct count and maximum length."""
    values_df = df.select(
        posexplode(map_columns_to_array("{0}", columns)).alias("index", "value")
    )
    # Hash the values first because the sketch ignores empty strings.
    distinct_estimate = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("value"), REGISTER_BITS)
    )
    profiles_df = (
        values_df.filter(col("value").isNotNull())
        .groupBy("index")
        .agg(
            count("*").alias("non_null"),
            least(distinct_estimate, count("*")).alias("distinct_estimate"),
            F.max(length("value")).alias("max_length"),
        )
    )
    column_names_df = create_local_dataframe(
        df.sparkSession, [*enumerate(columns)], "index int, column_name string"
    )
    return (
        column_names_df.join(profiles_df, "index", "left")
        .drop("index")
        .fillna(0, ["non_null", "distinct_estimate"])
    )


class BloomFilter:
    """A split-block Bloom filter stored as a table so that it can scale beyond one machine.

    Each key hashes to a block of eight 64-bit words and sets one bit in each. At 32 keys per block
    (two bytes per key), the false positive rate is about 0.1%.
    """

    KEYS_PER_BLOCK = 32
    _WORDS = tuple(f"word_{index}" for index in range(8))

    def __init__(self, spark: SparkSession, path: str) -> None:
        settings = StoragePath(spark, f"{path}/settings.json").read_json()
        self._keys = settings["keys"]
        self._block_count = settings["blocks"]
        self._blocks = spark.read.parquet(f"{path}/blocks")

    @classmethod
    def write(cls, df: DataFrame, keys: Sequence[str], path: str) -> BloomFilter:
        """Build a filter over the key columns and write it to a new directory."""
        block_count = max(1, math.ceil(df.count() / cls.KEYS_PER_BLOCK))
        words = (bit_or(mask).alias(word) for word, mask in cls._bits().items())
        hashed_df = cls._hashed(df, keys, block_count)
        hashed_df.groupBy("block_no").agg(*words).write.parquet(f"{path}/blocks")
        settings_path = StoragePath(df.sparkSession, f"{path}/settings.json")
        settings_path.create_json({"keys": list(keys), "blocks": block_count})
        return cls(df.sparkSession, path)

    def screen(
        self,
        df: DataFrame,
        output_col: str,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> DataFrame:
        """Replace the key columns with a membership flag; false means definitely absent."""
        hashed_df = self._hashed(df, self._keys, self._block_count).drop(*self._keys)
        if self._block_count <= max_broadcast_rows:
            joined_df = hashed_df.join(broadcast(self._blocks), "block_no", "left")
        else:
            joined_df = salted_lookup_join(
                materialize(hashed_df, "bloom-probes"),
                self._blocks,
                ["block_no"],
                "left",
            )
        bit_checks = (
            col(word).bitwiseAND(mask) != 0 for word, mask in self._bits().items()
        )
        might_contain = coalesce(reduce(operator.and_, bit_checks), lit(False))
        return joined_df.select(
            *df.drop(*self._keys).columns, might_contain.alias(output_col)
        )

    @staticmethod
    def _hashed(df: DataFrame, keys: Sequence[str], block_count: int) -> DataFrame:
        block_no = pmod(xxhash64(lit("block"), *keys), lit(block_count))
        return df.withColumns({"block_no": block_no, "bit_choice": xxhash64(*keys)})

    @classmethod
    def _bits(cls) -> dict[str, Column]:
        """Return a single-bit mask for each word, derived from six bits of the key's hash."""
        return {
            word: expr(f"shiftleft(1L, int(shiftright(bit_choice, {6 * index}) & 63))")
            for index, word in enumerate(cls._WORDS)
        }
