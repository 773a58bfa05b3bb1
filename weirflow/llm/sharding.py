"""Balance shards by bytes, tokens and rows simultaneously, using vector bin packing.

Identical texts form a group, whose vector is its fraction of one shard's byte, token and row
capacity. In roughly descending order of size, each group is assigned to the shard whose remaining
capacity has the highest dot product with that vector (Panigrahy et al., 2011). The heuristic is
sequential, so it runs in two phases: the heavy groups, which are bounded in number, are packed
together; then the rest are hash-partitioned into lanes, and each lane packs its own share of the
remaining capacity. Packing uses only the size measures; texts are shuffled once, at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from weirflow.llm.corpus import restore_columns, with_original
from weirflow.llm.expressions import split_on_whitespace
from weirflow.operators.joins import salted_lookup_join
from weirflow.operators.ordering import number_rows, slice_by_sequence
from weirflow.storage import materialize

ROW_OVERHEAD_BYTES = 16
GROUPS_PER_LANE = 10_000
# At most 3 * num_shards / HEAVY_GROUP_FRACTION groups can fill this fraction of a shard in any measure.
HEAVY_GROUP_FRACTION = 1 / 256
_PARTS_PER_SHARD = 16
_MEASURES = ("bytes", "tokens", "rows")
_GROUP_KEY = ("digest", "part")


def stored_size(text: Column) -> Column:
    """Return a row's stored size in bytes, including the per-row overhead."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES


def count_words(text: Column) -> Column:
    return size(split_on_whitespace(text))


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    count_tokens: Callable[[Column], Column] = count_words,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Existing columns with these names are replaced. `count_tokens` returns the token count of
    `text`, for example `SharedTokenizer.count`. If the three measures cannot all be balanced, bytes
    take priority. Identical texts share a shard, except that a group with more rows than there are
    shards is split if it alone would exceed a shard's capacity.

    A null text counts as empty, and a text larger than a shard's capacity gets its own shard.
    Duplicate rows each get a slot, and slots follow the input order. Ties go to the lowest shard
    number. Other columns pass through, including nulls, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    text = coalesce("text", lit(""))
    # Rows may be exact duplicates, so assign surrogate IDs and materialize them to keep them stable.
    sized_docs = materialize(
        with_original(documents, text="string").select(
            "original",
            monotonically_increasing_id().alias("row_no"),
            xxhash64(text).alias("digest"),
            stored_size(text).alias("bytes"),
            count_tokens(text).cast("bigint").alias("tokens"),
            lit(1).alias("rows"),
        ),
        "measured-documents",
    )
    totals = np.array(
        [total or 0 for total in sized_docs.agg(*_sum_measures()).first()], dtype=float
    )
    capacity = np.maximum(totals, 1) / num_shards
    members = _split_oversized(sized_docs.drop("original"), capacity, num_shards)
    groups = materialize(
        members.groupBy(*_GROUP_KEY).agg(*_sum_measures()), "text-groups"
    )
    assignments = salted_lookup_join(
        members.select("row_no", *_GROUP_KEY),
        _assign_shards(groups, capacity, num_shards),
        _GROUP_KEY,
    )
    sliced_assignments = slice_by_sequence(
        materialize(assignments.select("row_no", "shard"), "shards"), "row_no"
    )
    slots = number_rows(sliced_assignments, ["shard"], ["row_no"], "slot")
    sharded_docs = sized_docs.select("row_no", "original").join(slots, "row_no")
    return restore_columns(
        sharded_docs, documents, shard=col("shard"), slot=col("slot") - 1
    )


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write each shard to a new `shard=N` Parquet partition. Reading its files in name order
    returns the rows in slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(folder)


def _sum_measures() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in _MEASURES]


def _dominant_share(capacity: np.ndarray) -> Column:
    """Return a group's largest fraction of shard capacity across all measures."""
    return greatest(
        *(col(name) / float(limit) for name, limit in zip(_MEASURES, capacity))
    )


def _split_oversized(
    members: DataFrame, capacity: np.ndarray, num_shards: int
) -> DataFrame:
    """Add a `part` column that splits oversized groups. Fewer than 3 * num_shards groups are split."""
    share = _dominant_share(capacity)
    oversized_groups = (
        members.groupBy("digest")
        .agg(*_sum_measures())
        .filter((share > 1) & (col("rows") > num_shards))
        .select("digest", F.ceil(share * _PARTS_PER_SHARD).alias("parts"))
    )
    part = pmod("row_no", coalesce("parts", lit(1)))
    return members.join(broadcast(oversized_groups), "digest", "left").withColumn(
        "part", part
    )


def _assign_shards(
    groups: DataFrame, capacity: np.ndarray, num_shards: int
) -> DataFrame:
    """Assign a `shard` to every group, packing the heavy groups first."""
    is_heavy = _dominant_share(capacity) >= HEAVY_GROUP_FRACTION
    free_capacity = np.ones((num_shards, len(_MEASURES)))
    heavy_groups = materialize(
        _pack_lanes(groups.filter(is_heavy), 1, capacity, free_capacity), "heavy-groups"
    )
    used_capacity = np.zeros_like(free_capacity)
    for shard, *load in heavy_groups.groupBy("shard").agg(*_sum_measures()).collect():
        used_capacity[shard] = load / capacity
    num_lanes = max(
        ceil(groups.count() / max(GROUPS_PER_LANE, num_shards / HEAVY_GROUP_FRACTION)),
        1,
    )
    light_groups = _pack_lanes(
        groups.filter(~is_heavy),
        num_lanes,
        capacity,
        np.maximum(free_capacity - used_capacity, 0),
    )
    return heavy_groups.unionByName(light_groups).select(*_GROUP_KEY, "shard")


def _pack_lanes(
    groups: DataFrame, num_lanes: int, capacity: np.ndarray, free_capacity: np.ndarray
) -> DataFrame:
    """Hash-partition groups into lanes, each of which fills shards in proportion to `free_capacity`."""

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.select([*_GROUP_KEY, *_MEASURES]).sort_by(
            [(key, "ascending") for key in _GROUP_KEY]
        )
        vectors = (
            np.column_stack([lane[name].to_numpy() for name in _MEASURES]) / capacity
        )
        lane_capacity = (
            free_capacity
            * vectors.sum(axis=0)
            / np.maximum(free_capacity.sum(axis=0), 1e-12)
        )
        return lane.append_column(
            "shard", pa.array(_pack_by_dot_product(vectors, lane_capacity))
        )

    schema = groups.select(
        *_GROUP_KEY, *_MEASURES, lit(None).cast("int").alias("shard")
    ).schema
    groups_with_lane = groups.withColumn(
        "lane", pmod(F.hash(*_GROUP_KEY), lit(num_lanes))
    )
    return groups_with_lane.groupBy("lane").applyInArrow(pack_lane, schema)


def _pack_by_dot_product(vectors: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Assign each vector to the best-scoring bin that fits its bytes, or else the one with most free bytes."""
    bins = np.empty(len(vectors), dtype=np.int32)
    # Add jitter: a strict size order would leave no byte-heavy groups to offset the many short rows.
    sizes = vectors.sum(axis=1)
    jittered_sizes = sizes + 2 * sizes.mean() * np.random.default_rng(0).random(
        len(sizes)
    )
    for idx in np.argsort(-jittered_sizes, kind="stable"):
        vector = vectors[idx]
        fits = free_capacity[:, 0] >= vector[0]
        scores = (
            np.where(fits, free_capacity @ vector, -np.inf)
            if fits.any()
            else free_capacity[:, 0]
        )
        bins[idx] = scores.argmax()
        free_capacity[bins[idx]] -= vector
    return bins
