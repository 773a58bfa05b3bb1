"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and multi-index hashing.

Fingerprints are split into segments, with one lookup table per segment. If two fingerprints differ
in at most d bits, at least one of their m segments differs in at most d // m (Norouzi, Punjani and
Fleet, 2012). Each fingerprint therefore probes a small Hamming ball around each of its segments and
checks the full distance to the candidates. Exact duplicates share a fingerprint and are looked up
once, and the edges within a dense cluster are reduced to a spanning forest before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from weirflow.frames import evaluate_once
from weirflow.llm.batches import as_bytes, iter_chunks
from weirflow.llm.corpus import (
    broadcast_if_few,
    use_low_footprint_conf,
    with_doc_key,
    restore_columns,
)
from weirflow.operators.graphs import connected_components
from weirflow.operators.joins import salted_lookup_join
from weirflow.session import default_settings
from weirflow.storage import materialize

FINGERPRINT_BITS = 64
MEMBERS_PER_ROW = 128
_EDGE_SCHEMA = "a bigint, b bigint"
_HASH_SEED = 42
_HASHES_PER_VOTE = 1 << 15
# By default each task decodes 4,096 full texts at once, so a few tasks can exhaust a small heap.
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": 256}


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate matching parameters. `segments` affects only performance: fewer segments mean
    larger Hamming balls to probe, while more mean shorter keys and more false positives per bucket.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.segments not in (2, 4, 8)
        ):
            raise ValueError(f"Nothing can be compared with {self}")


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the `fingerprint` and `component_id` of each (`doc_id`, `text`) row.

    The component ID is the smallest `doc_id` reachable through edges with a Hamming distance of at
    most `max_distance`.

    A text with fewer words than a shingle is treated as one shingle. A null or empty text has
    fingerprint zero, which matches like any other, and long texts are not truncated. A bit whose
    votes tie is 0. A row with a null ID still connects other rows, and its component is null if no
    ID is reachable. Every input row, including duplicates, produces one output row. Other columns
    are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(documents, config).select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `find_near_duplicate_groups`.

    The row with the smallest ID is kept; null IDs sort last, and a hash of the text breaks ties.
    Among rows with the same ID and text, an arbitrary one is kept.
    """
    duplicate_keys = materialize(
        _assign_duplicate_groups(documents, config)
        .groupBy("doc_key", (col("doc_key") == col("leader.doc_key")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
        .drop("count"),
        "near-duplicates",
    )
    counts = dict(duplicate_keys.groupBy("leads").count().collect())
    keyed_docs = with_doc_key(documents)
    deduped_docs = keyed_docs.join(
        broadcast_if_few(duplicate_keys, sum(counts.values())), "doc_key", "left_anti"
    )
    if num_repeated_canonical := counts.get(True):
        canonical_keys = broadcast_if_few(
            duplicate_keys.filter("leads"), num_repeated_canonical
        )
        deduped_docs = deduped_docs.unionByName(
            keyed_docs.join(canonical_keys, "doc_key", "semi").dropDuplicates(
                ["doc_key"]
            )
        )
    return restore_columns(deduped_docs, documents)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half of its ASCII-lowercased shingles' XXH64 hashes."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        raw_texts = (
            text for chunk in iter_chunks(texts) for text in as_bytes(texts[chunk])
        )
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in raw_texts], pa.int64()
        )

    return arrow_udf(compute_fingerprints, "bigint")(text)


def build_spanning_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints that give the same components as all near pairs."""
    width = FINGERPRINT_BITS // config.segments
    segments = (
        shiftrightunsigned("fingerprint", idx * width).bitwiseAND((1 << width) - 1)
        + (idx << width)
        for idx in range(config.segments)
    )
    entries = fingerprints.select(
        "fingerprint", explode(array(*segments)).alias("bucket")
    )
    flip_masks = lit(_hamming_ball(width, config.max_distance // config.segments))
    # Probe each pair of neighboring buckets in one direction only, from the higher to the lower.
    probes = (
        entries.select(
            "fingerprint", col("bucket").alias("own"), explode(flip_masks).alias("flip")
        )
        .withColumn("bucket", col("own").bitwiseXOR(col("flip")))
        .filter("bucket <= own")
        .select("fingerprint", "bucket")
    )

    def is_near_duplicate(member: Column) -> Column:
        distance = bit_count(member.bitwiseXOR(col("fingerprint")))
        return distance.between(1, config.max_distance)

    # Force a sort-merge join. Spark estimates the size of the probes from the fingerprints before
    # the explode, which are dozens of times fewer, and would collect them on the driver to broadcast.
    candidates = probes.hint("merge").join(_build_segment_tables(entries), "bucket")
    matches = evaluate_once(
        candidates, "near", F.filter("members", is_near_duplicate)
    ).filter("size(near) > 0")
    return matches.select("fingerprint", "near").mapInArrow(
        _build_spanning_forests, _EDGE_SCHEMA
    )


def _assign_duplicate_groups(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ID, key and fingerprint, with its group's canonical document as `leader`."""
    fingerprint_col = fingerprint(col("text"), config.shingle_words).alias(
        "fingerprint"
    )
    spark = documents.sparkSession
    with use_low_footprint_conf(spark), default_settings(spark, _SMALL_READ_BATCH_CONF):
        fingerprints = materialize(
            with_doc_key(documents).select("doc_id", "doc_key", fingerprint_col),
            "fingerprints",
        )
    first_doc = F.min(struct("doc_key", "doc_id")).alias("first")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(first_doc), "distinct-fingerprints"
    )
    edges = build_spanning_edges(distinct_fingerprints, config)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    # Both sides of each join below grow with the corpus. They are narrow enough on disk for Spark to
    # treat them as small, and a broadcast would collect up to one row per document on the driver.
    hinted_fingerprints = distinct_fingerprints.hint("merge")
    members = materialize(
        hinted_fingerprints.join(components, "fingerprint"), "linked-fingerprints"
    )
    canonical_docs = members.groupBy("component").agg(F.min("first").alias("leader"))
    members_with_canonical = salted_lookup_join(
        members.drop("first"),
        canonical_docs,
        ["component"],
        at_most=members.count(),
        shuffled=True,
    )
    canonical_lookup = hinted_fingerprints.join(
        members_with_canonical, "fingerprint", "left"
    ).select("fingerprint", coalesce("leader", "first").alias("leader"))
    return salted_lookup_join(
        fingerprints, canonical_lookup, ["fingerprint"], shuffled=True
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    votes = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, len(hashes), _HASHES_PER_VOTE):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_VOTE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def _hamming_ball(width: int, radius: int) -> list[int]:
    """Return all `width`-bit masks with at most `radius` bits set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(width), size)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _build_segment_tables(entries: DataFrame) -> DataFrame:
    """Collect the `members` of each bucket, splitting skewed buckets across multiple rows."""
    skewed_buckets = materialize(
        entries.groupBy("bucket").count().filter(col("count") > MEMBERS_PER_ROW),
        "crowded-buckets",
    )
    rows_per_bucket = ceil(coalesce("count", lit(1)) / MEMBERS_PER_ROW)
    tables = (
        entries.join(
            broadcast_if_few(skewed_buckets, skewed_buckets.count()), "bucket", "left"
        )
        .groupBy("bucket", pmod(xxhash64("fingerprint"), rows_per_bucket))
        .agg(collect_list("fingerprint").alias("members"))
    )
    # Materialize so both sides of the lookup join are plain shuffles and Spark can split skewed partitions.
    return materialize(tables.select("bucket", "members"), "segment-tables")


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch of (fingerprint, near) rows to a forest with the same connected components."""
    for batch in batches:
        neighbors = batch["near"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbors.value_lengths().to_numpy()
        )
        yield from _link_to_component_min(
            sources, neighbors.flatten().to_numpy()
        ).to_batches()


def _link_to_component_min(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Return one edge from each node in the edges (a, b) to the smallest node in its component."""
    nodes, endpoints = np.unique([a, b], return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"a": nodes, "b": nodes[parent]})
