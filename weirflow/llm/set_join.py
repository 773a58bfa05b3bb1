"""Candidate generation for an exact Jaccard similarity join, using prefix, positional and length filters.

With tokens globally ordered by ascending frequency, two similar sets share a token in their
prefixes, have similar sizes, and have few tokens before their first common token (PPJoin: Xiao,
Wang, Lin and Yu, 2008). A 64-bit parity sketch of the remaining tokens provides an additional
filter with no false negatives (Sandes, Teodoro and Melo, 2020).

The input has one row per distinct set: its `set_no`, `size`, `prefix`, the `sketch` of all its
tokens, and a `rank`. A set is paired only with sets of equal or lower rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_count,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    xxhash64,
)

from weirflow.llm.batches import (
    as_bytes,
    positions_within_runs,
    find_run_starts,
    find_runs,
)
from weirflow.llm.corpus import broadcast_if_few
from weirflow.operators.joins import MAX_BROADCAST_ROWS

INITIAL_CANDIDATES_PER_TOKEN = 3
POSTINGS_PER_CELL = 100_000
_CROWDED_FACTOR = 4
_PAIRS_PER_STEP = 250_000
_POSTINGS_SCHEMA = (
    "token int, size int, position int, sketch bigint, rank bigint, set_no bigint"
)
_POSTING_FIELDS = ("size", "position", "sketch", "rank", "set_no")
_POSTING_DTYPE = np.dtype(
    {"names": ["token", *_POSTING_FIELDS], "formats": ["<i4"] * 3 + ["<i8"] * 3}
)
_SET_FIELDS = ("prefix", "size", "sketch", "rank", "set_no")


@dataclass(frozen=True)
class JaccardBounds:
    """Exact integer bounds implied by a Jaccard similarity of at least `shared / whole`.

    The bounds accept both NumPy arrays and Spark columns.
    """

    shared: int
    whole: int

    @classmethod
    def at_least(cls, threshold: float) -> JaccardBounds:
        if not 0.001 <= threshold <= 1:
            raise ValueError("The similarity must lie between 0.001 and 1")
        return cls(*Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio())

    def holds(self, overlap: Any, size: Any, other_size: Any) -> Any:
        """Return whether two sets with the given overlap meet the similarity threshold."""
        return overlap * (self.shared + self.whole) >= (size + other_size) * self.shared

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.shared // self.whole)

    def largest_partner(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set that shares no token before `position`."""
        return (size - position) * (self.shared + self.whole) // self.shared - size

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        return size - self.smallest_partner(size) + 1

    def allows(self, probe: Any, partner: Any, sketch_distance: Any) -> Any:
        """Return whether two postings pass all filters, assuming theirs is the first common token."""
        sizes = probe["size"], partner["size"]
        probe_remaining = sizes[0] - probe["position"]
        partner_remaining = sizes[1] - partner["position"]
        return (
            (partner["rank"] <= probe["rank"])
            & (partner["set_no"] != probe["set_no"])
            & self.holds(probe_remaining, *sizes)
            & self.holds(partner_remaining, *sizes)
            & self.holds(
                probe_remaining + partner_remaining - sketch_distance,
                2 * sizes[0],
                2 * sizes[1],
            )
        )


def sketch_bits(tokens: np.ndarray) -> np.ndarray:
    """Return the single-bit mask that each token toggles in a parity sketch."""
    return np.int64(1) << (tokens >> 26 & 63).astype(np.int64)


def find_initial_candidates(sets: DataFrame, bounds: JaccardBounds) -> DataFrame:
    """Return candidate pairs (`set_no`, `partner_no`), capped per prefix token.

    The cap prevents frequent tokens from generating all their pairs. A set that may have more
    candidates also gets a row with a null partner. If none of its initial candidates is verified,
    fall back to `find_all_candidates`.
    """
    num_postings = sets.agg(F.sum(F.size("prefix"))).first()[0] or 0
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        ceil(num_postings / POSTINGS_PER_CELL),
        min(4 * num_partitions, num_postings // 1_000),
        1,
    )
    skewed_buckets = (
        sets.select(explode("prefix").alias("token"))
        .groupBy(pmod("token", lit(num_buckets)))
        .agg(F.ceil(F.count("*") / POSTINGS_PER_CELL).alias("slices"))
        .filter(col("slices") > _CROWDED_FACTOR)
    )
    slice_counts = np.zeros(num_buckets, dtype=np.int64)
    # Safe to collect: at most one row per several hundred thousand postings.
    for bucket, count in skewed_buckets.collect():
        slice_counts[bucket] = count

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack_postings_by_cell(batch, slice_counts) for batch in batches)

    def find_cell_candidates(cell: tuple, packed_postings: pa.Table) -> pa.Table:
        postings = np.frombuffer(
            b"".join(as_bytes(packed_postings["postings"])), _POSTING_DTYPE
        )
        return _search_cell(postings, bounds, is_whole=cell[0].as_py() < num_buckets)

    return (
        sets.select(*_SET_FIELDS, xxhash64("set_no").alias("lot"))
        .mapInArrow(pack_batches, "cell bigint, postings binary")
        .groupBy("cell")
        .applyInArrow(find_cell_candidates, "set_no bigint, partner_no bigint")
        .distinct()
    )


def find_all_candidates(
    probes: DataFrame, sets: DataFrame, bounds: JaccardBounds
) -> DataFrame:
    """Return all candidate pairs (`set_no`, `partner_no`) between `probes` and `sets`."""
    num_postings = probes.agg(F.sum(F.size("prefix"))).first()[0] or 0
    posting_struct = struct(
        *(col(name).cast("bigint").alias(name) for name in _POSTING_FIELDS)
    )
    probe, partner = col("ours"), col("theirs")
    probe_postings = _build_postings(probes).select(
        "token", posting_struct.alias("ours")
    )
    tokens = None
    if num_postings <= MAX_BROADCAST_ROWS:
        tokens = (
            probes.select(explode("prefix").alias("token")).toArrow()["token"].unique()
        )
    return (
        _build_postings(sets, tokens)
        .select("token", posting_struct.alias("theirs"))
        .join(broadcast_if_few(probe_postings, num_postings), "token")
        .filter(
            bounds.allows(
                probe, partner, bit_count(expr("ours.sketch ^ theirs.sketch"))
            )
        )
        .select("ours.set_no", partner["set_no"].alias("partner_no"))
        .distinct()
    )


def passes_prefix_filter(
    probe: Column, partner: Column, bounds: JaccardBounds
) -> Column:
    """Return whether the prefix overlap plus the longer suffix can meet the similarity threshold."""
    prefix_overlap = F.size(probe["prefix"]) - F.size(
        array_except(probe["prefix"], partner["prefix"])
    )
    max_suffix_length = greatest(
        *(side["size"] - F.size(side["prefix"]) for side in (probe, partner))
    )
    return bounds.holds(
        prefix_overlap + max_suffix_length, probe["size"], partner["size"]
    )


def _build_postings(sets: DataFrame, tokens: pa.Array | None = None) -> DataFrame:
    """Return one row per posting, optionally filtered to the given tokens."""

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            postings = pa.record_batch(_build_posting_arrays(batch))
            yield (
                postings
                if tokens is None
                else postings.filter(pc.is_in(postings["token"], tokens))
            )

    return sets.select(*_SET_FIELDS).mapInArrow(explode_prefixes, _POSTINGS_SCHEMA)


def _build_posting_arrays(sets: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Build one posting per prefix token, with its `position` and the `sketch` of the tokens after it."""
    lengths = sets["prefix"].value_lengths().to_numpy()
    tokens = sets["prefix"].flatten().to_numpy()
    position = positions_within_runs(lengths)
    size, sketch, rank, set_no = (
        np.repeat(sets[name].to_numpy(), lengths)
        for name in ("size", "sketch", "rank", "set_no")
    )
    cumulative_xor = np.bitwise_xor.accumulate(np.append(0, sketch_bits(tokens)))
    return {
        "token": tokens,
        "size": size.astype(np.int32),
        "position": position.astype(np.int32),
        "sketch": sketch
        ^ cumulative_xor[1:]
        ^ cumulative_xor[np.arange(len(tokens)) - position],
        "rank": rank,
        "set_no": set_no,
    }


def _pack_postings_by_cell(
    sets: pa.RecordBatch, slice_counts: np.ndarray
) -> pa.RecordBatch:
    """Pack a batch's postings into one binary row per cell to reduce per-row shuffle overhead.

    A bucket normally maps to one cell. A skewed bucket is split into `slice_counts[bucket]` cells,
    using each set's `lot` as the salt. Salted cells are numbered after the unsalted ones.
    """
    postings = _build_posting_arrays(sets)
    salts = np.repeat(sets["lot"].to_numpy(), sets["prefix"].value_lengths().to_numpy())
    cells = postings["token"].astype(np.int64) % len(slice_counts)
    skewed_idx = np.flatnonzero(slice_counts[cells])
    cells[skewed_idx] += (
        salts[skewed_idx] % slice_counts[cells[skewed_idx]] + 1
    ) * len(slice_counts)

    order = np.argsort(cells)
    records = np.rec.fromarrays(
        [postings[name][order] for name in _POSTING_DTYPE.names], _POSTING_DTYPE
    )
    starts = find_run_starts(cells[order])
    offsets = pa.array(
        np.append(starts, len(order)) * _POSTING_DTYPE.itemsize, pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(records.tobytes())]
    packed_postings = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch({"cell": cells[order[starts]], "postings": packed_postings})


def _search_cell(cell: np.ndarray, bounds: JaccardBounds, is_whole: bool) -> pa.Table:
    """Find the initial candidate pairs within one cell.

    Sorting by token and size puts each posting's possible partners in a contiguous range. All
    ranges are scanned together in growing steps, each until it ends or exceeds the candidate cap.
    """
    keys = cell["token"].astype(np.int64) << 32 | cell["size"]
    order = np.lexsort([cell["rank"], keys])
    keys = keys[order]
    postings = {name: cell[name].astype(np.int64)[order] for name in _POSTING_FIELDS}
    size = postings["size"]
    set_no = postings["set_no"]
    max_partner_size = np.minimum(
        bounds.largest_partner(size, postings["position"]), 2**32 - 1
    )
    start = np.searchsorted(keys, keys - size + bounds.smallest_partner(size))
    end = np.searchsorted(keys, keys - size + max_partner_size, side="right")

    hits = np.zeros(len(keys), dtype=np.int64)
    pairs = [np.empty((2, 0), dtype=np.int64)]
    active_idx, step = np.flatnonzero(start < end), 8
    while len(active_idx):
        for probes in np.array_split(
            active_idx, ceil(len(active_idx) * step / _PAIRS_PER_STEP)
        ):
            lengths = np.minimum(end[probes] - start[probes], step)
            probe_idx = np.repeat(probes, lengths)
            partner_idx = start[probe_idx] + positions_within_runs(lengths)
            matches = np.stack([probe_idx, partner_idx])[
                :, _passes_jaccard_bounds(postings, probe_idx, partner_idx, bounds)
            ]
            run_starts, counts = find_runs(matches[0])
            pairs.append(
                matches[
                    :,
                    hits[matches[0]] + positions_within_runs(counts)
                    < INITIAL_CANDIDATES_PER_TOKEN,
                ]
            )
            hits[matches[0, run_starts]] += counts
        start[active_idx] += step
        active_idx = active_idx[
            ((start < end) & (hits <= INITIAL_CANDIDATES_PER_TOKEN))[active_idx]
        ]
        step = min(2 * step, _PAIRS_PER_STEP)

    probe_ids, partner_ids = set_no[np.concatenate(pairs, axis=1)]
    incomplete_ids = np.unique(
        set_no[hits > INITIAL_CANDIDATES_PER_TOKEN] if is_whole else set_no
    )
    null_partners = pa.nulls(len(incomplete_ids), pa.int64())
    return pa.table(
        {
            "set_no": np.concatenate([probe_ids, incomplete_ids]),
            "partner_no": pa.concat_arrays([pa.array(partner_ids), null_partners]),
        }
    )


def _passes_jaccard_bounds(
    postings: dict[str, np.ndarray],
    probe_idx: np.ndarray,
    partner_idx: np.ndarray,
    bounds: JaccardBounds,
) -> np.ndarray:
    probe, partner = (
        {name: values[idx] for name, values in postings.items()}
        for idx in (probe_idx, partner_idx)
    )
    sketch_distance = np.bitwise_count(
        (probe["sketch"] ^ partner["sketch"]).view(np.uint64)
    )
    return bounds.allows(probe, partner, sketch_distance)
