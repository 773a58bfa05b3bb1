"""Remove near-duplicate lines across the corpus.

A line's tokens are its distinct, unnormalized words. A line is removed if its Jaccard similarity to
any earlier line, including removed ones, meets the threshold. The result is exact. Steps:

1. Count word frequencies in a fixed-size hash table to order tokens by rarity.
2. Deduplicate lines by token set, keeping the first occurrence and storing only its token prefix.
3. Generate a few candidates per set (see `set_join`) and verify them against the actual words.
4. For unmatched sets that have more candidates, verify all remaining candidates.
5. Rebuild the documents from the retained lines.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    length,
    monotonically_increasing_id,
    size,
    split,
    struct,
    transform,
    when,
)

from weirflow.frames import evaluate_once
from weirflow.llm.batches import (
    as_bytes,
    positions_within_runs,
    iter_chunks,
    find_run_starts,
    find_runs,
    split_words,
)
from weirflow.llm.corpus import (
    DOC_KEY_TYPE,
    broadcast_if_few,
    use_low_footprint_conf,
    with_doc_key,
    restore_columns,
)
from weirflow.llm.expressions import index_range, has_word, let
from weirflow.llm.set_join import (
    JaccardBounds,
    find_all_candidates,
    find_initial_candidates,
    passes_prefix_filter,
    sketch_bits,
)
from weirflow.storage import materialize

MIN_SIMILARITY = 0.8
# Counter collisions overestimate word frequencies, which affects performance but not correctness.
_COUNTER_BITS = 22
NUM_COUNTERS = 1 << _COUNTER_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTERS_PER_ROW = 1 << 10
_COUNTS_SCHEMA = "block int, counts binary"
_LINES_SCHEMA = (
    f"doc_key {DOC_KEY_TYPE}, line_no int, size bigint, sketch bigint, prefix array<int>, "
    "set_low bigint, set_high bigint"
)


def remove_repeated_lines(
    documents: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Remove near-duplicate lines from `text` and add their zero-based indices as `removed_lines`.

    Lines are split on line feeds and ordered by `doc_id`, then by position in the text. Null ids
    sort last, and a hash of the text breaks ties. Blank lines are always kept, so null or empty text
    is returned unchanged. Long texts and lines are not truncated. Rows with the same id and text
    are treated as one document and all get the same result. Other columns pass through unchanged,
    except that an existing `removed_lines` is overwritten. Empty input returns no rows.
    """
    deduplicated = _deduplicate_document_lines(documents, threshold)
    return restore_columns(
        deduplicated,
        documents,
        text=col("result.text"),
        removed_lines=col("result.removed"),
    )


def keep_new_lines(
    documents: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Deduplicate like `remove_repeated_lines`, but return only the input columns and drop documents
    that lose all their words. If present, `n_chars` is recomputed for rows whose text changed.
    """
    text = col("result.text")
    is_changed = size("result.removed") > 0
    outputs = {"text": text}
    if "n_chars" in documents.columns:
        original_length = col(f"original.c{documents.columns.index('n_chars')}")
        new_length = length(text).cast(documents.schema["n_chars"].dataType)
        outputs["n_chars"] = when(is_changed, new_length).otherwise(original_length)
    retained_docs = _deduplicate_document_lines(documents, threshold).filter(
        ~is_changed | has_word(text)
    )
    return restore_columns(retained_docs, documents, **outputs)


def _deduplicate_document_lines(documents: DataFrame, threshold: float) -> DataFrame:
    """Return keyed documents with a `result` struct of the new `text` and `removed` line numbers."""
    jaccard = JaccardBounds.at_least(threshold)
    keyed_docs = with_doc_key(documents)
    texts = keyed_docs.select("doc_key", "text")
    with use_low_footprint_conf(documents.sparkSession):
        token_sets = materialize(_deduplicate_token_sets(texts, jaccard), "line-sets")
        near_duplicates = _find_near_duplicate_sets(token_sets, texts, jaccard)
    retained_lines = (
        token_sets.join(near_duplicates, "set_no", "left_anti")
        .groupBy("place.doc_key")
        .agg(collect_list("place.line_no").alias("kept"))
    )
    result = let(split("text", "\n"), _rebuild_text)
    return evaluate_once(
        keyed_docs.join(retained_lines, "doc_key", "left"), "result", result
    )


def _rebuild_text(lines: Column) -> Column:
    indices = index_range(size(lines))

    def build_result(removed: Column) -> Column:
        remaining = transform(array_except(indices, removed), lambda i: lines[i])
        text = when(size(removed) > 0, array_join(remaining, "\n")).otherwise(
            col("text")
        )
        return struct(text.alias("text"), removed.alias("removed"))

    non_blank_indices = F.filter(indices, lambda i: has_word(lines[i]))
    retained_indices = coalesce("kept", array().cast("array<int>"))
    return let(array_except(non_blank_indices, retained_indices), build_result)


def _hash_words(words: list[bytes]) -> np.ndarray:
    """Return two independent 64-bit hashes for each word."""
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, words)), np.int64
    ).reshape(-1, 2)


def _counters(texts: list[bytes]) -> np.ndarray:
    """Return the counter index of every word in the texts, in order.

    Words are hashed directly from the buffer, eight bytes at a time, to avoid the cost of splitting.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 7]), np.uint8)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        value = uint64_view[positions] << (8 * np.maximum(8 - remaining_bytes, 0)).view(
            np.uint64
        )
        value += remaining_bytes.view(np.uint64)
        value *= _HASH_MULTIPLIER
        value ^= value >> 32
        value *= _HASH_MULTIPLIER
        return value

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    offsets = 8 * (positions_within_runs(n_extra_chunks) + 1)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(starts[word_idx] + offsets, lengths[word_idx] - offsets),
    )
    return (hashes >> (64 - _COUNTER_BITS)).view(np.int64)


def _estimate_word_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the log-scaled corpus frequency of the words hashed to each counter."""

    def to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = pa.array([block.tobytes() for block in blocks.values()], pa.binary())
        return pa.record_batch(
            {"block": pa.array(blocks.keys(), pa.int32()), "counts": counts}
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_COUNTERS, dtype=np.uint32)
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                np.add.at(
                    counts, _counters(as_bytes(batch["text"][chunk])), np.uint32(1)
                )
        blocks = counts.reshape(-1, _COUNTERS_PER_ROW)
        yield to_record_batch(
            {i: blocks[i] for i in np.flatnonzero(blocks.any(axis=1)).tolist()}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_COUNTERS_PER_ROW))
        for batch in batches:
            for block_idx, counts in zip(batch["block"].to_pylist(), batch["counts"]):
                totals[block_idx] += np.frombuffer(counts.as_buffer(), np.uint32)
        yield to_record_batch(
            {i: (5 * np.log2(1 + n)).astype(np.uint8) for i, n in totals.items()}
        )

    partial_counts = texts.select("text").mapInArrow(count_words, _COUNTS_SCHEMA)
    frequencies = np.zeros(
        (NUM_COUNTERS // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW), dtype=np.uint8
    )
    for block_idx, counts in (
        partial_counts.repartition("block")
        .mapInArrow(merge_counts, _COUNTS_SCHEMA)
        .collect()
    ):
        frequencies[block_idx] = np.frombuffer(counts, np.uint8)
    return frequencies.ravel()


def _deduplicate_token_sets(texts: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    """Build the `set_join` input: each distinct token set, with its first occurrence as `place`."""
    frequencies_bc = texts.sparkSession.sparkContext.broadcast(
        _estimate_word_frequencies(texts)
    )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                yield _compute_line_signatures(
                    batch[chunk], frequencies_bc.value, jaccard
                )

    signature = struct(
        struct("doc_key", "line_no").alias("place"), "size", "sketch", "prefix"
    )
    return (
        texts.mapInArrow(compute_signatures, _LINES_SCHEMA)
        .groupBy("set_low", "set_high")
        .agg(F.min(signature).alias("first"))
        .select(
            "first.*",
            col("first.place.doc_key.rank").alias("rank"),
            monotonically_increasing_id().alias("set_no"),
        )
    )


def _compute_line_signatures(
    documents: pa.RecordBatch, frequencies: np.ndarray, jaccard: JaccardBounds
) -> pa.RecordBatch:
    """Return each non-blank line's position and its token set's size, sketch, prefix and digest."""
    lines = pc.split_pattern(documents["text"].fill_null(""), "\n")
    word_line_idx, word_ids, vocabulary = split_words(lines.flatten())
    words = as_bytes(vocabulary)
    hashes = _hash_words(words)
    word_frequencies = frequencies[_counters(words)].astype(np.int64)
    rarity_order = np.argsort((word_frequencies << 32) + hashes[:, 0].astype(np.int32))
    rarity_ranks = np.empty_like(rarity_order)
    rarity_ranks[rarity_order] = np.arange(len(rarity_order))

    packed_keys = np.sort(word_line_idx << 32 | rarity_ranks.take(word_ids))
    packed_keys = packed_keys[find_run_starts(packed_keys)]
    token_line_idx = packed_keys >> 32
    token_ranks = packed_keys & 0xFFFFFFFF
    hash_low, hash_high = (half[rarity_order].take(token_ranks) for half in hashes.T)
    tokens = hash_low.astype(np.int32)
    starts, sizes = find_runs(token_line_idx)
    prefix_lengths = jaccard.prefix_length(sizes)
    prefixes = tokens[
        np.repeat(starts, prefix_lengths) + positions_within_runs(prefix_lengths)
    ]

    non_blank_idx = token_line_idx[starts]
    line_numbers = positions_within_runs(lines.value_lengths().to_numpy()).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "doc_key": documents["doc_key"].take(
                pc.list_parent_indices(lines).take(non_blank_idx)
            ),
            "line_no": line_numbers[non_blank_idx],
            "size": sizes,
            "sketch": np.bitwise_xor.reduceat(sketch_bits(tokens), starts),
            "prefix": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(prefix_lengths)), prefixes
            ),
            "set_low": np.add.reduceat(hash_low, starts),
            "set_high": np.add.reduceat(hash_high, starts),
        }
    )


def _find_near_duplicate_sets(
    token_sets: DataFrame, texts: DataFrame, jaccard: JaccardBounds
) -> DataFrame:
    candidates = materialize(
        find_initial_candidates(token_sets, jaccard), "line-candidates"
    )
    matched = _verify_candidates(
        candidates.filter("partner_no IS NOT NULL"), token_sets, texts, jaccard
    )
    unmatched = candidates.filter("partner_no IS NULL").join(
        matched, "set_no", "left_anti"
    )
    unresolved_ids = materialize(unmatched.select("set_no"), "undecided-numbers")
    if not (n_unresolved := unresolved_ids.count()):
        return matched
    unresolved_sets = materialize(
        token_sets.join(
            broadcast_if_few(unresolved_ids, n_unresolved), "set_no", "left_semi"
        ),
        "undecided-sets",
    )
    remaining_pairs = materialize(
        find_all_candidates(unresolved_sets, token_sets, jaccard), "line-candidates"
    )
    # Unlike the initial candidates, which scale with the corpus, these pairs are rare. Broadcast
    # their keys when possible to avoid shuffling the corpus.
    join_hint = partial(broadcast_if_few, at_most=2 * remaining_pairs.count())
    return matched.unionByName(
        _verify_candidates(remaining_pairs, token_sets, texts, jaccard, join_hint)
    )


def _verify_candidates(
    pairs: DataFrame,
    token_sets: DataFrame,
    texts: DataFrame,
    jaccard: JaccardBounds,
    join_hint: Callable[[DataFrame], DataFrame] = lambda keys: keys,
) -> DataFrame:
    """Return the `set_no` of candidates that meet the Jaccard threshold against an earlier line.

    `join_hint` is applied to the join keys (at most two per pair) used to look up sets and texts.
    """
    set_ids = pairs.select(
        explode(array("set_no", "partner_no")).alias("set_no")
    ).distinct()
    signatures = token_sets.join(join_hint(set_ids), "set_no", "left_semi")
    signatures = signatures.select("set_no", struct("place", "size", "prefix"))
    current, partner = col("ours"), col("theirs")
    filtered_pairs = materialize(
        pairs.join(signatures.toDF("partner_no", "theirs"), "partner_no")
        .join(signatures.toDF("set_no", "ours"), "set_no")
        .filter(
            (partner["place"] < current["place"])
            & passes_prefix_filter(current, partner, jaccard)
        )
        .select(
            "set_no", current["place"].alias("place"), partner["place"].alias("earlier")
        ),
        "likely-line-pairs",
    )
    line_numbers_by_doc = (
        filtered_pairs.select(inline(array("place", "earlier")))
        .groupBy("doc_key")
        .agg(collect_set("line_no").alias("numbers"))
    )
    lines = (
        texts.join(join_hint(line_numbers_by_doc), "doc_key")
        .select(inline(let(split("text", "\n"), _select_numbered_lines)))
        .distinct()
    )
    return materialize(
        filtered_pairs.join(lines.toDF("earlier", "theirs"), "earlier")
        .join(lines.toDF("place", "ours"), "place")
        .filter(_are_similar(current, partner, jaccard))
        .dropDuplicates(["place", "set_no"])
        .select("set_no"),
        "matched-lines",
    )


def _are_similar(line: Column, other: Column, jaccard: JaccardBounds) -> Column:
    def check_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = (
            (set(a.split()), set(b.split()))
            for a, b in zip(as_bytes(left), as_bytes(right))
        )
        return pa.array(
            [jaccard.holds(len(a & b), len(a), len(b)) for a, b in pairs], pa.bool_()
        )

    return arrow_udf(check_similarity, "boolean")(line, other)


def _select_numbered_lines(lines: Column) -> Column:
    """Return a (`place`, `line`) struct for each line listed in the document's `numbers` column."""

    def build_line_struct(line_no: Column) -> Column:
        position = struct("doc_key", line_no.alias("line_no"))
        return struct(position.alias("place"), lines[line_no].alias("line"))

    return transform("numbers", build_line_struct)
