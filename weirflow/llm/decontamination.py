"""Detect benchmark contamination in training documents, allowing for word substitutions.

Texts are tokenized into lowercase alphanumeric words. A document *overlaps* a benchmark item if, at
some alignment, they differ in at most `max_substitutions` of `window` consecutive words. Candidates
are found with spaced seeds (Ma, Tromp and Li, 2002): hashes of the words selected by a mask at each
position. The masks are validated as lossless (Kucherov et al., 2005), so every overlap shares a
seed with its item. Each candidate is then verified against the surrounding words.

Everything runs as native Spark expressions. A bounded-size Bloom filter discards nearly all corpus
seeds map-side, so only likely matches are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from weirflow.frames import evaluate_once
from weirflow.llm.corpus import (
    broadcast_if_few,
    with_doc_key,
    select_and_cast,
    restore_columns,
)
from weirflow.llm.expressions import index_range, let, extract_normalized_words
from weirflow.storage import materialize

BLOCK_WORDS = 1_024
# Caps the Bloom filter at 2**22 rows of 16 bytes, regardless of benchmark size.
_BLOOM_FILTER_BITS = 22


@dataclass(frozen=True)
class SeedConfig:
    """Overlap criteria and spaced seed masks. A 1 in a mask includes that word in the seed."""

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")

    def __post_init__(self) -> None:
        if not all(
            mask[:1] == mask[-1:] == "1" and not mask.strip("01") for mask in self.masks
        ):
            raise ValueError("A mask is made of 0 and 1, and begins and ends with 1")
        placements = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss a window with the words {replaced} replaced"
                )

    @property
    def shortest(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per overlapping document (`doc_id`, `text`) and item (`item_id`, `text`) pair.

    `first_word` and `last_word` are the zero-based document positions bounding the pair's overlaps.

    An item with fewer words than a window must match only counts if it matches in full. Items
    shorter than every mask never match, nor do null or empty texts on either side. Long texts are
    not truncated. Duplicate rows count once, null ids are preserved, other columns are ignored, and
    empty input returns no rows.
    """
    return _compute_overlaps(documents, benchmark, config).drop("doc_key")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return a `contaminated` flag for every row, including duplicates (see `find_overlaps`).

    `n_items` is the number of overlapping items, `item_id` is the smallest of their ids, and
    `first_word` and `last_word` bound the overlaps.
    """
    overlaps_by_doc = _compute_overlaps(documents, benchmark, config).groupBy("doc_key")
    overlap_stats = _materialize_and_maybe_broadcast(
        overlaps_by_doc.agg(
            count("*").alias("n_items"),
            F.min("item_id").alias("item_id"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
    )
    return (
        with_doc_key(documents)
        .join(overlap_stats, "doc_key", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "item_id",
            "first_word",
            "last_word",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop documents matched by `find_overlaps`. Other rows, including duplicates, are unchanged."""
    contaminated_keys = _materialize_and_maybe_broadcast(
        _compute_overlaps(documents, benchmark, config).select("doc_key").distinct()
    )
    return restore_columns(
        with_doc_key(documents).join(contaminated_keys, "doc_key", "left_anti"),
        documents,
    )


def _materialize_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and add a broadcast hint if its row count is small enough."""
    materialized = materialize(df, "contaminated-documents")
    return broadcast_if_few(materialized, materialized.count())


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: SeedConfig
) -> DataFrame:
    items = select_and_cast(benchmark, item_id="bigint", text="string").distinct()
    n_words = size(extract_normalized_words(col("text")))
    min_matches = least(n_words, lit(config.window - config.max_substitutions))
    benchmark_seeds = materialize(
        _extract_seeds(items.withColumn("needed", min_matches), config).select(
            "seed", "item_id", "needed", _get_seed_context(config).alias("theirs")
        ),
        "benchmark-seeds",
    )
    doc_seeds = _extract_seeds(with_doc_key(documents).drop("original"), config)
    candidates = _apply_bloom_filter(doc_seeds, benchmark_seeds).select(
        "seed",
        "doc_key",
        "doc_id",
        (col("block_no") * BLOCK_WORDS + col("at") - config.lead).alias("origin"),
        _get_seed_context(config).alias("ours"),
    )
    return (
        evaluate_once(
            candidates.join(benchmark_seeds, "seed"),
            "span",
            _find_matching_span(config),
        )
        .filter("span.first IS NOT NULL")
        .groupBy("doc_key", "doc_id", "item_id")
        .agg(
            F.min(col("origin") + col("span.first")).alias("first_word"),
            F.max(col("origin") + col("span.last")).alias("last_word"),
        )
    )


def _extract_seeds(texts: DataFrame, config: SeedConfig) -> DataFrame:
    """Return one `seed` row per word position and mask, with its `block` and start offset `at`.

    Splitting texts into blocks of words bounds the row size regardless of text length. Blocks
    overlap by a window and are padded with nulls.
    """
    null_word = lit(None).cast("bigint")
    left_pad = array_repeat(null_word, config.lead)
    right_pad = array_repeat(null_word, config.window)

    def split_into_blocks(words: Column) -> Column:
        def build_block(block_no: Column) -> Column:
            block_words = F.slice(
                words, block_no * BLOCK_WORDS + 1, BLOCK_WORDS + config.window - 1
            )
            return concat(left_pad, block_words, right_pad)

        return transform(
            index_range(ceil(size(words) / BLOCK_WORDS).cast("int")), build_block
        )

    def compute_seed(mask: str) -> Column:
        offsets = (config.lead + i for i, bit in enumerate(mask) if bit == "1")
        return xxhash64(
            lit(int(mask, 2)), *(get("block", col("at") + i) for i in offsets)
        )

    word_hashes = transform(
        extract_normalized_words(col("text")), lambda word: xxhash64(word)
    )
    starts = index_range(
        size("block") - (config.lead + config.window + config.shortest - 1)
    )
    return (
        texts.select(
            "*",
            posexplode(let(word_hashes, split_into_blocks)).alias("block_no", "block"),
        )
        .drop("text")
        .withColumn("at", explode(starts))
        .withColumn("seed", explode(array(*map(compute_seed, config.masks))))
    )


def _get_seed_context(config: SeedConfig) -> Column:
    """Return the word hashes covering every window that contains the seed."""
    offsets = range(config.lead + config.window)
    return array(*(get("block", col("at") + offset) for offset in offsets))


def _apply_bloom_filter(doc_seeds: DataFrame, benchmark_seeds: DataFrame) -> DataFrame:
    """Prefilter document seeds with a blocked Bloom filter built from the benchmark seeds."""
    cell = shiftrightunsigned("seed", 64 - _BLOOM_FILTER_BITS)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = benchmark_seeds.groupBy(cell.alias("cell")).agg(
        bit_or(bitmask).alias("cell_bits")
    )
    return (
        doc_seeds.withColumn("cell", cell)
        .join(broadcast(bloom_filter), "cell")
        .filter(col("cell_bits").bitwiseAND(bitmask) == bitmask)
    )


def _find_matching_span(config: SeedConfig) -> Column:
    """Return the first and last matching positions across windows with enough matches, or nulls."""
    offset = col("needed") - 1

    def build_span(matches: Column) -> Column:
        starts = F.filter(
            matches, lambda pos, i: get(matches, i + offset) - pos < config.window
        )
        ends = F.filter(
            matches, lambda pos, i: pos - get(matches, i - offset) < config.window
        )
        return struct(array_min(starts).alias("first"), array_max(ends).alias("last"))

    positions = lit(list(range(config.lead + config.window)))
    return let(
        F.filter(positions, lambda pos: col("ours")[pos] == col("theirs")[pos]),
        build_span,
    )
