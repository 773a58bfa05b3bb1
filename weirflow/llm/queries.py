"""Queries that apply the operators, with production settings, to full tables in a directory.

The tables are `documents`, `pages`, `labels` and `benchmark`, each stored as NAME.parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, size

from weirflow.llm.corpus import select_and_cast, read_table
from weirflow.llm.decontamination import flag_contaminated
from weirflow.llm.html_extraction import extract_text
from weirflow.llm.line_dedup import remove_repeated_lines
from weirflow.llm.packing import pack_documents
from weirflow.llm.quality_classifier import (
    MIN_SCORE,
    QualityModel,
    score_documents,
    train_classifier,
)
from weirflow.llm.quality_rules import apply_quality_rules
from weirflow.llm.sharding import shard_documents, stored_size
from weirflow.llm.simhash import find_near_duplicate_groups
from weirflow.llm.tokenizer import SharedTokenizer

SHARDS = 40
_FOLDS = 5


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads, comments and markup."""
    extracted = extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), SharedTokenizer(spark)
    )
    return with_checksums(chunks).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's classifier score and whether its label was held out."""
    documents = _read_document_texts(spark, data_dir)
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards primarily by size in bytes."""
    text = coalesce("text", lit(""))
    return shard_documents(
        _read_document_texts(spark, data_dir), SHARDS, SharedTokenizer(spark).count
    ).select(
        "doc_id",
        stored_size(text).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and distances, and whether it passes the quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    deduplicated = remove_repeated_lines(_read_document_texts(spark, data_dir))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return deduplicated.select("doc_id", "text", n_removed)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps the benchmark."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the 20% holdout set used to evaluate the classifier."""
    fold = crc32(doc_id.cast("string").cast("binary")) % _FOLDS
    return fold.eqNullSafe(0)


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the classifier on the labels outside the holdout set."""
    typed_labels = select_and_cast(labels, doc_id="bigint", quality="double")
    return train_classifier(documents, typed_labels.filter(~is_held_out(col("doc_id"))))


def with_checksums(chunks: DataFrame) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_and_cast(
        read_table(spark, data_dir, "documents"), doc_id="bigint", text="string"
    )
