"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the `labels` and `benchmark` tables. Every stage except the last preserves its input columns. See
each stage's operator for how it handles nulls, duplicate rows, empty tables and extra columns.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from weirflow.llm.corpus import read_table
from weirflow.llm.decontamination import drop_contaminated
from weirflow.llm.line_dedup import keep_new_lines
from weirflow.llm.packing import pack_documents
from weirflow.llm.quality_classifier import filter_by_quality_score
from weirflow.llm.queries import train_quality_model, with_checksums
from weirflow.llm.simhash import SimHashConfig, drop_near_duplicates
from weirflow.llm.tokenizer import SharedTokenizer
from weirflow.session import build_session
from weirflow.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop every document it rejects.

    Null and empty texts are scored like any other. If there are no labels, all documents are kept.
    """
    return filter_by_quality_score(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become empty as a result.

    Null and empty texts pass through unchanged. Rows with the same id and text get the same result.
    """
    return keep_new_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Exact duplicates form a cluster, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text overlaps the benchmark; null and empty texts are always kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into sequences; a null or empty text yields only the EOS token."""
    return with_checksums(pack_documents(docs, SharedTokenizer(spark)))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
