"""Quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

Features are unigrams and bigrams of both the words and their *word shapes* ("Hello," becomes
"Aa,"), so all-caps text, symbols and repeated words are detected even for unseen words.
Training follows McMahan et al. (2013). Shards of the examples are trained in parallel and their
weights averaged (Mann et al., 2009). Scoring is a sparse dot product and needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, pmod, xxhash64

from weirflow.llm.batches import (
    as_bytes,
    iter_chunks,
    find_run_starts,
    find_runs,
    split_words,
)
from weirflow.llm.corpus import select_and_cast, restore_columns, with_original
from weirflow.storage import materialize

FEATURE_BITS = 20
MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3
_BIAS_INDEX = 1 << FEATURE_BITS
_EXAMPLES_PER_SHARD = 2_500
_WEIGHTS_SCHEMA = "feature int, weight double"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. Per-feature learning rate: alpha / (beta + norm of past gradients)."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 6


@dataclass(frozen=True, eq=False)
class QualityModel:
    """One weight per hashed feature, followed by the bias; 4 MB regardless of the training data."""

    weights: np.ndarray

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> QualityModel:
        """Load a model from (`feature`, `weight`) rows, as returned by `to_table`."""
        arrow_table = weights_df.toArrow()
        weights = np.zeros(_BIAS_INDEX + 1, dtype=np.float32)
        weights[arrow_table["feature"].to_numpy()] = arrow_table["weight"].to_numpy()
        return cls(weights)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the nonzero weights as a DataFrame for storage."""
        return spark.createDataFrame(_to_sparse_table(self.weights), _WEIGHTS_SCHEMA)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    ftrl: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train a model to predict the `quality` label (0 or 1) from `text`, joining on `doc_id`.

    At most `max_examples` labelled documents are sampled by id hash. Features come only from the
    full text, and the model does not depend on how the input is partitioned.

    Null, out-of-range and unmatched labels are ignored, and multiple labels for one document are
    averaged. Rows with the same id are deduplicated, keeping the minimum text. With no training
    examples, every score is 0.5.
    """
    texts = select_and_cast(documents, doc_id="bigint", text="string")
    sampled_labels = materialize(
        select_and_cast(labels, doc_id="bigint", quality="double")
        .filter("quality BETWEEN 0 AND 1")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples),
        "examples",
    )
    n_shards = max(ceil(sampled_labels.count() / _EXAMPLES_PER_SHARD), 1)

    def train_shard(examples: pa.Table) -> pa.Table:
        return _to_sparse_table(_train_ftrl(examples.sort_by("doc_id"), ftrl))

    return QualityModel.from_table(
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, _WEIGHTS_SCHEMA)
        .groupBy("feature")
        .agg((F.sum("weight") / n_shards).alias("weight"))
    )


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` from 0 to 1 for each full `text`, replacing any existing `score` column.

    Null or empty text has no features and is scored by the bias alone. Identical texts get the same
    score. All rows are preserved, including duplicates, and other columns pass through unchanged.
    """
    score = _build_score_column(documents.sparkSession, model, col("text"))
    return restore_columns(
        with_original(documents, text="string"), documents, score=score
    )


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unchanged rows whose `score_documents` score is at least `min_score`."""
    meets_threshold = (
        _build_score_column(documents.sparkSession, model, col("text")) >= min_score
    )
    return restore_columns(
        with_original(documents, text="string").filter(meets_threshold), documents
    )


class _SparseFeatures(NamedTuple):
    """A sparse matrix in COO format with one row per text, sorted by row."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def _extract_features(texts: pa.Array) -> _SparseFeatures:
    """Extract hashed n-gram features, using sqrt(count / word count) to normalize for length."""
    text_indices, word_ids, vocabulary = split_words(texts)
    vocab_bytes = as_bytes(vocabulary)
    word_hashes = _hash_words(vocab_bytes)[word_ids]
    shape_hashes = ~_hash_words(_get_word_shapes(vocab_bytes))[word_ids]
    same_text = text_indices[1:] == text_indices[:-1]
    is_repeat = word_ids[1:] == word_ids[:-1]
    ngrams = (
        (text_indices, word_hashes),
        (text_indices, shape_hashes),
        (text_indices[1:][same_text], _hash_bigrams(word_hashes)[same_text]),
        (
            text_indices[1:][same_text],
            np.where(is_repeat, 0, _hash_bigrams(shape_hashes))[same_text],
        ),
    )
    flat_indices = np.concatenate(
        [
            (rows << FEATURE_BITS) | (h >> (64 - FEATURE_BITS)).view(np.int64)
            for rows, h in ngrams
        ]
    )
    flat_indices.sort()
    starts, counts = find_runs(flat_indices)
    rows, features = np.divmod(flat_indices[starts], _BIAS_INDEX)
    return _SparseFeatures(
        rows, features, np.sqrt(counts / np.bincount(text_indices)[rows])
    )


def _hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def _get_word_shapes(words: Iterable[bytes]) -> list[bytes]:
    char_classes = np.frombuffer(
        b" ".join(words).translate(_WORD_SHAPE_TABLE), np.uint8
    )
    return char_classes[find_run_starts(char_classes)].tobytes().split()


def _hash_bigrams(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * _HASH_MULTIPLIER + hashes[1:]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _build_score_column(
    spark: SparkSession, model: QualityModel, text: Column
) -> Column:
    broadcast_weights = spark.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        weights = broadcast_weights.value
        margins = np.full(len(texts), float(weights[_BIAS_INDEX]))
        for row_slice in iter_chunks(texts):
            rows, features, values = _extract_features(texts[row_slice])
            margins[row_slice] += np.bincount(
                rows, weights[features] * values, row_slice.stop - row_slice.start
            )
        return pa.array(_sigmoid(margins))

    return arrow_udf(score_batch, "double")(text)


def _iter_feature_vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature indices and values of each text, including the bias term."""
    for row_slice in iter_chunks(texts):
        rows, features, values = _extract_features(texts[row_slice])
        for start, end in pairwise(
            np.searchsorted(rows, np.arange(row_slice.stop - row_slice.start + 1))
        ):
            yield np.append(features[start:end], _BIAS_INDEX), np.append(
                values[start:end], 1.0
            )


def _train_ftrl(examples: pa.Table, ftrl: FtrlConfig) -> np.ndarray:
    """Run online FTRL updates over one shard of (text, label) rows and return the weights."""
    vectors = list(_iter_feature_vectors(examples["text"].combine_chunks()))
    labels = examples["label"].to_numpy()
    linear_acc = np.zeros(_BIAS_INDEX + 1)
    squared_acc = np.zeros(_BIAS_INDEX + 1)

    def compute_weights(linear_terms: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        thresholded = np.sign(linear_terms) * np.maximum(
            np.abs(linear_terms) - ftrl.l1, 0
        )
        return -thresholded / ((ftrl.beta + grad_norms) / ftrl.alpha + ftrl.l2)

    rng = np.random.default_rng(0)
    for _ in range(ftrl.epochs):
        for i in rng.permutation(len(vectors)):
            features, values = vectors[i]
            grad_norms = np.sqrt(squared_acc[features])
            weights = compute_weights(linear_acc[features], grad_norms)
            gradient = (_sigmoid((weights * values).sum()) - labels[i]) * values
            squared_acc[features] += gradient**2
            linear_acc[features] += (
                gradient
                - (np.sqrt(squared_acc[features]) - grad_norms) / ftrl.alpha * weights
            )
    return compute_weights(linear_acc, np.sqrt(squared_acc))


def _to_sparse_table(weights: np.ndarray) -> pa.Table:
    features = np.flatnonzero(weights).astype(np.int32)
    return pa.table(
        {"feature": features, "weight": weights[features].astype(np.float64)}
    )
