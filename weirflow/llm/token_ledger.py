"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch tokenizes only its own documents. It writes signed *entries*: a positive entry for each
new count, and a negative entry for each earlier count that it replaces or deletes. Their sums by
group are the batch's *deltas*, and the totals are the sum of all deltas. Entries and deltas are
committed under the batch name in one atomic rename, so a crash leaves no partial commit and replays
are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    struct,
)

from weirflow.frames import compute_rows_digest, create_local_dataframe
from weirflow.llm.corpus import use_low_footprint_conf, select_and_cast
from weirflow.llm.tokenizer import SharedTokenizer
from weirflow.storage import StoragePath, write_and_read

GROUP_KEY = ("source", "lang", "tokenizer")
TOTAL_COLUMNS = ("documents", "tokens", "bytes")
_DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "source": "string",
    "lang": "string",
    "text": "string",
}
_GROUP_SCHEMA = "source string, lang string, tokenizer string"
_SCHEMAS = {
    "entries": f"doc_id bigint, {_GROUP_SCHEMA}, documents bigint, tokens bigint, bytes bigint",
    "deltas": f"batch string, {_GROUP_SCHEMA}, documents bigint, tokens bigint, bytes bigint",
}


class TokenLedger:
    """A single-writer ledger, stored in a folder, of token counts for the given tokenizers."""

    def __init__(
        self, spark: SparkSession, folder: str, tokenizers: Sequence[SharedTokenizer]
    ) -> None:
        if not tokenizers:
            raise ValueError("A ledger needs at least one tokenizer")
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        self._tokenizers = {tokenizer.version: tokenizer for tokenizer in tokenizers}

    def commit(
        self,
        batch_name: str,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Idempotently apply upserts (`doc_id`, `source`, `lang`, `text`) and deletes (`doc_id`).

        Both reverse all earlier counts for their IDs across every tokenizer version, so a corpus
        can migrate to a new version batch by batch. Return False if the batch is already
        committed. Reusing a batch name with different rows raises ValueError.

        A null or empty text counts as a document with no tokens, and long texts are not truncated.
        A null source or language forms its own group. Rows that share an ID are all counted and
        later reversed together; rows with a null ID can never be reversed. An ID in both inputs is
        upserted, and deleting an unknown ID is a no-op. Other columns are ignored, and either input
        may be empty.
        """
        upserts = self._typed(upserts, _DOCUMENT_TYPES)
        deletes = self._typed(deletes, {"doc_id": "bigint"})
        digests = [compute_rows_digest(upserts), compute_rows_digest(deletes)]

        def write_batch(path: str) -> None:
            changed_ids = upserts.select("doc_id").union(deletes)
            entries = self._counted(upserts).unionByName(self._taken_back(changed_ids))
            deltas = _sum_deltas_by_key(
                write_and_read(entries, f"{path}/entries"), GROUP_KEY
            )
            deltas.withColumn("batch", lit(batch_name)).write.parquet(f"{path}/deltas")
            StoragePath(self._spark, f"{path}/content.json").create_json(digests)

        batch_path = self._folder / f"batch-{quote(batch_name, safe='')}"
        with use_low_footprint_conf(self._spark):
            if batch_path.create_once(write_batch):
                return True
        if (batch_path / "content.json").read_json() != digests:
            raise ValueError(
                f"The batch {batch_name!r} was committed before with other rows"
            )
        return False

    def totals(self) -> DataFrame:
        """Return the `documents`, `tokens` and `bytes` of each non-empty group, reading only deltas."""
        return _sum_deltas_by_key(self.deltas(), GROUP_KEY)

    def deltas(self) -> DataFrame:
        """Return the net change that each `batch` made to the totals."""
        return self._read("deltas")

    def _typed(self, rows: DataFrame | None, column_types: dict[str, str]) -> DataFrame:
        if rows is None:
            return create_local_dataframe(
                self._spark, [], ", ".join(map(" ".join, column_types.items()))
            )
        return select_and_cast(rows, **column_types)

    def _read(self, table: str) -> DataFrame:
        paths = [
            f"{self._folder}/{batch_dir}/{table}" for batch_dir in self._folder.names()
        ]
        if not paths:
            return create_local_dataframe(self._spark, [], _SCHEMAS[table])
        return self._spark.read.schema(_SCHEMAS[table]).parquet(*paths)

    def _counted(self, documents: DataFrame) -> DataFrame:
        text = coalesce("text", lit(""))
        token_counts = (
            struct(
                lit(version).alias("tokenizer"), tokenizer.count(text).alias("tokens")
            )
            for version, tokenizer in self._tokenizers.items()
        )
        doc_metrics = documents.select(
            "doc_id",
            "source",
            "lang",
            lit(1).cast("bigint").alias("documents"),
            octet_length(text).cast("bigint").alias("bytes"),
            array(*token_counts).alias("counts"),
        )
        return doc_metrics.select("*", inline("counts")).drop("counts")

    def _taken_back(self, ids: DataFrame) -> DataFrame:
        """Return reversal entries that cancel the current balance of each ID."""
        prior_entries = self._read("entries").join(
            ids.distinct(), "doc_id", "left_semi"
        )
        balances = _sum_deltas_by_key(prior_entries, ["doc_id", *GROUP_KEY])
        return balances.withColumns({name: -col(name) for name in TOTAL_COLUMNS})


def _sum_deltas_by_key(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum signed counts by key, dropping groups whose sums are all zero."""
    sums = deltas.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )
    return sums.filter(" OR ".join(f"{name} <> 0" for name in TOTAL_COLUMNS))
