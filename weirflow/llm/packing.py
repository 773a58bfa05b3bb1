"""Pack tokenized documents into fixed-length sequences using online, bounded-space bin packing.

Each partition keeps a fixed number of open sequence buffers. A document goes into the best-fitting
buffer; if none fits, the fullest buffer is flushed to make room (bounded-space best fit, Csirik
and Johnson, 2001). Buffers still open at the end are merged across partitions. Only those leftovers
are shuffled, and their number is independent of partition size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weirflow.llm.batches import iter_chunks
from weirflow.llm.corpus import use_low_footprint_conf, select_and_cast
from weirflow.llm.tokenizer import SharedTokenizer
from weirflow.storage import materialize

BYTES_PER_TOKEN_ID = 4
_PARTITIONS_PER_MERGE = 16
# Sequence id layout: partition id, one flag bit for merged leftovers, and a 32-bit counter.
_PARTITION_SHIFT = 33
_MERGED_SEQUENCE_BASE = 1 << 32
_MERGE_ORDER = ("length", "sequence_id", "offset")
_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. A buffer that would be flushed with more than `max_padding` free tokens is
    filled from the start of the next document; larger values mean fewer splits and more padding.
    """

    sequence_length: int = 2048
    end_id: int = 1
    open_windows: int = 32
    max_padding: int = 16

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.open_windows) < 1 or self.max_padding < 0:
            raise ValueError(f"Nothing can be packed with {self}")


def pack_documents(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize and pack (`doc_id`, `text`) rows, appending EOS to each; return one row per chunk.

    A chunk holds `length` of its document's `doc_tokens` tokens, beginning at `start` and encoded
    as little-endian 32-bit `ids`. It is placed at `offset` in sequence `sequence_id`. Every token
    belongs to exactly one chunk.

    Null or empty text yields only the EOS token, and text longer than a sequence spans several.
    Duplicate rows are each packed, null document ids are preserved, and ties go to the buffer
    filled earliest. Other columns are ignored, and empty input produces no chunks.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _SequencePacker(config)
        sequence_ids = count(TaskContext.get().partitionId() << _PARTITION_SHIFT)
        for batch in batches:
            for row_slice in iter_chunks(batch["text"]):
                tokenized = _tokenize_batch(batch[row_slice], tokenizer, config.end_id)
                yield _to_record_batch(packer.place_all(tokenized), sequence_ids)
        yield _to_record_batch(packer.close_full(), sequence_ids)
        yield _to_record_batch(packer.open, sequence_ids, is_leftover=True)

    def merge_leftovers(key: tuple, leftovers: pa.Table) -> pa.Table:
        ordered = leftovers.sort_by([(name, "descending") for name in _MERGE_ORDER])
        chunks = (_Chunk(**row) for row in ordered.select(_Chunk._fields).to_pylist())
        packer = _SequencePacker(config)
        flushed = [*packer.place_all(chunks), *packer.drain()]
        sequence_ids = count(
            (key[0].as_py() << _PARTITION_SHIFT) | _MERGED_SEQUENCE_BASE
        )
        return pa.Table.from_batches([_to_record_batch(flushed, sequence_ids)])

    schema = from_arrow_schema(_CHUNK_SCHEMA)
    texts = select_and_cast(documents, doc_id="bigint", text="string")
    with use_low_footprint_conf(documents.sparkSession):
        packed = materialize(texts.mapInArrow(pack_partition, schema), "pieces")
    merge_group = floor(
        shiftright("sequence_id", _PARTITION_SHIFT) / _PARTITIONS_PER_MERGE
    )
    leftovers = packed.where("is_leftover").withColumn("merge_no", merge_group)
    merged = leftovers.groupBy("merge_no").applyInArrow(merge_leftovers, schema)
    return packed.where("NOT is_leftover").unionByName(merged).drop("is_leftover")


def assemble_sequences(chunks: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Return one row per `sequence_id` with its `n_tokens`, chunk `offsets` and token `ids`.

    The ids are zero-padded to the sequence length unless the token count is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    ids = aggregate("pieces.ids", lit(b""), _concat_token_ids)
    padded = rpad(ids, BYTES_PER_TOKEN_ID * sequence_length, lit(b"\0"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _concat_token_ids(ids: Column, more: Column) -> Column:
    return concat(ids, more)


class _Chunk(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes | memoryview
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // BYTES_PER_TOKEN_ID

    def cut(self, length: int) -> tuple[_Chunk, _Chunk]:
        ids = memoryview(self.ids)
        pos = length * BYTES_PER_TOKEN_ID
        return self._replace(ids=ids[:pos]), self._replace(
            start=self.start + length, ids=ids[pos:]
        )


@dataclass
class _SequenceBuffer:
    free: int
    pieces: list[_Chunk] = field(default_factory=list)

    def fill_from(self, chunk: _Chunk) -> _Chunk:
        """Append as much of the chunk as fits and return the remainder."""
        head, remainder = chunk.cut(min(self.free, chunk.length))
        self.pieces.append(head)
        self.free -= head.length
        return remainder


class _SequencePacker:
    """Best-fit packer that keeps at most `open_windows` open buffers, sorted fullest first."""

    def __init__(self, config: PackingConfig) -> None:
        self._packing = config
        self.open: list[_SequenceBuffer] = []

    def place_all(
        self, chunks: Iterable[_Chunk], limit: int | None = None
    ) -> Iterator[_SequenceBuffer]:
        """Pack the chunks in order, yielding buffers as they are flushed."""
        capacity = self._packing.sequence_length
        by_free_space = attrgetter("free")
        limit = limit or self._packing.open_windows
        for chunk in chunks:
            while chunk.length:
                best_fit = bisect_left(self.open, chunk.length, key=by_free_space)
                if best_fit < len(self.open):
                    buffer = self.open.pop(best_fit)
                elif chunk.length >= capacity or len(self.open) < limit:
                    buffer = _SequenceBuffer(capacity)
                else:
                    buffer = self.open.pop(0)
                    if buffer.free <= self._packing.max_padding:
                        yield buffer
                        continue
                chunk = buffer.fill_from(chunk)
                if buffer.free:
                    insort(self.open, buffer, key=by_free_space)
                else:
                    yield buffer

    def close_full(self) -> Iterator[_SequenceBuffer]:
        """Flush the buffers that have at most `max_padding` free tokens."""
        while self.open and self.open[0].free <= self._packing.max_padding:
            yield self.open.pop(0)

    def drain(self) -> Iterator[_SequenceBuffer]:
        """Flush all buffers, repacking the emptiest into the others until at most one remains."""
        while len(self.open) > 1:
            emptiest = self.open.pop()
            yield from self.place_all(emptiest.pieces, limit=len(self.open))
        if self.open:
            yield self.open.pop()


def _tokenize_batch(
    batch: pa.RecordBatch, tokenizer: SharedTokenizer, eos_id: int
) -> Iterator[_Chunk]:
    encoded = tokenizer.encode(batch["text"])
    ids = encoded.values.to_numpy().astype("<u4", copy=False)
    offsets = encoded.offsets.to_pylist()
    eos_bytes = eos_id.to_bytes(BYTES_PER_TOKEN_ID, "little")
    for doc_id, start, end in zip(batch["doc_id"].to_pylist(), offsets, offsets[1:]):
        yield _Chunk(doc_id, 0, ids[start:end].tobytes() + eos_bytes, end - start + 1)


def _to_record_batch(
    buffers: Iterable[_SequenceBuffer],
    sequence_ids: Iterator[int],
    is_leftover: bool = False,
) -> pa.RecordBatch:
    rows = []
    for buffer, sequence_id in zip(buffers, sequence_ids):
        offset = 0
        for chunk in buffer.pieces:
            serialized = chunk._replace(ids=bytes(chunk.ids))
            rows.append((*serialized, chunk.length, sequence_id, offset, is_leftover))
            offset += chunk.length
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_CHUNK_SCHEMA)))
