"""Array helpers for processing Arrow batches in Python."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Words in order, each with its source text index (`owner`) and vocabulary index (`code`)."""

    owner: np.ndarray
    code: np.ndarray
    vocabulary: pa.BinaryArray


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, a few megabytes per slice, to limit task memory.

    Unused Arrow memory is released after each chunk, or idle workers would stay at peak usage.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text without validation. Nulls become empty bytes."""
    return (
        texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so distinct words can be processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return TokenizedTexts(
        text_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = find_run_starts(values)
    return starts, np.diff(starts, append=len(values))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return zero-based positions within each run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
