"""Broadcast a tokenizer file to the executors and encode texts without truncation."""

from __future__ import annotations

import hashlib
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from weirflow.llm.batches import as_bytes, iter_chunks, split_words

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
MAX_REMEMBERED_WORDS = 2_000_000
_TEXTS_PER_CALL = 2_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]*)([{_PUNCTUATION}]*)")
_SPACING_PROBE = " It's 12  o'clock ,\tsaid\n\nÉmile .\x0b(a\x0cb)\r\n's  the end "


class SharedTokenizer:
    """A Hugging Face `tokenizers` file, read once and broadcast so that only the driver needs it.

    Defaults to `word_bpe_49k.json` in the TOKENIZER_DIR directory. Texts are never truncated or
    padded, no special tokens are added, and a null text has no tokens.
    """

    def __init__(self, spark: SparkSession, path: str | Path | None = None) -> None:
        tokenizer_path = Path(path) if path else _get_default_tokenizer_path()
        definition = tokenizer_path.read_text(encoding="utf-8")
        self.version = f"{tokenizer_path.stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Intended for use inside a Spark task."""
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = _Encoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts)

    def count(self, text: Column) -> Column:
        """Return the number of tokens in each text."""

        def count_tokens(texts: pa.Array) -> pa.Array:
            token_counts = np.zeros(len(texts), dtype=np.int64)
            for chunk in iter_chunks(texts):
                token_counts[chunk] = (
                    self.encode(texts[chunk]).value_lengths().to_numpy()
                )
            return pa.array(token_counts)

        return arrow_udf(count_tokens, "bigint")(text)


def _get_default_tokenizer_path() -> Path:
    if tokenizer_dir := os.environ.get("TOKENIZER_DIR"):
        return Path(tokenizer_dir, DEFAULT_TOKENIZER_FILE)
    raise ValueError(
        f"Name a tokenizer file, or set TOKENIZER_DIR to a folder with {DEFAULT_TOKENIZER_FILE}"
    )


class _Encoder:
    """An encoder that caches token IDs per word if the tokenizer treats words independently."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ignores_white_space()
        self._model = self._tokenizer.model
        self._spelling = self._plain_spelling() if self._by_word else {}
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode_each(texts)
        words = split_words(texts)
        token_ids = self._recall(words.vocabulary).take(words.code)
        word_offsets = np.searchsorted(words.owner, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(word_offsets), token_ids.values
        )

    def _ignores_white_space(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        full_text_ids = self._encode_each(pa.array([_SPACING_PROBE])).flatten()
        per_word_ids = self._encode_each(pa.array(_SPACING_PROBE.split())).flatten()
        return full_text_ids.equals(per_word_ids) and all(
            token.split() == [token] for token in added_tokens
        )

    def _plain_spelling(self) -> dict[int, str]:
        """Map each plain-word character to its model input; return an empty map if that depends on context."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if not (
            normalizer
            and pre_tokenizer
            and all(token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens)
        ):
            return {}
        char_map = {}
        for character in _LETTERS + _PUNCTUATION:
            parts = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(character))
            char_map[ord(character)] = "".join(part for part, _ in parts)
        probes = [
            _LETTERS + _PUNCTUATION,
            _LETTERS[::-1],
            *(f"aBc{mark * 3}" for mark in _PUNCTUATION),
        ]
        is_consistent = all(
            self._encode_word(p, char_map) == self._encode_word(p, {}) for p in probes
        )
        return char_map if is_consistent else {}

    def _encode_word(self, word: str, char_map: dict[int, str]) -> list[int]:
        """Encode a word, calling the model directly as a fast path for letters and trailing punctuation."""
        if not (char_map and (plain_match := _PLAIN_WORD.fullmatch(word))):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        tokenize = self._model.tokenize
        return [
            t.id
            for part in plain_match.groups()
            if part
            for t in tokenize(part.translate(char_map))
        ]

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        token_ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            raw_texts = as_bytes(texts[start : start + _TEXTS_PER_CALL])
            decoded_texts = [text.decode(errors="replace") for text in raw_texts]
            encodings = self._tokenizer.encode_batch_fast(
                decoded_texts, add_special_tokens=False
            )
            token_ids.extend(encoding.ids for encoding in encodings)
        return pa.array(token_ids, _TOKEN_IDS_TYPE)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _recall(self, vocabulary: pa.BinaryArray) -> pa.ListArray:
        """Return the token IDs of the given distinct words, encoding only the cache misses."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        vocab_idx = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(vocab_idx >= 0)
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = vocabulary.take(misses)
        decoded_words = (word.decode(errors="replace") for word in as_bytes(new_words))
        new_ids = (self._encode_word(word, self._spelling) for word in decoded_words)
        token_ids = pa.concat_arrays([self._ids, pa.array(new_ids, _TOKEN_IDS_TYPE)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), token_ids
        return self._ids.take(cache_idx)
