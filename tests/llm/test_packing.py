from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support.compare import collect_rows
from weirflow.llm.packing import PackingConfig, assemble_sequences, pack_documents

TEXT_GENERATOR = TextGenerator()
SMALL_CONFIG = PackingConfig(sequence_length=128, open_windows=4, max_padding=3)
TEXTS = [
    *EDGE_CASE_TEXTS,
    TEXT_GENERATOR.text(20_000),
    *(TEXT_GENERATOR.text(n % 70) for n in range(600)),
]
ROWS = [*enumerate(TEXTS), (-1, "twice"), (-1, "twice"), (None, "no id")]


def decode_token_ids(row):
    return np.frombuffer(row["ids"], "<u4").tolist()


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


@pytest.fixture(scope="module")
def packed(spark, tokenizer):
    return pack_documents(
        documents(spark, ROWS).repartition(20), tokenizer, SMALL_CONFIG
    )


@pytest.fixture(scope="module")
def pieces(packed):
    return collect_rows(packed)


def test_pieces_reconstruct_document_token_ids(pieces, plain_ids):
    pieces_by_doc_id = group_pieces(pieces, "doc_id", "start")
    for (doc_id, text), num_copies in Counter(ROWS).items():
        expected = [*plain_ids(text), 1]
        assert [
            token_id
            for piece in pieces_by_doc_id[doc_id]
            for token_id in decode_token_ids(piece)
        ] == expected * num_copies
        for piece in pieces_by_doc_id[doc_id]:
            assert (
                decode_token_ids(piece)
                == expected[piece["start"] : piece["start"] + piece["length"]]
            )
            assert piece["doc_tokens"] == len(expected)


def test_sequences_are_contiguous_with_at_most_one_underfilled_per_merge(pieces):
    lengths = []
    for sequence in group_pieces(pieces, "sequence_id", "offset").values():
        end_offsets = np.cumsum([piece["length"] for piece in sequence])
        assert [piece["offset"] for piece in sequence] == [0, *end_offsets[:-1]]
        lengths.append(end_offsets[-1])
    assert max(lengths) == 128
    assert sum(length < 125 for length in lengths) <= 2


def test_assembled_sequences_concatenate_pieces_with_zero_padding(packed, pieces):
    pieces_by_sequence_id = group_pieces(pieces, "sequence_id", "offset")
    sequences = collect_rows(assemble_sequences(packed, 128))
    assert len(sequences) == len(pieces_by_sequence_id)
    for sequence in sequences:
        token_ids = [
            token_id
            for piece in pieces_by_sequence_id[sequence["sequence_id"]]
            for token_id in decode_token_ids(piece)
        ]
        padding = 0 if len(token_ids).bit_count() == 1 else 128 - len(token_ids)
        assert decode_token_ids(sequence) == token_ids + [0] * padding


def test_best_fit_keeps_documents_whole_and_emits_fullest_window(spark, tokenizer):
    # Each document's token count, including the EOS token, equals its doc_id.
    rows = [(num_tokens, "a " * (num_tokens - 1)) for num_tokens in (5, 7, 2, 6, 4, 3)]
    config = PackingConfig(sequence_length=10, open_windows=2, max_padding=10)
    result_rows = collect_rows(
        pack_documents(documents(spark, rows).coalesce(1), tokenizer, config)
    )
    sequences = sorted(group_pieces(result_rows, "sequence_id", "offset").items())
    doc_ids_per_sequence = [
        [piece["doc_id"] for piece in sequence] for _, sequence in sequences
    ]
    assert doc_ids_per_sequence == [[7, 2], [6, 4], [5, 3]]


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert collect_rows(pack_documents(documents(spark, []), tokenizer)) == []


def test_rejects_zero_open_windows():
    with pytest.raises(ValueError, match="open_windows=0"):
        PackingConfig(open_windows=0)
