from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
)
from tests.support.compare import count_values, collect_rows
from weirflow.llm import sharding
from weirflow.llm.sharding import shard_documents, write_shards

TEXT_GENERATOR = TextGenerator()
NUM_SHARDS = 4
HOT_KEY_TEXT = TEXT_GENERATOR.text(20)
TEXTS = [
    *EDGE_CASE_TEXTS,
    TEXT_GENERATOR.text(9_000),
    *[HOT_KEY_TEXT] * 2_000,
    *[TEXT_GENERATOR.text(30) for _ in range(20)] * 10,
    *(TEXT_GENERATOR.text(1 + n % 60) for n in range(3_000)),
    *(f"{n}{'x' * 300}" for n in range(300)),
    *(f"{n}{' a' * 100}" for n in range(300)),
]
ROWS = [
    (None if text == HOT_KEY_TEXT else doc_id, text)
    for doc_id, text in enumerate(TEXTS)
]


@pytest.fixture(scope="module")
def sharded(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sharding, "GROUPS_PER_LANE", 1)
        return shard_documents(documents(spark, ROWS), NUM_SHARDS)


@pytest.fixture(scope="module")
def rows(sharded):
    return collect_rows(sharded)


def test_assigns_each_row_a_unique_slot_within_its_shard(rows):
    assert count_values(rows, "doc_id", "text") == Counter(ROWS)
    assert_extra_columns_preserved(rows)
    for shard, count in count_values(rows, "shard").items():
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(
            range(count)
        )


def test_shards_are_balanced_by_bytes_tokens_and_rows(rows):
    shard_loads = np.zeros((NUM_SHARDS, 3))
    for row in rows:
        text_bytes = (row["text"] or "").encode()
        shard_loads[row["shard"]] += len(text_bytes) + 16, len(text_bytes.split()), 1
    assert (
        np.ptp(shard_loads, axis=0) / shard_loads.mean(axis=0) < [0.005, 0.03, 0.03]
    ).all()


def test_duplicate_texts_share_a_shard_except_for_hot_keys(rows):
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row["text"] or ""].add(row["shard"])
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        HOT_KEY_TEXT
    ]


def test_written_shards_are_sorted_by_slot(sharded, rows, tmp_path):
    write_shards(sharded.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    for shard, count in count_values(rows, "shard").items():
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_breaks_ties_by_lowest_shard_id(spark):
    result_rows = collect_rows(
        shard_documents(documents(spark, [(1, "a"), (2, "b"), (3, "c")]), 40)
    )
    assert count_values(result_rows, "shard", "slot") == {
        (0, 0): 1,
        (1, 0): 1,
        (2, 0): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(shard_documents(documents(spark, []), NUM_SHARDS)) == []
