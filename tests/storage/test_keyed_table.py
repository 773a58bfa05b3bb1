from collections import Counter

import pytest
from pyspark.sql import functions as F

from weirflow.frames import create_local_dataframe
from weirflow.sinks.keyed_table import REWRITE_BELOW_BYTES, KeyedTable

SCHEMA = "word string, uses bigint"


def add_up(rows):
    return rows.groupBy("word").agg(F.sum("uses").alias("uses"))


def uses(spark, words):
    return create_local_dataframe(spark, [(word, 1) for word in words], SCHEMA)


@pytest.mark.parametrize("rewrite_below_bytes", [REWRITE_BELOW_BYTES, 0])
def test_upserts_are_idempotent_across_restarts_and_replays(
    spark, tmp_path, rewrite_below_bytes
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), SCHEMA, add_up, rewrite_below_bytes)

    seed_words = [f"word-{n}" for n in range(2_000)] + ["a"]
    assert open_table().read().isEmpty()
    open_table().seed(uses(spark, seed_words))
    for batch_id, words in [(0, "aab"), (1, "bc"), (1, "bc"), (2, ""), (3, "a")]:
        open_table().upsert(uses(spark, words), batch_id)
    open_table().seed(uses(spark, seed_words))
    assert dict(open_table().read().collect()) == Counter([*seed_words, *"aabbca"])
    assert dict(open_table().read(before=1).collect()) == Counter([*seed_words, *"aab"])


def test_large_table_is_compacted_only_after_enough_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, add_up, rewrite_below_bytes=0)
    large_batch = [f"word-{n}" for n in range(2_000)]
    for batch_id, words in enumerate([large_batch, "a", large_batch, "b"]):
        table.upsert(uses(spark, words), batch_id)
    folder_types = [folder.name.split("-")[1] for folder in sorted(tmp_path.iterdir())]
    assert folder_types == ["snapshot", "changes", "changes", "snapshot"]


def test_long_run_retains_only_last_two_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA)
    for batch_id, word in enumerate("abcd"):
        table.replace(uses(spark, word), batch_id)
    assert dict(table.read().collect()) == {"d": 1}
    assert len(list(tmp_path.iterdir())) == 2


def test_short_runs_do_not_each_write_a_snapshot(spark, tmp_path):
    large_batch = [f"word-{n}" for n in range(5_000)]
    for batch_id, words in enumerate([large_batch, "a", "b", large_batch, "c", "d"]):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, add_up)
        table.upsert(uses(spark, words), batch_id)
    folders = sorted(folder.name for folder in tmp_path.iterdir())
    assert [i for i, name in enumerate(folders) if name.endswith("snapshot")] == [0, 4]
    assert table.outdated_folders() == folders[:4]
