"""Tests for reading Kafka streaming query checkpoints, using synthetic checkpoint files."""

import json
import os
from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support.captures import SCHEMAS
from tests.support.compare import count_values, collect_rows
from tests.support.rows import NOON
from weirflow.cli import main
from weirflow.operators.delivery import get_committed_offsets
from weirflow.sources.checkpoints import read_checkpoint

COMMIT_TIME = NOON + timedelta(seconds=5)


def write_batch(checkpoint_dir, batch_id, end_offsets, committed):
    for log in ("offsets", "commits"):
        (checkpoint_dir / log).mkdir(exist_ok=True)
    metadata = json.dumps(
        {"batchTimestampMs": int(NOON.timestamp() * 1000), "conf": {}}
    )
    (checkpoint_dir / "offsets" / str(batch_id)).write_text(
        f"v1\n{metadata}\n{json.dumps(end_offsets)}"
    )
    if committed:
        commit_file = checkpoint_dir / "commits" / str(batch_id)
        commit_file.write_text('v1\n{"nextBatchWatermarkMs":0}')
        os.utime(commit_file, (COMMIT_TIME.timestamp(), COMMIT_TIME.timestamp()))


def test_each_batch_starts_at_previous_end_offsets(spark, tmp_path):
    write_batch(tmp_path, 9, {"news": {"0": 5}}, committed=True)
    write_batch(tmp_path, 10, {"news": {"0": 2**33, "1": 7}}, committed=True)
    write_batch(tmp_path, 11, {"news": {"0": 2**33, "1": 9}}, committed=False)
    main(["offsets", f"good={tmp_path}", "--output", str(tmp_path / "table")], spark)
    offsets_df = spark.read.parquet(str(tmp_path / "table"))
    assert offsets_df.columns == list(SCHEMAS["checkpoint_offsets"])
    assert count_values(offsets_df, "planned_at") == {NOON: 5}
    assert count_values(
        offsets_df,
        "batch_id",
        "partition_no",
        "start_offset",
        "end_offset",
        "committed_at",
    ) == {
        (9, 0, 5, 5, COMMIT_TIME): 1,
        (10, 0, 5, 2**33, COMMIT_TIME): 1,
        (10, 1, 7, 7, COMMIT_TIME): 1,
        (11, 0, 2**33, 2**33, None): 1,
        (11, 1, 7, 9, None): 1,
    }
    assert get_committed_offsets(offsets_df, "good") == {
        ("news", 0): 2**33,
        ("news", 1): 7,
    }


def test_query_without_commits_has_no_committed_offsets(spark, tmp_path):
    write_batch(tmp_path, 0, {"news": {"0": 5}}, committed=False)
    assert (
        get_committed_offsets(read_checkpoint(spark, str(tmp_path), "good"), "good")
        == {}
    )


def test_rejects_checkpoint_from_non_kafka_source(spark, tmp_path):
    write_batch(tmp_path, 0, {"logOffset": 0}, committed=True)
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD"):
        collect_rows(read_checkpoint(spark, str(tmp_path), "files"))
