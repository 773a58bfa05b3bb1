import pytest
from pyspark.errors import PySparkException

from tests.support import plain
from tests.support.captures import make_dataframe
from tests.support.compare import count_values, collect_rows
from tests.support.rows import NOON, record
from weirflow.frames import create_local_dataframe
from weirflow.offsets import at_or_after
from weirflow.operators import ordering
from weirflow.operators.records import reassign_partitions
from weirflow.sources.file_log import FileLog

MESSAGE_SCHEMA = (
    "topic string, msg_key binary, msg_value binary, msg_time timestamp, "
    "headers array<struct<key:string,value:binary>>, sequence bigint"
)


@pytest.fixture
def log(spark, tmp_path):
    return FileLog(spark, str(tmp_path))


def messages(spark, sequence_numbers, topic="news", key=b"key"):
    rows = [
        (topic, key, str(number).encode(), NOON, None, number)
        for number in sequence_numbers
    ]
    return create_local_dataframe(spark, rows, MESSAGE_SCHEMA)


def test_create_topics_skips_existing_topics(log):
    assert log.create_topics(["news", "a/b"], 3) == ["news", "a/b"]
    assert log.create_topics(["news", "sport"], 5) == ["sport"]
    assert log.partition_counts() == {"news": 3, "a/b": 3, "sport": 5}
    with pytest.raises(ValueError, match="at least one"):
        log.create_topics(["void"], 0)


def test_offsets_follow_sequence_order_and_resume_after_restart(spark, log, tmp_path):
    log.create_topics(["news"], 5)
    log.publish(messages(spark, [2**40, -3, 7]), "first")
    reopened = FileLog(spark, str(tmp_path))
    for _ in range(2):
        reopened.publish(messages(spark, [1, 0]), "second")
    rows = collect_rows(reopened.batch("news").orderBy("msg_offset"))
    assert [int(row["msg_value"]) for row in rows] == [-3, 7, 2**40, 0, 1]
    partition = plain.get_partition_for_key(b"key", 5)
    assert list(map(plain.position, rows)) == [
        (partition, offset) for offset in range(5)
    ]
    assert reopened.end_offsets() == {("news", partition): 5}


def test_hot_key_records_are_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_BITS", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    log = FileLog(session, str(tmp_path))
    log.create_topics(["news"], 5)
    log.publish(messages(session, [0]), "first")
    log.publish(messages(session, range(0, 2**20, 2**12)), "flood")
    assert len(list(tmp_path.glob("load=flood/**/*.parquet"))) > 4
    assert count_values(log.batch(), "msg_offset") == dict.fromkeys(range(257), 1)


def test_null_key_messages_are_distributed_evenly_across_partitions(spark, log):
    log.create_topics(["news"], 3)
    log.publish(messages(spark, range(-3, 3), key=None), "load")
    assert count_values(log.batch(), "partition_no") == {0: 2, 1: 2, 2: 2}


def test_unknown_topic_fails_entire_load(spark, log):
    log.create_topics(["news"], 1)
    with pytest.raises(PySparkException, match="No such topic: gossip"):
        log.publish(messages(spark, [1]).union(messages(spark, [2], "gossip")), "load")
    assert log.batch().isEmpty()


def test_rejects_unknown_read_methods_and_starting_offsets(log):
    assert (
        log.read("news").isStreaming
        and not log.read("news", method="batch").isStreaming
    )
    with pytest.raises(ValueError, match="'batch' or 'stream'"):
        log.read("news", method="both")
    with pytest.raises(ValueError, match="yesterday"):
        log.stream("news", starting="yesterday")


def test_repartitioned_copy_preserves_record_bytes(spark, log):
    headers = [None, {"key": None, "value": b"\xff"}, {"key": "k", "value": None}]
    records = [
        record(1, b"\xfe\x00", key=b"\x80", headers=headers),
        record(2, None, key=None, partition=-1, headers=[]),
    ]
    log.append(
        reassign_partitions(make_dataframe(spark, "topic_log", records), 32), "copy"
    )
    first, second = collect_rows(log.batch().orderBy("msg_key", ascending=False))
    assert first == records[0] | {
        "partition_no": plain.get_partition_for_key(b"\x80", 32),
        "msg_offset": 0,
    }
    assert second == records[1] | {"partition_no": 31, "msg_offset": 0}


@pytest.mark.parametrize("partitions", [2, 250, 2_000])
def test_offset_filter_handles_any_partition_count(spark, partitions):
    offsets = {
        ("news", partition_no): 2**33 + partition_no
        for partition_no in range(partitions)
    }
    before_start, at_start = (
        record(2**33 + delta, None, "news", partition=1) for delta in (0, 1)
    )
    unlisted = [
        record(0, None, "sport", partition=1),
        record(0, None, "news", partition=-1),
    ]
    filtered_df = make_dataframe(
        spark, "topic_log", [before_start, at_start, *unlisted]
    ).filter(at_or_after(offsets))
    assert count_values(filtered_df, "msg_offset") == {2**33 + 1: 1, 0: 2}
