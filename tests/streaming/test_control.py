from tests.support.rows import record
from tests.support.running import delete_last_commits
from weirflow.sources.captured import open_captured_log
from weirflow.streaming.control import for_each_batch

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def collect_batches(spark, feed, checkpoint_dir):
    batches = []
    stream_df = open_captured_log(spark, str(feed)).stream()
    for_each_batch(stream_df, batches.append, str(checkpoint_dir)).awaitTermination()
    return batches


def test_load_id_is_stable_on_replay_and_unique_per_checkpoint(spark, feed, tmp_path):
    feed.add(topic_log=[record(0, None)])
    [first] = collect_batches(spark, feed, tmp_path / "one")
    delete_last_commits(tmp_path / "one")
    [replayed] = collect_batches(spark, feed, tmp_path / "one")
    [other] = collect_batches(spark, feed, tmp_path / "two")
    assert first.load_id == replayed.load_id != other.load_id
    assert collect_batches(spark, feed, tmp_path / "one") == []


def test_defaults_are_query_scoped_and_do_not_override_explicit_config(
    spark, feed, tmp_path
):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, 3)
    feed.add(topic_log=[record(0, None)])
    [batch] = collect_batches(session, feed, tmp_path / "checkpoint")
    query_conf = batch.rows.sparkSession.conf
    assert (
        "RocksDB" in query_conf.get(STATE_STORE_PROVIDER_KEY)
        and query_conf.get(SHUFFLE_PARTITIONS_KEY) == "3"
    )
    assert session.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
