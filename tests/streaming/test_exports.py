from tests.support.compare import count_values, collect_rows
from tests.support.rows import NOON, make_order_change, record
from weirflow.declarations import DeclaredTable, optional
from weirflow.sinks.csv_folder import csv_writer, read_csv
from weirflow.sources.captured import open_captured_log
from weirflow.streaming.control import start_query
from weirflow.streaming.exports import select_export_rows, watch
from weirflow.topics import PLAY_TRANSACTIONS

TEXTS_TABLE = DeclaredTable("texts", (optional("first"), optional("last")))


def export(spark, feed, output_dir, table):
    export_df = select_export_rows(open_captured_log(spark, str(feed)).stream(), table)
    writer = csv_writer(export_df, str(output_dir / "files"))
    start_query(writer, str(output_dir / "checkpoint")).awaitTermination()
    return read_csv(spark, str(output_dir / "files"), export_df.schema)


def test_csv_round_trip_preserves_edge_case_strings(spark, feed, tmp_path):
    texts = [
        None,
        "",
        " ",
        "null",
        "\\N",
        "\\",
        '"',
        '""',
        '\\"',
        ",",
        "#",
        "first",
        "\0",
    ]
    texts += [
        "\ufeff",
        "\n",
        "\r",
        "\r\n",
        "a\r\nb\rc\n",
        " pad\t",
        "é😀",
        '"a",b',
        "x" * 200_000,
    ]
    feed.add(
        topic_log=[
            record(n, {"first": text, "last": text}) for n, text in enumerate(texts)
        ]
    )
    actual = count_values(export(spark, feed, tmp_path, TEXTS_TABLE), "first", "last")
    assert actual == {(text, text): 1 for text in texts}
    headers = {file.read_text().split("\n")[0] for file in tmp_path.glob("files/*.csv")}
    assert headers == {"partition_no,msg_offset,first,last"}


def test_csv_round_trip_preserves_typed_values(spark, feed, tmp_path):
    change = make_order_change(
        changed_at="2025-02-10T12:00:00.000001Z", price=1.5, is_trial=False
    )
    feed.add(topic_log=[record(2**40, change)])
    [row] = collect_rows(export(spark, feed, tmp_path, PLAY_TRANSACTIONS))
    assert row.items() >= (change | {"changed_at": NOON.replace(microsecond=1)}).items()


def test_watch_prints_batch_size_and_first_rows(spark, feed, capsys):
    feed.add(topic_log=[record(offset, {"first": "visible"}) for offset in range(25)])
    watch(open_captured_log(spark, str(feed)).stream(), TEXTS_TABLE).awaitTermination()
    stdout = capsys.readouterr().out
    assert "Batch 0: 25 rows" in stdout
    assert stdout.count("visible") == 20
