import re

import pytest

from tests.support.compare import count_values
from tests.support.rows import event, record, make_request
from weirflow.cli import main
from weirflow.cli.arguments import start_position
from weirflow.cli.commands import MONITORS
from weirflow.jobs import get_all_jobs
from weirflow.sinks.catalog_warehouse import CatalogWarehouse
from weirflow.sinks.parquet_warehouse import ParquetWarehouse
from weirflow.streaming.monitor import Monitor
from weirflow.topics import APP_EVENTS, QUARANTINE

DECLARATIONS = """\
table_name,column_name,ordinal,declared_type,is_nullable,is_primary_key
appsflyers2s,row_id,1,INTEGER,false,true
appsflyers2s,event_name,2,VARCHAR,false,false
"""
POSTS = [
    make_request(1, event()),
    make_request(1, event()),
    make_request(2, "{}"),
    make_request(3, "[]"),
]


@pytest.fixture
def weirflow(spark, feed, tmp_path):
    """Return a CLI runner that expands ~ to the test's temporary directory."""
    feed.add(collector_requests=POSTS, topic_log=[record(5, event()), record(6, "{}")])
    (tmp_path / "declared.csv").write_text(DECLARATIONS)
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
    )


def assert_loaded(warehouse):
    assert count_values(warehouse.read(APP_EVENTS.name), "event_name") == {
        "app_open": 1
    }
    assert count_values(warehouse.read(QUARANTINE.name), "json_data_string") == {
        "{}": 1
    }


def test_collect_and_load_into_catalog_as_separate_streams(spark, weirflow, namespace):
    weirflow(
        "collect --requests ~/feed/collector_requests.parquet --log ~/log --checkpoint ~/a"
    )
    weirflow(
        f"load --log ~/log --namespace {namespace} --checkpoint ~/b --starting earliest"
    )
    assert_loaded(CatalogWarehouse(spark, namespace))


def test_ingest_reads_options_from_file(spark, weirflow, tmp_path):
    options = (
        f"--{name}={tmp_path}/{name}" for name in ("log", "tables", "checkpoint")
    )
    (tmp_path / "options").write_text("\n".join(options))
    weirflow(
        "ingest @~/options --requests ~/feed/collector_requests.parquet --partitions 2"
    )
    assert_loaded(ParquetWarehouse(spark, str(tmp_path / "tables")))


def test_reconcile_dry_run_lists_changes_without_applying_them(
    spark, weirflow, tmp_path, capsys
):
    weirflow("reconcile --tables ~/tables --declarations ~/declared.csv")
    weirflow("reconcile --tables ~/tables --dry-run")
    lines = capsys.readouterr().out.splitlines()
    assert "Would create table baddatatable" in lines
    assert "Would add column app_id to table appsflyers2s" in lines
    catalog = ParquetWarehouse(spark, str(tmp_path / "tables")).catalog("files")
    assert count_values(catalog, "table_name", "column_name") == {
        ("appsflyers2s", "event_name"): 1
    }


def test_watch_and_export(weirflow, tmp_path, capsys):
    source_args = "--log ~/feed/topic_log.parquet --declarations ~/declared.csv --starting earliest"
    weirflow(f"watch {source_args}")
    assert "Batch 0: 2 rows" in capsys.readouterr().out
    weirflow(f"export {source_args} --output ~/csv --checkpoint ~/checkpoint")
    [csv_file] = tmp_path.glob("csv/*.csv")
    assert csv_file.read_text() == "partition_no,msg_offset,event_name\n0,5,app_open\n"


def test_monitor_shows_result_after_processing_available_records(weirflow, capsys):
    weirflow(
        "monitor install-profiles --log ~/feed/topic_log.parquet --checkpoint ~/state"
    )
    assert "install-1" in capsys.readouterr().out
    assert set(MONITORS.values()) == set(Monitor.__subclasses__())


def test_job_runs_on_archived_log(spark, weirflow, tmp_path):
    source_args = "--log ~/feed/topic_log.parquet --checkpoint ~/checkpoint"
    weirflow(f"archive {source_args} --output ~/captured/topic_log.parquet")
    weirflow("run route_totals ~/captured --output ~/totals")
    assert count_values(
        spark.read.parquet(str(tmp_path / "totals")), "good", "bad"
    ) == {(1, 1): 1}
    with pytest.raises(SystemExit, match="writes nothing"):
        weirflow("run route_totals ~/feed --folder ~/state")


def test_jobs_command_lists_every_job_with_summary(capsys):
    main(["jobs"])
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in lines] == list(get_all_jobs())
    assert all(len(words) > 5 for words in lines)


def test_start_position_accepts_only_keywords_or_json_offsets():
    assert start_position("latest") == "latest"
    assert start_position('{"news": {"3": 17}}') == {("news", 3): 17}
    for text in ("soon", "[1]", '{"news": 3}'):
        with pytest.raises(ValueError):
            start_position(text)
