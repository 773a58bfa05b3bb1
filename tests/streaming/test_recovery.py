"""Streaming job results are unaffected by batch boundaries, restarts and replays.

The edge-case tables arrive in three batches, and each job is restarted after every batch. On one
restart, the previous batch has been written but not committed. After a restart, keyed tables are
treated as large, so the monitors also exercise writing and compacting change files.
"""

from collections import Counter

import pytest

from tests.support import plain
from tests.support.awkward import make_edge_case_tables
from tests.support.captures import Capture
from tests.support.compare import assert_tables_equal, count_values
from tests.support.running import delete_last_commits, run_concurrently
from weirflow.definitions import has_sql_definition, load_sql_definition
from weirflow.jobs import get_all_jobs
from weirflow.topics import APP_TOPIC

JOBS = get_all_jobs()
STREAMING_JOBS_WITH_SQL = [
    name
    for name in JOBS
    if "streaming" in JOBS[name].__module__ and has_sql_definition(name)
]
JOBS_REQUIRING_OFFSET_ORDER = {"stream_late_records", "stream_reject_streaks"}
STREAMING_TABLES = ("topic_log", "collector_requests")


def thirds(rows):
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


def thirds_of_each_partition(records):
    sorted_records = sorted(records, key=plain.position)
    partitions = plain.group_rows(
        sorted_records, lambda row: (row["topic"], row["partition_no"])
    )
    return [sum(parts, []) for parts in zip(*map(thirds, partitions.values()))]


@pytest.fixture(scope="module")
def recovered_tables(request, spark, tmp_path_factory):
    tables = make_edge_case_tables()
    base_dir = tmp_path_factory.mktemp("recovery")

    def run_with_restarts(session, job):
        capture = Capture(base_dir / job / "feed")
        state_dir = base_dir / job / "state"
        capture.add(
            **{
                name: rows
                for name, rows in tables.items()
                if name not in STREAMING_TABLES
            }
        )
        split = (
            thirds_of_each_partition if job in JOBS_REQUIRING_OFFSET_ORDER else thirds
        )
        batches = zip(split(tables["topic_log"]), thirds(tables["collector_requests"]))
        for batch_index, (records, requests) in enumerate(batches):
            if batch_index == 2:
                delete_last_commits(state_dir)
            capture.add(topic_log=records, collector_requests=requests)
            result_df = JOBS[job](session, str(capture), folder=str(state_dir))
        return result_df.toArrow()

    selected_tests = (
        test for test in request.session.items if test.path == request.path
    )
    return run_concurrently(
        spark,
        run_with_restarts,
        (test.callspec.params["job"] for test in selected_tests),
    )


@pytest.fixture
def recovered(recovered_tables, job):
    return recovered_tables[job].result()


@pytest.mark.parametrize("job", STREAMING_JOBS_WITH_SQL)
def test_job_matches_sql_definition_after_recovery(job, recovered, captures):
    assert_tables_equal(recovered, captures["awkward"].query(load_sql_definition(job)))


@pytest.mark.parametrize("job", ["approx_noisy_installs"])
def test_install_frequency_sketch_persists_across_restarts(recovered, captures):
    payloads = (
        row["content"] or {}
        for row in plain.read_log_records(captures["awkward"], APP_TOPIC)
    )
    exact_counts = Counter(
        payload["appsflyer_id"] for payload in payloads if "appsflyer_id" in payload
    )
    estimates = count_values(
        recovered.to_pylist(), "appsflyer_id", "estimated_records", "total_records"
    )
    assert (*exact_counts.most_common(1)[0], exact_counts.total()) in estimates
