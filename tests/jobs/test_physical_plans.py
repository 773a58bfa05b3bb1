"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.support.captures import make_dataframe
from tests.support.compare import count_values, get_physical_plan
from tests.support.rows import record
from weirflow.jobs import get_all_jobs
from weirflow.offsets import at_or_after
from weirflow.operators.admission import build_accepted_messages, validate_requests
from weirflow.operators.ordering import SLICE, number_rows, slice_by_quantiles
from weirflow.operators.upkeep import count_duplicates, filter_by_row_ids
from weirflow.operators.validation import bad_rows, good_rows, validate
from weirflow.sources.captured import read_log, read_table
from weirflow.sources.file_log import FileLog
from weirflow.topics import APP_EVENTS, APP_TOPIC


@pytest.fixture
def data_dir(captures):
    return str(captures["sample"])


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize("side", [good_rows, bad_rows])
def test_validation_parses_once_pushes_down_filter_and_avoids_shuffle(
    spark, data_dir, side
):
    plan = get_physical_plan(
        side(validate(read_log(spark, data_dir, APP_TOPIC), APP_EVENTS))
    )
    assert plan.count("from_json(") == 1
    assert f"EqualTo(topic,{APP_TOPIC})" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_request_validation_parses_typical_body_once(spark, data_dir):
    requests_df = read_table(spark, data_dir, "collector_requests")
    plan = get_physical_plan(build_accepted_messages(validate_requests(requests_df)))
    assert plan.count("from_json(ArrayType") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_start_offset_is_pushed_down(spark, data_dir):
    plan = get_physical_plan(
        read_log(spark, data_dir).filter(at_or_after({(APP_TOPIC, 3): 17}))
    )
    assert "GreaterThanOrEqual(msg_offset,17)" in plan


def test_min_start_offset_is_pushed_down_for_many_partitions(spark, data_dir):
    offsets = {(APP_TOPIC, partition): 17 + partition for partition in range(300)}
    plan = get_physical_plan(read_log(spark, data_dir).filter(at_or_after(offsets)))
    assert "GreaterThanOrEqual(msg_offset,17)" in plan


@pytest.mark.parametrize(
    "job", ["type_mismatches", "propose_declaration", "undeclared_fields"]
)
def test_profiling_job_pushes_down_topic_filter(spark, data_dir, job):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)", get_physical_plan(get_all_jobs()[job](spark, data_dir))
    )
    assert pushed_filters and all(
        re.search(r"(EqualTo|In)\(topic,", filters) for filters in pushed_filters
    )


def test_file_log_prunes_partitions_by_topic(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    log.append(
        make_dataframe(
            spark, "topic_log", [record(0, "{}", t) for t in ("007", "a/b", "")]
        ),
        "all",
    )
    assert re.search(
        r"PartitionFilters: .*topic_name", get_physical_plan(log.batch("007"))
    )
    assert count_values(log.batch("007", ""), "topic") == {"007": 1, "": 1}
    assert log.batch("a/b").schema == log.batch().schema


def test_quantile_slices_of_hashed_ids_are_balanced_and_ordered(spark):
    ids_df = spark.range(100_000).selectExpr("if(id % 2 = 0, id, xxhash64(id)) AS id")
    sliced_df = slice_by_quantiles(ids_df, "id", ids_df)
    slice_sizes = count_values(sliced_df, SLICE)
    assert len(slice_sizes) == 7 and max(slice_sizes.values()) < 20_000
    numbered_df = number_rows(sliced_df, [], ["id"], "place").orderBy("id")
    assert numbered_df.toArrow()["place"].to_pylist() == list(range(1, 100_001))


def test_removing_few_duplicates_does_not_shuffle_wide_table(spark, data_dir):
    events_df = read_table(spark, data_dir, "stored_events")
    assert "hashpartitioning" not in get_physical_plan(
        filter_by_row_ids(events_df, count_duplicates(events_df))
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("route_totals", {"topic", "msg_value", "msg_time"}),
        ("offset_gaps", {"topic", "partition_no", "msg_offset", "msg_time"}),
        ("forecast_topic_volume", {"topic", "msg_time"}),
        ("purchase_lines", {"row_id", "event_name", "event_value"}),
    ],
)
def test_job_prunes_unused_columns(spark, data_dir, job, columns):
    assert (
        get_scanned_columns(get_physical_plan(get_all_jobs()[job](spark, data_dir)))
        == columns
    )


@pytest.mark.parametrize(
    "job",
    [
        "campaign_return",
        "purchase_funnel",
        "retention_cohorts",
        "offset_gaps",
        "quarantine_top_senders",
        "migration_plan",
        "field_value_shift",
        "recover_added_columns",
    ],
)
def test_report_avoids_cross_joins_and_single_partition_shuffles(spark, data_dir, job):
    plan = get_physical_plan(get_all_jobs()[job](spark, data_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan)
