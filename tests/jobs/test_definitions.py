"""Check that every job with a SQL definition returns exactly the same rows as that query."""

import pytest

from tests.support.compare import assert_tables_equal
from weirflow.definitions import has_sql_definition, load_sql_definition
from weirflow.jobs import get_all_jobs

JOBS_WITH_SQL = [
    pytest.param(j, marks=pytest.mark.job(j))
    for j in get_all_jobs()
    if has_sql_definition(j)
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_output_matches_sql_definition(job, capture, result_table):
    assert_tables_equal(result_table, capture.query(load_sql_definition(job)))


@pytest.mark.parametrize("capture", ["awkward"], indirect=True)
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_returns_rows_for_edge_case_tables(job, result_table):
    assert result_table.num_rows > 0


def test_missing_definition_raises_key_error_with_job_name():
    with pytest.raises(KeyError, match="no_such_job"):
        load_sql_definition("no_such_job")
