"""Check load jobs whose output cannot be expressed in SQL against a pure-Python reference."""

import json

import pytest

from tests.support import plain
from tests.support.compare import count_values
from weirflow.topics import APP_TOPIC


@pytest.mark.job("stream_to_console")
def test_console_sink_receives_every_record(capture, result):
    total_records = sum(batch["records"] for batch in result)
    assert total_records == count_values(capture.rows("topic_log"), "topic")[APP_TOPIC]
