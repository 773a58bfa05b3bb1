"""Check that field values are not truncated and numbers keep full precision. Messages are synthetic."""

import pytest

from tests.support.captures import Capture
from tests.support.compare import count_values, evaluate
from tests.support.rows import event, record
from weirflow.declarations import optional
from weirflow.functions.messages import field_names, parse_message
from weirflow.functions.nested import content_digest
from weirflow.streaming.exports import stream_to_console


def test_content_digest_hashes_numbers_by_exact_value(spark):
    groups = [
        ["9007199254740993", "9007199254740993.0", "9.007199254740993e15"],
        ["9007199254740992"],
        ["0.1", "0.10", "1E-1"],
        ["0.10000000000000000001"],
        ["0", "-0.0", "0e9"],
        ["-120", "-1.2e+2"],
        ["1e99999", "10e99998"],
        ['"0.1"'],
    ]
    digests = iter(
        evaluate(spark, content_digest, [f'{{"a":[{n}]}}' for g in groups for n in g])
    )
    digest_sets = [frozenset(next(digests) for _ in group) for group in groups]
    assert all(len(digest_set) == 1 for digest_set in digest_sets) and len(
        set(digest_sets)
    ) == len(groups)


@pytest.mark.parametrize(
    "reading",
    [
        content_digest,
        field_names,
        lambda message: parse_message(message, [optional("a")]),
    ],
)
def test_unquoted_nan_or_infinity_is_invalid_json(spark, reading):
    malformed_messages = [
        '{"a": NaN}',
        '{"a": 1, "b": -Infinity}',
        '{"a": 1, "b": [NaN]}',
    ]
    *malformed_results, quoted_result = evaluate(
        spark, reading, [*malformed_messages, '{"a": "NaN"}']
    )
    assert malformed_results == [None] * 3 and quoted_result is not None


def test_console_prints_optional_fields_without_truncation(spark, tmp_path, capsys):
    city = "a city whose name is far longer than a cell"
    capture = Capture.create(
        tmp_path, topic_log=[record(n, event(city=city)) for n in range(3)]
    )
    batches = stream_to_console(spark, str(capture), rows_shown=2, cell_width=0)
    assert count_values(batches, "records", "rows_printed") == {(3, 2): 1}
    assert capsys.readouterr().out.count(city) == 2
