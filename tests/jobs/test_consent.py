"""Tests for erasing personal data of opted-out installs. All IDs and malformed payloads are synthetic."""

import re

import pytest

from tests.support import plain
from tests.support.captures import Capture
from tests.support.compare import count_values, collect_rows
from tests.support.rows import at, event, record
from weirflow.operators import joins
from weirflow.operators.consent import PERSONAL_IDS
from weirflow.plans.consent import erase_without_consent
from weirflow.sources.captured import read_table
from weirflow.topics import APP_EVENTS, APP_TOPIC, QUARANTINE

# (install ID, hour, whether GDPR applies, consent value)
CONSENT_EVENTS = [
    ("no-1", 1, True, True),
    ("no-1", 2, "true", "false"),
    ("no-1", 3, False, True),
    ("no-1", 4, True, "TRUE"),
    ("tie é", 1, True, False),
    ("tie é", 1, True, True),
    ("yes-1", 2, True, True),
    ("yes-1", 1, True, False),
    ("abroad", 1, False, False),
    ("", 1, True, False),
]
UNAFFECTED_IDS = ("NO-1", "yes-1", "abroad", "", None)
OPT_OUT_BY_INSTALL = {"no-1": True, "tie é": True} | dict.fromkeys(
    UNAFFECTED_IDS, False
)
OPT_OUT_BY_TEXT = {
    '{"appsflyer_id": "no-1", "cut': True,
    "note=no-1_copy": True,
    '{"appsflyer_id": "tie \\u00e9"}': True,
    '{"appsflyer_id": "no-12"}': False,
    '{"note": "tie é"}': False,
    "yes-1": False,
    "": False,
    None: False,
}


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_erases_personal_ids_only_for_opted_out_installs(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    log = [
        record(
            offset,
            {
                "appsflyer_id": install_id,
                "gdpr_applies": gdpr_applies,
                "ad_user_data_enabled": consent,
            },
            time=at(f"2025-02-10 0{hour}:00"),
        )
        for offset, (install_id, hour, gdpr_applies, consent) in enumerate(
            CONSENT_EVENTS
        )
    ]
    pii_fields = dict.fromkeys(PERSONAL_IDS, "")
    events = [
        event(row_id=n, appsflyer_id=install_id, **pii_fields)
        for n, install_id in enumerate(OPT_OUT_BY_INSTALL)
    ]
    capture = Capture.create(
        tmp_path / "in",
        topic_log=log,
        stored_events=[*events, event(row_id=len(events), appsflyer_id="no-1")],
        stored_rejects=[
            {"row_id": n, "json_data_string": text}
            for n, text in enumerate(OPT_OUT_BY_TEXT)
        ],
    )
    output_dir = str(tmp_path / "out")
    report_df = erase_without_consent(spark, str(capture), output_dir).orderBy(
        "table_name", "row_id"
    )
    assert [row.erased for row in report_df.collect()] == [
        *OPT_OUT_BY_INSTALL.values(),
        False,
        *OPT_OUT_BY_TEXT.values(),
    ]
    for table, should_erase, column, erased_values in (
        (
            "stored_events",
            OPT_OUT_BY_INSTALL,
            "appsflyer_id",
            dict.fromkeys(PERSONAL_IDS),
        ),
        (
            "stored_rejects",
            OPT_OUT_BY_TEXT,
            "json_data_string",
            {"json_data_string": ""},
        ),
    ):
        expected = [
            row | erased_values if should_erase[row[column]] else row
            for row in capture.rows(table)
        ]
        output_df = read_table(spark, output_dir, table)
        assert output_df.columns == list(expected[0])
        assert count_values(collect_rows(output_df)) == count_values(expected)


def get_opted_out_ids(capture):
    consent_events = []
    for row in capture.rows("topic_log"):
        payload = plain.parse_json_object(row["msg_value"]) or {}
        field_names = ("appsflyer_id", "gdpr_applies", "ad_user_data_enabled")
        install_id, gdpr_applies, consent = (
            plain.field_text(payload.get(name)) for name in field_names
        )
        is_consent_event = (
            install_id and gdpr_applies == "true" and consent in ("true", "false")
        )
        if row["topic"] == APP_TOPIC and is_consent_event:
            consent_events.append((row["msg_time"], consent == "false", install_id))
    latest_status = {
        install_id: opted_out for _, opted_out, install_id in sorted(consent_events)
    }
    return set(filter(latest_status.get, latest_status))


@pytest.mark.job("erase_without_consent")
def test_erasure_matches_reference_implementation(capture, result):
    opted_out_ids = get_opted_out_ids(capture)
    expected = []
    null_fields = dict.fromkeys((*PERSONAL_IDS, "json_data_string"))

    def add_expected_row(table, row, updates):
        original = {name: row.get(name) for name in null_fields}
        key = {"table_name": table.name, "row_id": row["row_id"]}
        expected.append(
            key | {"erased": original | updates != original} | original | updates
        )

    for row in capture.rows("stored_events"):
        add_expected_row(
            APP_EVENTS, row, null_fields if row["appsflyer_id"] in opted_out_ids else {}
        )
    for row in capture.rows("stored_rejects"):
        text = row["json_data_string"] or ""
        parsed_id = plain.field_text(
            (plain.parse_json_object(text) or {}).get("appsflyer_id")
        )
        candidate_ids = {parsed_id, *re.findall("[A-Za-z0-9-]+", text)}
        add_expected_row(
            QUARANTINE,
            row,
            {"json_data_string": ""} if candidate_ids & opted_out_ids else {},
        )
    assert count_values(result) == count_values(expected)
