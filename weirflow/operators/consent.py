"""Detection of opted-out installs and erasure of their personal identifiers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from weirflow.frames import evaluate_once, quoted
from weirflow.functions.messages import parse_string_fields
from weirflow.functions.values import as_text, fingerprint
from weirflow.operators.joins import flag_matching_keys
from weirflow.storage import materialize

# Columns that identify a device or an account.
PERSONAL_IDS = (
    "advertising_id",
    "idfa",
    "idfv",
    "android_id",
    "oaid",
    "amazon_aid",
    "imei",
    "ip",
    "customer_user_id",
)
_CONSENT_FIELDS = ("appsflyer_id", "gdpr_applies", "ad_user_data_enabled")
_ID_PATTERN = "[A-Za-z0-9-]+"


class ErasureResult(NamedTuple):
    """The full table after erasure (`rows`) and the `row_id` of each modified row (`changed`)."""

    rows: DataFrame
    changed: DataFrame


def refusing_installs(records: DataFrame) -> DataFrame:
    """Return each `appsflyer_id` whose latest GDPR consent signal is an opt-out.

    Opt-outs take precedence on timestamp ties. Messages count even if they are not valid events.
    """
    fields = parse_string_fields(as_text(col("msg_value")), _CONSENT_FIELDS)
    is_opted_out = (col("ad_user_data_enabled") == "false").alias("refuses")
    return (
        evaluate_once(records.select("msg_time", "msg_value"), "sent", fields)
        .select("msg_time", "sent.*")
        .filter("appsflyer_id <> '' AND gdpr_applies = 'true'")
        .filter("ad_user_data_enabled IN ('true', 'false')")
        .groupBy("appsflyer_id")
        .agg(F.max(struct("msg_time", is_opted_out)).alias("latest"))
        .filter("latest.refuses")
        .select("appsflyer_id")
    )


def erase_from_events(stored: DataFrame, refusing: DataFrame) -> ErasureResult:
    """Set the `PERSONAL_IDS` columns to null in all events from opted-out installs."""
    flagged = flag_matching_keys(stored, refusing, "__refuses")
    is_opted_out = col("__refuses")
    redacted = flagged.withColumns(
        {name: when(~is_opted_out, col(name)) for name in PERSONAL_IDS}
    )
    changed = flagged.filter(is_opted_out & coalesce(*PERSONAL_IDS).isNotNull())
    return ErasureResult(
        redacted.select(*map(quoted, stored.columns)), changed.select("row_id")
    )


def erase_from_rejects(rejects: DataFrame, refusing: DataFrame) -> ErasureResult:
    """Blank quarantined payloads that reference an opted-out install, even if they are malformed.

    Candidate IDs are the `appsflyer_id` field and every whole token of ASCII letters, digits and
    hyphens. They are equi-joined to the opted-out IDs to avoid comparing every payload to every ID.
    """
    payload = col("json_data_string")
    id_length = length("appsflyer_id")
    min_length, max_length = refusing.agg(F.min(id_length), F.max(id_length)).first()
    parsed_id = parse_string_fields(payload, ["appsflyer_id"])["appsflyer_id"]
    tokens = regexp_extract_all(payload, lit(_ID_PATTERN), 0)
    candidate_ids = F.filter(
        concat(tokens, array(parsed_id)),
        lambda token: length(token).between(min_length, max_length),
    )
    keyed = rejects.withColumn(
        "__reject", fingerprint(col("row_id").cast("string"), payload)
    )
    candidates = keyed.select(
        "__reject", explode(array_distinct(candidate_ids)).alias("appsflyer_id")
    )
    keys_to_erase = (
        flag_matching_keys(candidates, refusing, "refuses")
        .filter("refuses")
        .select("__reject")
        .distinct()
    )
    flagged = flag_matching_keys(
        keyed, materialize(keys_to_erase, "rejects-to-erase"), "__erased"
    )
    redacted = flagged.withColumn(
        "json_data_string", when(col("__erased"), "").otherwise(payload)
    )
    changed = flagged.filter("__erased").select("row_id")
    return ErasureResult(redacted.select(*map(quoted, rejects.columns)), changed)
