"""Record linkage: identity resolution for installs and renewal chains for subscriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from weirflow.frames import evaluate_once
from weirflow.functions.messages import parse_string_fields
from weirflow.functions.values import ascii_lower
from weirflow.operators.events import INSTALL_ID
from weirflow.operators.graphs import connected_components, trace_roots
from weirflow.operators.joins import salted_lookup_join
from weirflow.storage import materialize

# Account IDs that apps send when no user is signed in.
PLACEHOLDER_ACCOUNTS = ("", "guest", "0", "-1")


def _identifiers() -> Column:
    """Build an array of account and device IDs, prefixed by type to prevent collisions."""
    account_id = col("customer_user_id")
    device_ids = (
        when(device_id.rlike("[^0-]"), concat(lit("phone:"), ascii_lower(device_id)))
        for device_id in (col("advertising_id"), col("idfa"))
    )
    is_valid_account = ~account_id.isin(*PLACEHOLDER_ACCOUNTS)
    return array(
        when(is_valid_account, concat(lit("account:"), account_id)), *device_ids
    )


def cluster_installs(stored_events: DataFrame) -> DataFrame:
    """Cluster installs that share an account or device ID, directly or transitively.

    Installs sharing an identifier are linked only to the smallest install ID among them, which
    avoids all-pairs edges. The cluster ID is the smallest install ID in the cluster.
    """
    install_identifiers = stored_events.filter(col(INSTALL_ID) != "").select(
        col(INSTALL_ID).alias("node"), explode(_identifiers()).alias("identifier")
    )
    install_identifiers = materialize(
        install_identifiers.distinct(), "install-identifiers"
    )
    valid_identifiers = install_identifiers.filter(col("identifier").isNotNull())
    shared_identifiers = (
        valid_identifiers.groupBy("identifier")
        .agg(F.min("node").alias("b"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = salted_lookup_join(
        valid_identifiers.withColumnRenamed("node", "a"),
        shared_identifiers,
        ["identifier"],
    )
    components = materialize(connected_components(edges), "install-components")
    clusters = components.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("members")
    )
    return (
        install_identifiers.select("node")
        .distinct()
        .join(salted_lookup_join(components, clusters, ["component"]), "node", "left")
        .select(
            col("node").alias(INSTALL_ID),
            coalesce("smallest", "node").alias("cluster_id"),
            coalesce("members", lit(1)).alias("cluster_size"),
        )
    )


def trace_subscriptions(records: DataFrame) -> DataFrame:
    """Resolve each purchase token to the root of its renewal chain, or null if it has a cycle."""
    parsed = parse_string_fields(
        col("msg_value").cast("string"), ["purchase_token", "linked_token"]
    )
    token = col("tokens.purchase_token")
    linked_token = col("tokens.linked_token")
    parents = (
        evaluate_once(records, "tokens", parsed)
        .filter(token != "")
        .groupBy(token.alias("node"))
        .agg(
            F.min(
                when((linked_token != "") & (linked_token != token), linked_token)
            ).alias("parent")
        )
    )
    return trace_roots(parents).select(
        col("node").alias("purchase_token"),
        col("root").alias("root_token"),
        col("depth").cast("int"),
        "in_loop",
    )
