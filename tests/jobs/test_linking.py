"""Check graph and nested-JSON traversal jobs against pure-Python reference implementations."""

import re
from collections import Counter, defaultdict

import pytest

from tests.support import plain
from tests.support.compare import count_values
from weirflow.topics import PLAY_TOPIC


def extract_identifiers(row):
    if row["customer_user_id"] not in (None, "", "guest", "0", "-1"):
        yield "account", row["customer_user_id"]
    for device_id in (row["advertising_id"], row["idfa"]):
        if device_id and device_id.strip("0-"):
            yield "phone", re.sub("[A-Z]", lambda match: match[0].lower(), device_id)


def leaves(path, value):
    if isinstance(value, dict) and value:
        for name, child in value.items():
            yield from leaves(f"{path}.{name}", child)
    elif isinstance(value, list) and value:
        for child in value:
            yield from leaves(f"{path}[]", child)
    elif isinstance(value, dict | list):
        yield path, "empty"
    else:
        yield path, {str: "string", bool: "boolean", type(None): "null"}.get(
            type(value), "number"
        )


@pytest.mark.job("identity_clusters")
def test_clusters_are_connected_components_of_installs_sharing_ids(capture, result):
    clusters = {}
    installs_by_identifier = defaultdict(set)
    for row in capture.rows("stored_events"):
        if install_id := row["appsflyer_id"]:
            clusters[install_id] = {install_id}
            for identifier in extract_identifiers(row):
                installs_by_identifier[identifier].add(install_id)
    for linked_installs in installs_by_identifier.values():
        merged = set().union(*(clusters[install_id] for install_id in linked_installs))
        clusters.update(dict.fromkeys(merged, merged))
    assert count_values(
        result, "appsflyer_id", "cluster_id", "cluster_size"
    ) == Counter(
        (install_id, min(members), len(members))
        for install_id, members in clusters.items()
    )


@pytest.mark.job("subscription_chains")
def test_each_purchase_token_resolves_to_its_root(capture, result):
    links = {}
    for row in plain.read_log_records(capture, PLAY_TOPIC):
        payload = row["content"] or {}
        if token := plain.field_text(payload.get("purchase_token")):
            linked_token = plain.field_text(payload.get("linked_token"))
            links.setdefault(token, set()).update({linked_token} - {None, "", token})

    def find_root(token):
        visited = set()
        while links.get(token):
            if token in visited:
                return None, None, True
            visited.add(token)
            token = min(links[token])
        return token, len(visited), False

    actual = count_values(result, "purchase_token", "root_token", "depth", "in_loop")
    assert actual == Counter((token, *find_root(token)) for token in links)


@pytest.mark.job("nested_path_census")
def test_counts_json_leaves_by_path(capture, result):
    leaf_counts, record_counts = Counter(), Counter()
    for row in plain.read_log_records(capture):
        fields = (row["content"] or {}).items()
        record_leaves = [
            (row["topic"], *leaf)
            for name, value in fields
            for leaf in leaves(name, value)
        ]
        leaf_counts.update(record_leaves)
        record_counts.update(set(record_leaves))
    assert count_values(
        result, "topic", "leaf_path", "json_kind", "leaves", "records"
    ) == Counter(
        (*leaf, count, record_counts[leaf]) for leaf, count in leaf_counts.items()
    )
