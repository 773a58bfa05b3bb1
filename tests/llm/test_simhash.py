from collections import Counter
from itertools import combinations
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
)
from tests.support.compare import (
    count_values,
    collect_rows,
    measure_max_broadcast_rows,
    get_physical_plan,
)
from weirflow.frames import create_local_dataframe
from weirflow.llm import simhash
from weirflow.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    build_spanning_edges,
)
from weirflow.operators import graphs
from weirflow.storage import materialize


def make_near_duplicate_rows():
    generator = TextGenerator()
    texts = [*EDGE_CASE_TEXTS, "ONE", "àé", "ÀÉ", generator.text(40_000)]
    for _ in range(4):
        texts.append(generator.text(400))
        texts.extend(generator.altered(texts[-1], 1) for _ in range(15))
    return [
        *enumerate(texts),
        (12, texts[12]),
        (3, "one"),
        (None, texts[30]),
        (None, "no other"),
    ]


ROWS = make_near_duplicate_rows()


def signed(bits):
    return bits - (bits >> 63 << 64)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in starts
    ]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return signed(sum(1 << bit for bit in set_bits))


def find_near_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, compute_reference_simhash(text)) for doc_id, text in ROWS]
    distinct = {value for _, value in fingerprints}
    groups = find_connected_components(distinct, find_near_pairs(distinct, 3))
    assert max(map(len, groups.values())) > 4
    docs_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (other_id for other_id, v in docs_with_id if v in groups[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_groups_match_brute_force_reference(spark, expected):
    groups_df = find_near_duplicate_groups(documents(spark, ROWS))
    assert count_values(groups_df, "doc_id", "fingerprint", "component_id") == Counter(
        expected
    )


def test_graph_contraction_runs_until_no_edges_remain(spark, monkeypatch):
    distinct_edges = graphs._distinct_edges
    edges_per_iteration = []

    def spy_distinct_edges(edges_df):
        edges_per_iteration.append(distinct_edges(edges_df))
        return edges_per_iteration[-1]

    monkeypatch.setattr(graphs, "_distinct_edges", spy_distinct_edges)
    find_near_duplicate_groups(documents(spark, ROWS))
    assert edges_per_iteration[0].count() > edges_per_iteration[-1].count() == 0


def test_deduplication_keeps_one_row_per_group(spark, expected):
    actual = collect_rows(drop_near_duplicates(documents(spark, ROWS)))
    canonical_rows = {
        row
        for row, (doc_id, _, component_id) in zip(ROWS, expected)
        if doc_id == component_id
    }
    assert count_values(actual, "doc_id", "text") == Counter(canonical_rows)
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (5, 2), (0, 2)])
def test_spanning_edges_preserve_components_with_bounded_edge_count(
    spark, distance, segments
):
    rng = Random(1)

    def flip_bits(value, positions, count):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    centres = [rng.getrandbits(64) for _ in range(60)]
    values = {
        flip_bits(centre, range(64), count) for centre in centres for count in range(7)
    }
    values |= {
        flip_bits(centres[0], range(52, 64), rng.randrange(7)) for _ in range(900)
    }
    values = set(map(signed, values))
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = count_values(
        build_spanning_edges(fingerprints_df, SimHashConfig(3, distance, segments)),
        "a",
        "b",
    )
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_near_pairs(values, distance)
    )
    assert edges.total() <= 8 * len(values)


def test_candidate_join_shuffles_even_below_broadcast_threshold(spark):
    fingerprints_df = materialize(
        spark.range(2_000).selectExpr("xxhash64(id) AS fingerprint"), "prints"
    )
    edges_df = build_spanning_edges(fingerprints_df)
    edges_df.collect()
    assert "Broadcast" not in get_physical_plan(edges_df)


def test_grouping_broadcasts_neither_side_of_candidate_join(spark, monkeypatch):
    plans = []

    def spy_connected_components(edges_df):
        plans.append(get_physical_plan(edges_df))
        return graphs.connected_components(edges_df)

    monkeypatch.setattr(simhash, "connected_components", spy_connected_components)
    groups_df = find_near_duplicate_groups(
        documents(spark, [(1, "one"), (2, "ONE"), (3, "no other")])
    )
    assert count_values(groups_df, "doc_id", "component_id") == {
        (1, 1): 1,
        (2, 1): 1,
        (3, 3): 1,
    }
    assert "Join" in plans[0] and "Broadcast" not in plans[0]


def test_grouping_never_broadcasts_tables_that_scale_with_input(spark, monkeypatch):
    broadcasts = []

    def spy_materialize(df, purpose):
        broadcasts.append((purpose, measure_max_broadcast_rows(df)))
        return materialize(df, purpose)

    def fake_paired_fingerprint(text, shingle_words):
        number = text.cast("bigint")
        return xxhash64(number - number % 2).bitwiseXOR(number % 2)

    monkeypatch.setattr(simhash, "fingerprint", fake_paired_fingerprint)
    monkeypatch.setattr(simhash, "materialize", spy_materialize)
    monkeypatch.setattr(graphs, "materialize", spy_materialize)
    documents_df = spark.range(50_000).selectExpr("id AS doc_id", "string(id) AS text")
    groups_df = spy_materialize(find_near_duplicate_groups(documents_df), "groups")
    assert count_values(groups_df, "doc_id", "component_id") == {
        (n, n - n % 2): 1 for n in range(50_000)
    }
    assert [
        (purpose, row_count) for purpose, row_count in broadcasts if row_count
    ] == []


def test_fingerprinting_uses_small_reader_batches_and_restores_session_config(
    spark, monkeypatch
):
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = {}

    def spy_materialize(df, purpose):
        batch_sizes[purpose] = int(spark.conf.get(config_key))
        return materialize(df, purpose)

    monkeypatch.setattr(simhash, "materialize", spy_materialize)
    duplicates_df = materialize(
        spark.range(1_000).selectExpr("id AS doc_id", "'one' AS text"), "copies"
    )
    assert count_values(find_near_duplicate_groups(duplicates_df), "component_id") == {
        0: 1_000
    }
    assert batch_sizes["fingerprints"] <= 256
    assert spark.conf.get(config_key, None) is None


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(drop_near_duplicates(documents(spark, []))) == []
