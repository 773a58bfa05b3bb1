"""Tests that run the operators on the sample tables with production settings."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_tables_equal
from tests.support.running import run_concurrently
from weirflow.definitions import load_sql_definition
from weirflow.llm import queries

QUERIES = (
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.balanced_shards,
    queries.quality_verdicts,
    queries.benchmark_leaks,
    queries.quality_scores,
    queries.packed_pieces,
    queries.page_texts,
)


@pytest.fixture(scope="module")
def results(spark, sample):
    futures = run_concurrently(
        spark, lambda session, query: query(session, sample).toArrow(), QUERIES
    )
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def given(sample):
    def read_column_by_id(table_name, column):
        table = pq.read_table(f"{sample}/{table_name}.parquet")
        return dict(zip(table[0].to_pylist(), table[column].to_pylist()))

    return read_column_by_id


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.benchmark_leaks])
def test_query_matches_sql_definition(query, results, sample):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(load_sql_definition(query.__name__)).to_arrow_table()
    assert_tables_equal(results(query), expected)


def test_page_texts_match_article_content(results, given):
    expected = {}
    for page_id, page in given("pages", "html").items():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id] = text, len(text)
    result_rows = results(queries.page_texts).to_pylist()
    assert {
        row["page_id"]: (row["text"], row["n_chars"]) for row in result_rows
    } == expected


def test_packed_pieces_cover_all_tokens_with_little_padding(results, given, plain_ids):
    token_ids_by_doc_id = {
        doc_id: [*plain_ids(text), 1]
        for doc_id, text in given("documents", "text").items()
    }
    pieces = results(queries.packed_pieces).to_pylist()
    for piece in pieces:
        expected_ids = token_ids_by_doc_id[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    total_tokens = sum(piece["length"] for piece in pieces)
    assert total_tokens == sum(map(len, token_ids_by_doc_id.values()))
    assert total_tokens > 0.99 * 2048 * len({piece["sequence_id"] for piece in pieces})


def test_classifier_has_high_per_class_recall_on_holdout_set(results, given):
    labels = given("labels", "quality")
    result_rows = results(queries.quality_scores).to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in result_rows
    )
    holdout_rows = [
        row for row in result_rows if row["held_out"] and row["doc_id"] in labels
    ]
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in holdout_rows
            if labels[row["doc_id"]] == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_quality_rules_agree_with_unseen_labels(results, given):
    labels = given("labels", "quality")
    result_rows = results(queries.quality_verdicts).to_pylist()
    eval_rows = [
        row for row in result_rows if not row["base_failed"] and row["doc_id"] in labels
    ]
    assert np.mean([row["kept"] for row in eval_rows if labels[row["doc_id"]]]) >= 0.99
    assert (
        np.mean([row["kept"] for row in eval_rows if not labels[row["doc_id"]]]) <= 0.2
    )


def test_shards_are_balanced_and_contain_all_documents(results, given):
    result_rows = results(queries.balanced_shards).to_pylist()
    shard_sizes = Counter()
    checksums = {
        doc_id: zlib.crc32(text.encode())
        for doc_id, text in given("documents", "text").items()
    }
    assert {row["doc_id"]: row["text_crc32"] for row in result_rows} == checksums
    for row in result_rows:
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(40))
    assert max(shard_sizes.values()) < 1.02 * min(shard_sizes.values())


def test_exact_duplicates_share_fingerprint_and_component(results, given):
    texts = given("documents", "text")
    result_rows = results(queries.near_duplicates).to_pylist()
    assert all(re.fullmatch("[0-9a-f]{16}", row["fingerprint"]) for row in result_rows)
    distinct_assignments = {
        (texts[row["doc_id"]], row["fingerprint"], row["component_id"])
        for row in result_rows
    }
    assert (
        len(distinct_assignments)
        == len(set(texts.values()))
        < len(result_rows)
        == len(texts)
    )
