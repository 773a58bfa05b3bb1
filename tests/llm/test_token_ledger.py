from collections import defaultdict

import numpy as np
import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, table
from tests.support.compare import count_values, collect_rows
from weirflow.llm import token_ledger
from weirflow.llm.token_ledger import TokenLedger
from weirflow.llm.tokenizer import SharedTokenizer

SCHEMA = "doc_id bigint, source string, lang string, text string"
TEXT_GENERATOR = TextGenerator()
INITIAL_ROWS = [
    *((doc_id, "odd", None, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (10, "web", "en", TEXT_GENERATOR.text(20_000)),
    (11, "web", "de", "twice"),
    (11, "web", "de", "twice"),
    (12, None, "en", "stays"),
    (None, "web", "en", "no id"),
]
UPDATED_ROWS = [
    (10, "books", "en", "shorter"),
    (0, "odd", None, "filled"),
    (None, "web", "en", "b"),
]


def collect_totals(ledger):
    return set(
        count_values(ledger.totals(), "source", "lang", "documents", "tokens", "bytes")
    )


def recount(rows, plain_ids):
    totals = defaultdict(lambda: np.zeros(3, dtype=int))
    for _, source, lang, text in rows:
        totals[source, lang] += 1, len(plain_ids(text)), len((text or "").encode())
    return {(*group, *sums.tolist()) for group, sums in totals.items()}


@pytest.fixture
def ledger(spark, tokenizer, tmp_path):
    return TokenLedger(spark, str(tmp_path), [tokenizer])


def test_totals_reflect_upserts_and_deletes_and_ignore_replays(
    spark, ledger, plain_ids
):
    assert ledger.commit("a/first", table(spark, INITIAL_ROWS, SCHEMA))
    assert collect_totals(ledger) == recount(INITIAL_ROWS, plain_ids)

    deletes_df = table(spark, [(11,), (11,), (10,), (99,), (None,)], "doc_id bigint")
    assert ledger.commit("second", table(spark, UPDATED_ROWS, SCHEMA), deletes_df)
    assert ledger.commit("third", deletes=deletes_df.filter("doc_id = 11"))
    assert not ledger.commit("a/first", table(spark, reversed(INITIAL_ROWS), SCHEMA))
    current_rows = [
        row for row in INITIAL_ROWS if row[0] not in (0, 10, 11)
    ] + UPDATED_ROWS
    assert collect_totals(ledger) == recount(current_rows, plain_ids)
    german_deltas = count_values(
        ledger.deltas().filter("lang = 'de'"), "batch", "documents"
    )
    assert german_deltas == {("a/first", 2): 1, ("second", -2): 1}

    with pytest.raises(ValueError, match="other rows"):
        ledger.commit("second", table(spark, UPDATED_ROWS, SCHEMA))


def test_corpus_migrates_to_new_tokenizer_incrementally(
    spark, tokenizer, tokenizer_folder, tmp_path
):
    new_tokenizer = SharedTokenizer(spark, tokenizer_folder / "byte_bpe_50k.json")
    df = table(spark, [(1, "web", "en", "a\n\n\nb"), (2, "web", "en", "c")], SCHEMA)
    TokenLedger(spark, str(tmp_path), [tokenizer, new_tokenizer]).commit("both", df)
    reopened = TokenLedger(spark, str(tmp_path), [new_tokenizer])
    reopened.commit("recount", df.filter("doc_id = 2"))
    actual = count_values(reopened.totals(), "tokenizer", "documents", "tokens")
    assert actual == {(tokenizer.version, 1, 2): 1, (new_tokenizer.version, 2, 5): 1}


def test_failed_commit_is_atomic_and_can_be_retried(
    spark, ledger, plain_ids, monkeypatch
):
    def write_then_fail(entries_df, path):
        entries_df.write.parquet(path)
        raise OSError("A crash, made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(token_ledger, "write_and_read", write_then_fail)
        ledger.commit("batch", table(spark, UPDATED_ROWS, SCHEMA))
    assert collect_rows(ledger.totals()) == []
    assert ledger.commit("batch", table(spark, UPDATED_ROWS, SCHEMA))
    assert collect_totals(ledger) == recount(UPDATED_ROWS, plain_ids)


def test_empty_batch_leaves_totals_empty(spark, ledger):
    assert ledger.commit("empty", table(spark, [], SCHEMA))
    assert collect_rows(ledger.totals()) == []
