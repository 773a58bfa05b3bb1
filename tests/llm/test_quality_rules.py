import re
from collections import Counter
from math import log2, sqrt

import pytest

from tests.llm.made_up import (
    STOP_WORDS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    table,
)
from tests.support.compare import count_values, collect_rows, get_physical_plan
from weirflow.llm.quality_rules import BASE_COUNTS, fit_references, apply_quality_rules

SCHEMA = "doc_id bigint, lang string, text string"
ENGLISH = TextGenerator()
GERMAN = TextGenerator(lang="de")
HIGH_QUALITY_DOCS = [
    *(("en", ENGLISH.text(12 + 9 * n)) for n in range(60)),
    *(("de", GERMAN.text(12 + 9 * n)) for n in range(60)),
    (None, GERMAN.text(900)),
    ("en", GERMAN.text(900)),
    ("en", ENGLISH.text(40_000)),
]
# Deliberately corrupted texts, plus a short one that the minimum-length guards exempt.
LOW_QUALITY_DOCS = [
    ("en", ENGLISH.text(300).upper()),
    ("en", "### ".join(ENGLISH.words(300))),
    ("de", " ".join(f"{word}q" for word in GERMAN.words(300))),
]
SHORT_DOC = ("en", " ".join(f"#{n}" for n in range(12)))
REPETITIVE_TEXTS = [
    "a " * 9,
    "a " * 10,
    "a b c d e x a b c d e",
    "l\n\n \nl\nl \n \nl",
    "a b c d e f " * 3,
]
BORDERLINE_TEXTS = [
    f"a b c d e a b c d e {' '.join(map(str, range(n)))}" for n in (39, 40)
]
EDGE_CASE_DOCS = [
    ("en", text)
    for text in (*EDGE_CASE_TEXTS, *REPETITIVE_TEXTS, *BORDERLINE_TEXTS, "#*$%&|<>@")
]
ROWS = [
    (doc_id, *row)
    for doc_id, row in enumerate(
        [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS, SHORT_DOC, *EDGE_CASE_DOCS]
    )
]
ROWS += [ROWS[0], (None, *HIGH_QUALITY_DOCS[1])]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_chars = sum(map(len, words))
    return (
        len(words),
        num_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return collect_rows(apply_quality_rules(table(spark, ROWS, SCHEMA)))


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(table(spark, ROWS, SCHEMA))


def test_base_counts_match_python_implementation(verdicts):
    expected = Counter((doc_id, *compute_base_counts(text)) for doc_id, _, text in ROWS)
    assert count_values(verdicts, "doc_id", *BASE_COUNTS, "base_failed") == expected
    assert not any(row["kept"] for row in verdicts if row["base_failed"])


def test_keeps_high_quality_texts_and_rejects_outliers(verdicts):
    rows_by_doc_id = {row["doc_id"]: row for row in verdicts}
    for doc_id, *row in ROWS[: len(HIGH_QUALITY_DOCS) + len(LOW_QUALITY_DOCS) + 1]:
        assert not rows_by_doc_id[doc_id]["base_failed"]
        assert rows_by_doc_id[doc_id]["kept"] == (tuple(row) not in LOW_QUALITY_DOCS)
    assert (
        rows_by_doc_id[120]["reference_lang"]
        == rows_by_doc_id[121]["reference_lang"]
        == "de"
    )
    short_row = rows_by_doc_id[len(HIGH_QUALITY_DOCS) + len(LOW_QUALITY_DOCS)]
    assert (
        short_row["class_distance"]
        is short_row["word_distance"]
        is short_row["reference_lang"]
        is None
    )


def test_references_are_distributions_over_common_words(references):
    assert [reference.lang for reference in references] == ["de", "en"]
    for reference in references:
        assert set(STOP_WORDS[reference.lang]) <= set(reference.words)
        assert sum(reference.word_shares) == pytest.approx(1)
        assert sum(reference.class_shares) == pytest.approx(1)


def test_selects_common_words_by_document_frequency_regardless_of_length(spark):
    generator = TextGenerator(1)
    texts = [f"{generator.text(80)} notwithstanding" for _ in range(40)]
    doc_frequencies = Counter(word for text in texts for word in set(text.split()))
    top_words = sorted(
        doc_frequencies, key=lambda word: (-doc_frequencies[word], word)
    )[:24]
    (english_reference,) = fit_references(
        table(spark, [(1, "en", text) for text in texts], SCHEMA)
    )
    assert "notwithstanding" in english_reference.words
    assert list(english_reference.words) == sorted(top_words)


def test_precomputed_references_yield_jensen_shannon_distance_without_udf_or_shuffle(
    spark, references
):
    words = ENGLISH.words(200)
    english_reference = references[1]
    word_probs = [words.count(word) / 200 for word in english_reference.words]
    prob_pairs = list(
        zip([*word_probs, 1 - sum(word_probs)], english_reference.word_shares)
    )
    divergence = (
        sum(x * log2(2 * x / (p + q)) for p, q in prob_pairs for x in (p, q) if x) / 2
    )
    scored_df = apply_quality_rules(
        documents(spark, [(1, " ".join(words))]), references=references
    )
    assert collect_rows(scored_df)[0]["word_distance"] == pytest.approx(
        sqrt(divergence)
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scored_df))


@pytest.mark.parametrize(
    "rows", [[], [(1, *LOW_QUALITY_DOCS[0]), (2, None, None)]], ids=["empty", "tiny"]
)
def test_only_base_rule_applies_without_references(spark, rows):
    result_rows = collect_rows(apply_quality_rules(table(spark, rows, SCHEMA)))
    assert count_values(result_rows, "doc_id", "kept") == {
        (doc_id, bool(text)): 1 for doc_id, _, text in rows
    }
