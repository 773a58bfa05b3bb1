from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    table,
)
from tests.support.compare import count_values, collect_rows, get_shuffled_columns
from tests.support.running import run_concurrently
from weirflow.llm import corpus, line_dedup, set_join
from weirflow.llm.line_dedup import keep_new_lines, remove_repeated_lines


def make_near_duplicate_rows():
    """Build clusters of varied-length lines near the similarity threshold, shuffled across documents."""
    generator = TextGenerator()
    lines = [generator.text(n % 40) for n in range(200)] + ["a very hot line"] * 300
    for length, num_variants in [
        (4, 10),
        (9, 30),
        (20, 150),
        (45, 60),
        (300, 15),
        (4_000, 4),
    ]:
        base_line = " ".join(dict.fromkeys(generator.words(length)))
        edit_limit = base_line.count(" ") // 6 + 2
        for _ in range(num_variants):
            words = generator.altered(
                base_line, generator.random.randrange(edit_limit)
            ).split()
            lines.append(" ".join(words[generator.random.randrange(edit_limit) :]))
    generator.random.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    borderline_texts = ["p q r s t", "p q r s\np q r u", "t\ts r\r q  p p\nP Q R S T"]
    rows = list(enumerate([*EDGE_CASE_TEXTS, *borderline_texts, *texts]))
    return [(None, f"{lines[0]}\nonly here"), rows[20], *reversed(rows)]


ROWS = make_near_duplicate_rows()
ROWS_BY_THRESHOLD = {"0.8": ROWS, "0.5": ROWS, "1": ROWS, "0.9": []}


def deduplicate_brute_force(rows, threshold):
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        kept_lines, removed_indices = [], []
        for line_index, line in enumerate((text or "").split("\n")):
            words = frozenset(line.encode().split())
            if words and any(
                denominator * len(words & other) >= numerator * len(words | other)
                for other in seen
            ):
                removed_indices.append(line_index)
            else:
                kept_lines.append(line)
            seen.add(words)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            tuple(removed_indices),
        )
    return Counter(results[row] for row in rows)


def outcomes(rows):
    return Counter(
        (row["doc_id"], row["text"], tuple(row["removed_lines"])) for row in rows
    )


@pytest.fixture(scope="module")
def results(spark):
    def run_dedup(session, threshold):
        return collect_rows(
            remove_repeated_lines(
                documents(session, ROWS_BY_THRESHOLD[threshold]), float(threshold)
            )
        )

    return run_concurrently(spark, run_dedup, ROWS_BY_THRESHOLD)


@pytest.mark.parametrize("threshold", ROWS_BY_THRESHOLD)
def test_deduplication_matches_brute_force(results, threshold):
    result_rows = results[threshold].result()
    assert outcomes(result_rows) == deduplicate_brute_force(
        ROWS_BY_THRESHOLD[threshold], threshold
    )
    assert_extra_columns_preserved(result_rows)


def test_split_buckets_and_shuffle_joins_find_all_matches(spark, monkeypatch):
    monkeypatch.setattr(set_join, "POSTINGS_PER_CELL", 10)
    monkeypatch.setattr(set_join, "_CROWDED_FACTOR", 1)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(set_join, "MAX_BROADCAST_ROWS", -1)
    result_rows = collect_rows(remove_repeated_lines(documents(spark, ROWS)))
    assert outcomes(result_rows) == deduplicate_brute_force(ROWS, "0.8")


def test_postings_are_batched_before_shuffle(spark):
    # 5,000 sets with ten postings each; only the first and the last share their tokens.
    prefix_expr = "transform(sequence(0, 9), n -> int(id % 4999 * 10 + n)) AS prefix"
    sets_df = spark.range(0, 5_000, 1, 2).selectExpr(
        prefix_expr, "45L AS size", "0L AS sketch", "id AS rank", "id AS set_no"
    )
    candidates_df = set_join.find_initial_candidates(
        sets_df, set_join.JaccardBounds(4, 5)
    )
    assert get_shuffled_columns(candidates_df) == {
        "cell",
        "postings",
        "set_no",
        "partner_no",
    }
    assert count_values(candidates_df, "set_no", "partner_no") == {(4_999, 0): 1}


def test_word_counter_index_is_position_independent_and_uses_every_byte():
    words = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in (0, 1, 7, 8)
    ]
    words += ["漢字".encode(), b"a\x00", b"\x1c", b"x" * 100_000]
    counter_indices = [line_dedup._counters([word]).item() for word in words]
    assert len(set(counter_indices)) == len(words)
    texts = [b" ".join(words), b"", b" \t\n\x0b\x0c\r".join(words), *words]
    assert line_dedup._counters(texts).tolist() == 3 * counter_indices
    assert line_dedup._counters([]).size == 0


def test_filter_drops_emptied_documents_and_breaks_ties_between_duplicate_ids(spark):
    rows = [
        (1, "a b\nc d", 99),
        (2, "a b\n\nc d", 8),
        (3, "c d\né", None),
        (4, None, None),
        (5, "tie\nleft", 8),
        (5, "tie\nrite", 8),
    ]
    input_df = table(spark, rows, "doc_id bigint, text string, n_chars bigint")
    filtered_df = keep_new_lines(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    result_rows = set(
        count_values(collect_rows(filtered_df), "doc_id", "text", "n_chars")
    )
    assert result_rows - {rows[0], (3, "é", 1), rows[3]} in (
        {rows[4], (5, "rite", 4)},
        {rows[5], (5, "left", 4)},
    )
    assert len(result_rows) == 5


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="similarity"):
        remove_repeated_lines(documents(spark, []), 0)
