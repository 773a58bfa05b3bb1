import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_extra_columns_preserved,
    documents,
    table,
)
from tests.support.compare import count_values, collect_rows, get_physical_plan
from weirflow.llm.decontamination import (
    BLOCK_WORDS,
    SeedConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

TEXT_GENERATOR = TextGenerator()
WINDOW = [f"w{n}" for n in range(13)]
LONG = TEXT_GENERATOR.text(40)
SHORT = TEXT_GENERATOR.text(9)
TINY = TEXT_GENERATOR.text(7)
BENCHMARK_ITEMS = [
    (0, " ".join(WINDOW)),
    (1, LONG),
    (1, LONG),
    (2, SHORT),
    (3, TINY),
    (4, None),
    (5, ""),
]
CONTAMINATED_ROWS = [
    (10, f"{TEXT_GENERATOR.text(5)} {LONG.upper().replace(' ', ',\n')}"),
    (11, f"{SHORT} and then {LONG}"),
    (11, f"{SHORT} and then {LONG}"),
    (None, SHORT),
]
CLEAN_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (11, "another text under a known id"),
    (12, TINY),
    (13, TEXT_GENERATOR.altered(SHORT, 1)),
    (14, " ".join(LONG.split()[:10])),
    (None, TEXT_GENERATOR.text(30_000)),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


def test_matches_any_two_substitutions_but_not_three(spark, benchmark):
    substitution_patterns = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (
            doc_id,
            "x y "
            + " ".join(
                "z" if index in positions else word for index, word in enumerate(WINDOW)
            ),
        )
        for doc_id, positions in enumerate(substitution_patterns)
    ]
    unchanged_positions = [
        sorted(set(range(13)) - set(positions)) for positions in substitution_patterns
    ]
    expected = [
        (doc_id, 0, 2 + positions[0], 2 + positions[-1])
        for doc_id, positions in enumerate(unchanged_positions)
        if len(positions) >= 11
    ]
    overlaps_df = find_overlaps(documents(spark, rows), benchmark)
    assert count_values(
        overlaps_df, "doc_id", "item_id", "first_word", "last_word"
    ) == Counter(expected)
    assert not re.search("Python|Arrow", get_physical_plan(overlaps_df))


def test_finds_overlaps_across_block_boundaries(spark, benchmark):
    starts = range(2 * BLOCK_WORDS - 15, 2 * BLOCK_WORDS + 15)
    passage = " ".join(WINDOW).replace("w3", "z").replace("w8", "z")
    rows = [(start, "pad " * start + passage) for start in starts]
    span_counts = count_values(
        find_overlaps(documents(spark, rows), benchmark), "first_word", "last_word"
    )
    assert span_counts == Counter((start, start + 12) for start in starts)


def test_flags_each_row_based_on_its_own_text(spark, benchmark):
    flagged_df = flag_contaminated(
        documents(spark, CONTAMINATED_ROWS + CLEAN_ROWS), benchmark
    )
    assert count_values(
        flagged_df, "doc_id", "contaminated", "n_items", "item_id"
    ) == Counter(
        [(10, True, 1, 1), (11, True, 2, 1), (11, True, 2, 1), (None, True, 1, 2)]
        + [(doc_id, False, 0, None) for doc_id, _ in CLEAN_ROWS]
    )


def test_drops_only_contaminated_rows(spark, benchmark):
    result_rows = collect_rows(
        drop_contaminated(documents(spark, CONTAMINATED_ROWS + CLEAN_ROWS), benchmark)
    )
    assert count_values(result_rows, "doc_id", "text") == Counter(CLEAN_ROWS)
    assert_extra_columns_preserved(result_rows)


def test_empty_inputs_produce_no_overlaps(spark, benchmark):
    assert collect_rows(flag_contaminated(documents(spark, []), benchmark)) == []
    assert drop_contaminated(
        documents(spark, CONTAMINATED_ROWS), benchmark.limit(0)
    ).count() == len(CONTAMINATED_ROWS)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedConfig(masks=("111111",))
