"""Tests for chat thread reconstruction. All conversations are synthetic."""

import textwrap
from collections import defaultdict
from functools import partial
from random import Random

import pytest

from tests.llm.made_up import TextGenerator, table
from tests.support.compare import assert_evaluates_to, collect_rows
from weirflow.llm import chat_threads
from weirflow.llm.chat_threads import build_transcripts, thread_messages, without_quotes
from weirflow.operators.ordering import slice_by_sequence
from weirflow.storage import materialize

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_GENERATOR = TextGenerator()
LONG_TEXT = "\n".join(TEXT_GENERATOR.text(20) for _ in range(2_000))
EMAIL_THREAD = [
    "Which tea is best? I like green.",
    "And what about cake?",
    "Black, surely.",
    "Bo wrote:\n>> which TEA is\n> > best\n> Black, surely.\n\nNo, white.",
    "> Something that nobody said.\nLost me.",
    "> Gone from the archive.\n>> And what about cake?\nLemon.",
    "> Lemon.\n> And what about cake?\nBoth, said later.",
    "> Lost me.\n> No, white.\nA tie.",
]


def generate_random_thread():
    """Generate a deep, wide reply tree in which each reply quotes its parent's line-wrapped text."""
    parents = [None] + [
        TEXT_GENERATOR.random.choice([0, n // 2, n - 1, n - 1]) for n in range(1, 120)
    ]
    texts = [
        f"{TEXT_GENERATOR.text(12)} number {n}. {TEXT_GENERATOR.text(9)}."
        for n in range(120)
    ]
    for turn, parent in enumerate(parents):
        quote = (
            ""
            if parent is None
            else textwrap.indent(textwrap.fill(texts[parent], 30), "> ")
        )
        yield parent, texts[turn], f"{quote}\n{texts[turn]}".lstrip("\n")


RANDOM_THREAD = list(generate_random_thread())
EDGE_CASE_ROWS = [
    (3, None, None, None),
    (3, 0, "b", ""),
    (3, 0, "b", ""),
    (3, 0, "a", LONG_TEXT),
]
ROWS = [
    *((1, turn, "user", text) for turn, text in enumerate(EMAIL_THREAD)),
    *(
        (2, turn, "user", text_with_quote)
        for turn, (_, _, text_with_quote) in enumerate(RANDOM_THREAD)
    ),
    *EDGE_CASE_ROWS,
    (None, 5, "user", "Alone."),
    (None, 9, "user", "> Which tea is best?\nNot in this conversation."),
]


@pytest.fixture(scope="module")
def threaded(spark):
    # Reduce the segment size so the random tree spans several segments and each other thread fits in one.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(chat_threads, "STOPS_PER_STRETCH", 64)
        return materialize(
            thread_messages(table(spark, reversed(ROWS), SCHEMA)), "threaded"
        )


@pytest.fixture(scope="module")
def threads(threaded):
    rows_by_conv_id = defaultdict(list)
    for row in sorted(collect_rows(threaded), key=lambda row: row["position"]):
        assert row["position"] == len(rows_by_conv_id[row["conv_id"]])
        rows_by_conv_id[row["conv_id"]].append(row)
    return rows_by_conv_id


def select_columns(rows, *columns):
    return [tuple(row[column] for column in columns) for row in rows]


def test_handles_partial_nested_and_missing_quotes(threads):
    assert select_columns(
        threads[1], "turn", "reply_to", "depth", "linked_by", "text"
    ) == [
        (0, None, 0, None, EMAIL_THREAD[0]),
        (1, 0, 1, "order", EMAIL_THREAD[1]),
        (5, 1, 2, "quote", "Lemon."),
        (6, 1, 2, "quote", "Both, said later."),
        (2, 0, 1, "nested_quote", EMAIL_THREAD[2]),
        (3, 2, 2, "quote", "No, white."),
        (4, 3, 3, "order", "Lost me."),
        (7, 4, 4, "quote", "A tie."),
    ]


def test_reconstructs_random_tree_in_depth_first_order(threads):
    def walk(turn, depth):
        yield turn, RANDOM_THREAD[turn][0], depth, RANDOM_THREAD[turn][1]
        for child, (parent, _, _) in enumerate(RANDOM_THREAD):
            if parent == turn:
                yield from walk(child, depth + 1)

    assert select_columns(threads[2], "turn", "reply_to", "depth", "text") == list(
        walk(0, 0)
    )


TEXTS_WITH_DUPLICATE = ["Tea?", "Yes.", "Good.", "Well.", "Cake?", "Yes."]
LONG_SENTENCE = "A rather long sentence."
# Case name -> (messages, expected parent turn of each message after the first).
DUPLICATE_CASES = {
    "later copy": (
        [*TEXTS_WITH_DUPLICATE, ">> Cake?\n> Yes.\nHere."],
        [0, 1, 2, 3, 4, 5],
    ),
    "earlier copy": (
        [*TEXTS_WITH_DUPLICATE, ">> Tea?\n> Yes.\nHere."],
        [0, 1, 2, 3, 4, 1],
    ),
    "nested copy": (
        [*TEXTS_WITH_DUPLICATE, ">> Yes.\n> Well.\nHere."],
        [0, 1, 1, 3, 4, 3],
    ),
    "copy that answers another": (
        ["Tea?", "Cake?", "Yes.", "> Cake?\nYes.", ">> Tea?\n> Yes.\nHere."],
        [0, 0, 1, 2],
    ),
    "shared sentence": (
        ["Tea?", "Yes. Green.", "Cake?", "Yes. Lemon.", ">> Tea?\n> Yes.\nHere."],
        [0, 1, 2, 1],
    ),
    "whole quote later": (
        [f"{LONG_SENTENCE} Z.", f"{LONG_SENTENCE} Y. W.", f"> {LONG_SENTENCE} Y.\nSo."],
        [0, 1],
    ),
    "whole quote earlier": (
        [
            f"{LONG_SENTENCE} Y. W.",
            f"{LONG_SENTENCE} Z.",
            "Y. V.",
            f"> {LONG_SENTENCE} Y.\nSo.",
        ],
        [0, 1, 0],
    ),
    "many copies": (
        ["Ping.", "> Ping.\nPong."]
        + [">> Ping.\n> Pong.\nPing.", ">> Pong.\n> Ping.\nPong."] * 499,
        list(range(999)),
    ),
}


def make_overlapping_messages():
    """Return (body sentences, quoted sentences) per message, sampled from a small shared pool."""
    rng = Random(2)
    sentences = [f"{'word ' * (n % 3)}s{n}." for n in range(12)]
    return [(rng.sample(sentences, 3), rng.sample(sentences, 3)) for _ in range(150)]


OVERLAPPING_MESSAGES = make_overlapping_messages()


@pytest.fixture(scope="module")
def answered(spark):
    threads_by_case = {name: thread for name, (thread, _) in DUPLICATE_CASES.items()}
    threads_by_case["overlapping"] = [
        f"> {' '.join(quotes)}\n{' '.join(body)} Bye."
        for body, quotes in OVERLAPPING_MESSAGES
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, thread in enumerate(threads_by_case.values())
        for turn, text in enumerate(thread)
    ]
    # Reduce the slice size so the long threads span many slices.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            chat_threads, "slice_by_sequence", partial(slice_by_sequence, bits=4)
        )
        threaded = thread_messages(table(spark, rows, SCHEMA))
    case_names = list(threads_by_case)
    parents_by_case = defaultdict(list)
    for row in collect_rows(threaded.filter("turn > 0").orderBy("turn")):
        parents_by_case[case_names[row["conv_id"]]].append(row["reply_to"])
    return parents_by_case


@pytest.mark.parametrize("case", DUPLICATE_CASES)
def test_quote_of_duplicate_text_resolves_to_correct_parent(answered, case):
    assert answered[case] == DUPLICATE_CASES[case][1]


def test_parents_match_brute_force_comparison(answered):
    def find_parent(turn):
        def score_candidate(candidate_turn):
            shared_sentences = set(OVERLAPPING_MESSAGES[candidate_turn][0]) & set(
                OVERLAPPING_MESSAGES[turn][1]
            )
            return len(" ".join(shared_sentences).split()), candidate_turn

        return max(range(turn), key=score_candidate)

    assert answered["overlapping"] == list(
        map(find_parent, range(1, len(OVERLAPPING_MESSAGES)))
    )


def test_handles_nulls_ties_and_duplicates(threads):
    assert select_columns(threads[3], "conv_id", "turn", "role", "text") == [
        EDGE_CASE_ROWS[0],
        EDGE_CASE_ROWS[3],
        EDGE_CASE_ROWS[1],
    ]
    assert select_columns(threads[None], "turn", "linked_by") == [
        (5, None),
        (9, "order"),
    ]


def test_transcripts_split_long_conversation_into_parts(threaded, threads):
    parts = collect_rows(
        build_transcripts(threaded, 50).filter("conv_id = 2").orderBy("part")
    )
    assert [len(part["messages"]) for part in parts] == [50, 50, 20]
    messages = [message for part in parts for message in part["messages"]]
    assert select_columns(messages, "role", "text") == select_columns(
        threads[2], "role", "text"
    )


def test_strips_only_quotes_and_attribution_lines(spark):
    unchanged_texts = [None, "", "\n a > b \n", "Here is what I wrote:\nthis"]
    stripped_by_input = {
        "Am Montag schrieb Bo <b@example.org>:\r\n\r\n> x\r\n  mine\r\n": "  mine",
        "before\n > x\nafter": "before\nafter",
        ">" * 20_000: "",
    }
    assert_evaluates_to(
        spark,
        without_quotes,
        dict(zip(unchanged_texts, unchanged_texts)) | stripped_by_input,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(thread_messages(table(spark, [], SCHEMA))) == []
