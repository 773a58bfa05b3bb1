"""Reconstruction of conversation reply order from quoted text.

Lines starting with `>` are quotes, with one nesting level per marker. Each block of same-level
lines is split into passages (the block, its sentences and its lines), which are hashed ignoring
case, punctuation and whitespace so that rewrapped and partial quotes still match. A quote is
matched to the earlier message in its conversation that contains most of it, and the shallowest
quote determines the parent.

Everything runs as Spark expressions. No step collects a long conversation into a single task: the
order is computed by ranking an Euler tour of the reply tree in segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    expr,
    flatten,
    floor,
    get,
    inline,
    lag,
    length,
    lit,
    log2,
    regexp_extract,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from weirflow.llm.corpus import use_low_footprint_conf, select_and_cast
from weirflow.llm.expressions import index_range, let, extract_normalized_words
from weirflow.llm.quote_sources import quote_sources
from weirflow.operators.graphs import trace_roots
from weirflow.operators.joins import salted_lookup_join
from weirflow.operators.ordering import (
    with_running_aggregates,
    number_rows,
    running_max,
    slice_by_range,
    slice_by_sequence,
)
from weirflow.storage import materialize

STOPS_PER_STRETCH = 4_096
_QUOTE_PREFIX = r"^[ \t>]*"
_SENTENCE_END = r"(?<=[.!?])\s+|\n[ \t\r]*+\n"
# Quote attribution lines added by email clients in English, German, French and Spanish.
_ATTRIBUTION = r"(?i)\b(wrote|writes|schrieb[^:]{0,200}|a écrit|escribió)\h?:\s*\z"
_MESSAGE_KEYS = ["thread", "place"]
_TOUR_COUNT_COLUMNS = ("arrivals", "departures")
_TOUR_STOPS_TYPE = "array<struct<stop: bigint, previous: bigint, arrivals: bigint, departures: bigint>>"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Compute the reply order of (`conv_id`, `turn`, `role`, `text`) rows and strip quoted text.

    Each message gets a zero-based `position`, after its parent and the replies to its earlier
    siblings; a `depth`; its parent's turn in `reply_to`; and the link method in `linked_by`: its
    own `quote`, a `nested_quote` of it in a later message, or turn `order` as a fallback.
    Attribution lines such as "Ann wrote:" are removed along with their quote.

    Rows are deduplicated on the four input columns. Ties on turn are broken by role and a hash of
    the text, and null turns sort first. Rows with a null `conv_id` form one conversation. Null and
    empty texts are preserved, and long texts are not truncated. If two messages match a quote
    equally, the parent is the one that replies to the next deeper quote, or else the later one.
    Other columns are ignored, and empty input returns no rows.
    """
    with use_low_footprint_conf(messages.sparkSession):
        parsed = materialize(_parse_messages(messages), "parsed-messages")
        numbered = materialize(_number_messages(parsed), "messages")
        replies = materialize(_resolve_parents(parsed, numbered), "replies")
        reply_order = _compute_reply_order(replies)
    parent_turns = numbered.select(*_MESSAGE_KEYS, "key.turn").toDF(
        "thread", "parent", "reply_to"
    )
    return (
        numbered.join(reply_order, _MESSAGE_KEYS)
        .join(
            salted_lookup_join(replies, parent_turns, ["thread", "parent"]),
            _MESSAGE_KEYS,
            "left",
        )
        .join(_deduplicate_by_key(parsed, "text"), "key")
        .select(
            "thread.conv_id",
            "position",
            "key.turn",
            "key.role",
            "text",
            "reply_to",
            "depth",
            "linked_by",
        )
    )


def build_transcripts(threaded: DataFrame, messages_per_part: int = 1_000) -> DataFrame:
    """Aggregate each conversation into a `messages` array of (role, text) in reply order.
    Long conversations are split into several rows, numbered from 0 by `part`."""
    ordered = sort_array(collect_list(struct("position", "role", "text")))
    messages = transform(ordered, lambda message: message.dropFields("position"))
    part = floor(col("position") / messages_per_part).alias("part")
    return threaded.groupBy("conv_id", part).agg(messages.alias("messages"))


def without_quotes(text: Column) -> Column:
    """Remove quoted lines from a message. A message without quotes is returned unchanged."""

    def strip_quotes(lines: Column) -> Column:
        unquoted_text = array_join(
            F.filter(lines, lambda line: line["level"] == 0)["body"], "\n"
        )
        has_quotes = exists(lines, lambda line: line["level"] > 0)
        return when(has_quotes, btrim(unquoted_text, lit("\r\n"))).otherwise(text)

    return let(_parse_lines(text), strip_quotes)


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote `level` and `body`, dropping quote attribution lines."""

    def parse_line(line: Column) -> Column:
        def split_prefix(prefix: Column) -> Column:
            level = length(prefix) - length(replace(prefix, lit(">")))
            body = when(
                prefix.contains(">"), substr(line, length(prefix) + 1)
            ).otherwise(line)
            return struct(level.alias("level"), body.alias("body"))

        return let(regexp_extract(line, _QUOTE_PREFIX, 0), split_prefix)

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, index: Column) -> Column:
            next_line = get(lines, index + 1)
            is_blank = ~next_line["body"].rlike(r"\S")
            next_level = when(is_blank, get(lines, index + 2)).otherwise(next_line)[
                "level"
            ]
            is_deeper = coalesce(next_level > line["level"], lit(False))
            return is_deeper & line["body"].rlike(_ATTRIBUTION)

        return F.filter(lines, lambda line, index: ~is_attribution(line, index))

    return let(transform(split(text, "\n"), parse_line), drop_attributions)


def _blocks(lines: Column) -> Column:
    """Group consecutive lines with the same quote level into (`level`, `body`) blocks."""

    def is_block_start(index: Column) -> Column:
        return ~lines[index]["level"].eqNullSafe(get(lines, index - 1)["level"])

    def build_blocks(starts: Column) -> Column:
        def build_block(start: Column, block_index: Column) -> Column:
            end = coalesce(get(starts, block_index + 1), size(lines))
            bodies = transform(
                sequence(start, end - 1), lambda index: lines[index]["body"]
            )
            level = lines[start]["level"]
            return struct(level.alias("level"), array_join(bodies, "\n").alias("body"))

        return transform(starts, build_block)

    return let(F.filter(index_range(size(lines)), is_block_start), build_blocks)


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return each row's `key`, unquoted `text` and `passages`. Quotes are kept only as hashes."""
    text = col("text")
    return select_and_cast(
        messages, conv_id="bigint", turn="bigint", role="string", text="string"
    ).select(
        # Wrapping the join key in a struct makes it null-safe.
        struct("conv_id", "turn", "role", xxhash64(text).alias("digest")).alias("key"),
        without_quotes(text).alias("text"),
        flatten(transform(let(_parse_lines(text), _blocks), _extract_passages)).alias(
            "passages"
        ),
    )


def _extract_passages(block: Column) -> Column:
    """Return the quote level, hash and word count of each passage in a block."""
    body = block["body"]
    fragments = concat(array(body), split(body, _SENTENCE_END), split(body, "\n"))

    def hash_passage(words: Column) -> Column:
        level = block["level"].alias("level")
        return struct(
            level, xxhash64(words).alias("passage"), size(words).alias("words")
        )

    passages = transform(
        array_distinct(fragments),
        lambda fragment: let(extract_normalized_words(fragment), hash_passage),
    )
    return F.filter(array_distinct(passages), lambda passage: passage["words"] > 0)


def _number_messages(parsed: DataFrame) -> DataFrame:
    """Return each distinct message `key`, its `thread` and its 1-based row number, `place`."""
    order_by = ["turn", "role", "digest"]
    keys = parsed.select("key").distinct().select("key", "key.*")
    sliced = slice_by_range(
        keys.withColumn("thread", struct("conv_id")), ["thread"], order_by
    )
    return number_rows(sliced, ["thread"], order_by, "place").select(
        "key", *_MESSAGE_KEYS
    )


def _deduplicate_by_key(parsed: DataFrame, column: str) -> DataFrame:
    return parsed.select("key", column).dropDuplicates(["key"])


def _resolve_parents(parsed: DataFrame, numbered: DataFrame) -> DataFrame:
    """Resolve each message's `parent` (0 for the first message) and link method (`linked_by`)."""
    message_passages = numbered.join(_deduplicate_by_key(parsed, "passages"), "key")
    passages = materialize(
        message_passages.select(*_MESSAGE_KEYS, inline("passages")), "passages"
    )
    return numbered.join(_find_quote_links(passages), _MESSAGE_KEYS, "left").select(
        *_MESSAGE_KEYS,
        coalesce("link.parent", col("place") - 1).alias("parent"),
        coalesce("link.linked_by", lit("order")).alias("linked_by"),
    )


def _find_quote_links(passages: DataFrame) -> DataFrame:
    """Return a `link` for each message whose parent can be inferred from a quote."""
    sources = quote_sources(passages)
    # The shallowest quote identifies the parent, and each deeper level the next ancestor.
    outer_quote = lag(struct("level", "source")).over(
        Window.partitionBy(*_MESSAGE_KEYS).orderBy("level")
    )
    is_direct_quote = col("outer").isNull()
    link = struct(
        is_direct_quote.alias("is_own"),
        col("source").alias("parent"),
        when(is_direct_quote, "quote").otherwise("nested_quote").alias("linked_by"),
    )
    return (
        sources.withColumn("outer", outer_quote)
        .filter(
            is_direct_quote | expr("level = outer.level + 1 AND source < outer.source")
        )
        .groupBy("thread", coalesce("outer.source", "place").alias("place"))
        .agg(F.max(link).alias("link"))
    )


def _compute_reply_order(replies: DataFrame) -> DataFrame:
    """Compute each message's `position` and `depth` in a depth-first traversal of its thread.

    The running count of arrivals gives the position, and arrivals minus departures the depth.
    Counts are first computed within tour segments, which resolves all but the longest threads.
    """
    stops = sort_array(
        collect_list(struct("stop", "previous", *_TOUR_COUNT_COLUMNS))
    ).alias("stops")
    is_long = element_at("stops", -1)["stop"] >= STOPS_PER_STRETCH - 1
    ranked = materialize(
        _build_euler_tour(replies)
        .groupBy("thread", floor(col("stop") / STOPS_PER_STRETCH))
        .agg(stops)
        .select(
            "thread",
            is_long.alias("is_long"),
            _rank_by_pointer_jumping(col("stops")).alias("stops"),
        )
        .select("thread", "is_long", inline("stops")),
        "thread-walks",
    )
    node, parent = (
        struct("thread", col(name).alias("stop")) for name in ("stop", "previous")
    )
    long_thread_edges = ranked.filter("is_long").select(
        node.alias("node"), parent.alias("parent"), *_TOUR_COUNT_COLUMNS
    )
    return (
        trace_roots(long_thread_edges, _TOUR_COUNT_COLUMNS)
        .select("node.*", *_TOUR_COUNT_COLUMNS)
        .unionByName(
            ranked.filter("NOT is_long").select("thread", "stop", *_TOUR_COUNT_COLUMNS)
        )
        .filter("stop % 2 = 0")
        .selectExpr(
            "thread",
            "stop DIV 2 AS place",
            "arrivals - 1 AS position",
            "arrivals - departures - 1 AS depth",
        )
    )


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list of `stop` and `previous` (0 for the first stop).

    The tour enters a message at stop `2 * place` and exits it at stop `2 * place + 1`.
    """
    place, parent = col("place"), col("parent")
    sibling_keys = ["thread", "parent"]
    sibling_aggs = {"sibling": running_max(place)}
    sliced = slice_by_sequence(replies, "place")

    def build_edge(stop: Column, previous: Column) -> Column:
        return struct(stop.alias("stop"), previous.alias("previous"))

    edges = array(
        build_edge(2 * place, coalesce(2 * col("sibling") + 1, 2 * parent)),
        build_edge(2 * place + 1, 2 * place),
        when(
            place == col("sibling_overall"), build_edge(2 * parent + 1, 2 * place + 1)
        ),
    )
    return (
        with_running_aggregates(
            sliced, sibling_keys, ["place"], sibling_aggs, exclusive=True
        )
        .select("thread", inline(edges))
        .filter("stop > 1")
        .groupBy("thread", "stop")
        .agg(F.max("previous").alias("previous"))
        .withColumns({"arrivals": 1 - col("stop") % 2, "departures": col("stop") % 2})
    )


def _rank_by_pointer_jumping(segment: Column) -> Column:
    """Accumulate counts by pointer jumping until each stop's predecessor is outside the segment."""

    def run_round(stops: Column, _: Column) -> Column:
        def jump_pointer(current: Column) -> Column:
            predecessor = get(
                stops, (current["previous"] - stops[0]["stop"]).try_cast("int")
            )
            sums = (
                (current[name] + predecessor[name]).alias(name)
                for name in _TOUR_COUNT_COLUMNS
            )
            endpoints = current["stop"].alias("stop"), predecessor["previous"].alias(
                "previous"
            )
            return when(predecessor.isNull(), current).otherwise(
                struct(*endpoints, *sums)
            )

        return transform(stops, jump_pointer)

    rounds = index_range(ceil(log2(size(segment))).cast("int"))
    return aggregate(rounds, segment.cast(_TOUR_STOPS_TYPE), run_round)
