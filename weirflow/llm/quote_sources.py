"""Attribute quotes to their source messages in threads that may contain duplicate text.

A quote is all the text that one message quotes at one nesting level. Its source is the earlier
message matching the most words. Ties go to the latest, unless a nested quote points to another.
Repeated passages use as-of lookups to avoid a many-to-many join between copies and quotes.

Throughout, `originals` maps each unquoted passage to its `source` message, and `lookups` holds the
quoted passages, with `before` as the exclusive upper bound on the source's position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weirflow.operators.joins import salted_lookup_join
from weirflow.operators.ordering import (
    with_running_aggregates,
    running_max,
    slice_by_sequence,
)
from weirflow.storage import materialize

_MESSAGE_KEY = ["thread", "place"]
_QUOTE_KEY = [*_MESSAGE_KEY, "level"]
_SEARCH_KEY = [*_QUOTE_KEY, "fit", "before"]
_PASSAGE_KEY = ["thread", "passage"]
_SOURCE_KEY = ["thread", "source"]
# Sentinel contexts. Any other context is the 1-based position of the text being replied to.
_ANY, _QUOTES_NOTHING = 0, -1


def quote_sources(passages: DataFrame) -> DataFrame:
    """Find each quote's `source`, given (`thread`, `place`, `level`, `passage`, `words`) rows."""
    originals = passages.filter("level = 0").select(
        *_PASSAGE_KEY, col("place").alias("source")
    )
    quoted = passages.filter("level > 0")
    lookups = quoted.withColumns({"fit": lit(0), "before": col("place")})
    sources = _flag_unresolved_quotes(_find_best_sources(lookups, originals))
    if not sources.filter("is_open").isEmpty():
        sources = _resolve_nested_sources(sources, quoted, originals)
    return sources.select(*_QUOTE_KEY, "source")


def _find_best_sources(lookups: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the latest `source` matching the most `words` per search, with a `may_tie` flag."""
    matches = _with_latest_source(lookups, originals)
    match_stats = materialize(
        matches.groupBy(*_SEARCH_KEY).agg(
            F.sum("words").alias("total"),
            F.min("holders").alias("fewest"),
            collect_set("source").alias("sources"),
        ),
        "quote-tallies",
    )
    # A message that is the latest source of every passage is always the best match.
    best = struct(col("total").alias("words"), col("sources")[0].alias("source"))
    if not (ambiguous := match_stats.filter("size(sources) > 1")).isEmpty():
        passages = materialize(
            matches.drop("source").join(ambiguous, _SEARCH_KEY), "disputed-quotes"
        )
        match_stats = match_stats.join(
            _resolve_ambiguous_sources(passages, originals), _SEARCH_KEY, "left"
        )
        best = coalesce("best", best)
    may_tie = (col("fewest") > 1) | (best["words"] < col("total"))
    return match_stats.withColumns({"may_tie": may_tie, "best": best}).select(
        *_SEARCH_KEY, "best.*", "may_tie"
    )


def _with_latest_source(lookups: DataFrame, originals: DataFrame) -> DataFrame:
    """Inner as-of join passages to their latest earlier `source`; `holders` is the source count."""
    source_ranges = originals.groupBy(*_PASSAGE_KEY).agg(
        F.min("source").alias("first"),
        F.max("source").alias("last"),
        count("*").alias("holders"),
    )
    matches = materialize(
        salted_lookup_join(lookups, source_ranges, _PASSAGE_KEY).filter(
            "first < before"
        ),
        "quoted-passages",
    )
    columns = [*lookups.columns, "holders", col("last").alias("source")]
    resolved = matches.filter("last < before").select(*columns)
    unresolved = matches.filter("last >= before")
    if unresolved.isEmpty():
        return resolved
    occurrences = salted_lookup_join(
        originals, unresolved.select(*_PASSAGE_KEY).distinct(), _PASSAGE_KEY
    )
    events = occurrences.withColumn("before", col("source")).unionByName(
        unresolved.drop("first", "last"), allowMissingColumns=True
    )
    sliced = slice_by_sequence(materialize(events, "repeated-passages"), "before")
    # Quote rows have a null source, so they sort before source rows at the same position.
    aggregates = {"last": running_max(col("source"))}
    asof_matches = with_running_aggregates(
        sliced, _PASSAGE_KEY, ["before", "source"], aggregates
    ).filter("source IS NULL")
    return resolved.unionByName(
        materialize(asof_matches.select(*columns), "latest-passages")
    )


def _resolve_ambiguous_sources(passages: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the `best` (words, source) for searches whose passages differ in latest source."""

    def select_best(candidates: DataFrame) -> DataFrame:
        return (
            candidates.join(originals, [*_PASSAGE_KEY, "source"], "semi")
            .groupBy(*_SEARCH_KEY, "source")
            .agg(F.sum("words").alias("words"))
            .groupBy(*_SEARCH_KEY)
            .agg(F.max(struct("words", "source")).alias("best"))
        )

    initial_best = materialize(
        select_best(passages.withColumn("source", explode("sources"))), "tried-sources"
    )
    # An older source needs several passages to win; the running total at its rarest must reach `best`.
    cumulative_window = (
        Window.partitionBy(*_SEARCH_KEY)
        .orderBy(desc("holders"), "passage")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    probe_passages = materialize(
        passages.join(initial_best, _SEARCH_KEY)
        .filter("best.words < total")
        .withColumn("reach", F.sum("words").over(cumulative_window))
        .filter("reach > words AND reach >= best.words")
        .select(*_SEARCH_KEY, "passage"),
        "telling-passages",
    )
    if probe_passages.isEmpty():
        return initial_best
    # Deduplicate candidates with identical passage sets so only the latest copy is scored.
    passage_sets = _assign_passage_set_ids(
        salted_lookup_join(
            originals, passages.select(*_PASSAGE_KEY).distinct(), _PASSAGE_KEY
        )
    )
    set_members = (
        originals.join(passage_sets, _SOURCE_KEY)
        .select(*_PASSAGE_KEY, "wording")
        .distinct()
    )
    set_as_passage = col("wording").alias("passage")
    candidate_sets = (
        probe_passages.join(set_members, _PASSAGE_KEY)
        .select(*_SEARCH_KEY, set_as_passage)
        .distinct()
    )
    latest_copies = _with_latest_source(
        materialize(candidate_sets, "rival-texts"),
        passage_sets.select(*_SOURCE_KEY, set_as_passage),
    )
    alternative_best = select_best(
        passages.join(latest_copies.select(*_SEARCH_KEY, "source"), _SEARCH_KEY)
    )
    return (
        initial_best.unionByName(alternative_best)
        .groupBy(*_SEARCH_KEY)
        .agg(F.max("best").alias("best"))
    )


def _assign_passage_set_ids(originals: DataFrame) -> DataFrame:
    """Hash each source's passage set into a `wording` id, shared by sources with the same set."""
    set_id = xxhash64(sort_array(collect_set("passage"))).alias("wording")
    return materialize(originals.groupBy(*_SOURCE_KEY).agg(set_id), "wordings")


def _get_nested_quote_value(column: str, level_offset: int) -> Column:
    """Return `column` from the quote exactly `level_offset` levels deeper in the same message."""
    window = (
        Window.partitionBy(*_MESSAGE_KEY)
        .orderBy("level")
        .rangeBetween(level_offset, level_offset)
    )
    return F.max(column).over(window)


def _flag_unresolved_quotes(sources: DataFrame) -> DataFrame:
    """Add the upper `bound` set by the enclosing quote, and flag unresolved quotes as `is_open`."""
    violates_bound = (col("source") >= col("bound")) & (col("before") > col("bound"))
    is_unresolved = violates_bound | (
        col("may_tie") & _get_nested_quote_value("source", 1).isNotNull()
    )
    bounded = sources.withColumn(
        "bound", coalesce(_get_nested_quote_value("source", -1), "place")
    )
    flagged = bounded.select(
        *_QUOTE_KEY, "source", "before", "bound", is_unresolved.alias("is_open")
    )
    return materialize(flagged, "quote-sources")


def _resolve_nested_sources(
    sources: DataFrame, quoted: DataFrame, originals: DataFrame
) -> DataFrame:
    """Rematch unresolved quotes until each source precedes the source of its enclosing quote.

    Each iteration resolves at least one more level. Ties on word count are broken by `fit`: prefer
    a reply to the nested quote's text, then a source that quotes nothing and so may be a reply.
    """
    nested, contexts = _build_quote_contexts(sources, originals)
    quoted = quoted.join(sources.filter("is_open"), _MESSAGE_KEY, "semi").join(
        nested, _QUOTE_KEY
    )
    quoted = materialize(quoted, "open-quotes")

    def rekey_by_context(df: DataFrame) -> DataFrame:
        with_context = df.filter("context IS NOT NULL")
        return with_context.withColumn("passage", xxhash64("passage", "context"))

    occurrences = salted_lookup_join(
        originals, quoted.select(*_PASSAGE_KEY).distinct(), _PASSAGE_KEY
    ).join(contexts, _SOURCE_KEY)
    originals = materialize(
        rekey_by_context(occurrences).select(*_PASSAGE_KEY, "source"),
        "passages-in-context",
    )
    contexts_by_fit = array(
        lit(_ANY), when(col("nested").isNotNull(), _QUOTES_NOTHING), "nested"
    )
    context_lookups = rekey_by_context(
        quoted.select("*", posexplode(contexts_by_fit).alias("fit", "context"))
    )
    while not (unresolved := sources.filter("is_open")).isEmpty():
        lookups = context_lookups.join(
            unresolved.select(*_QUOTE_KEY, col("bound").alias("before")), _QUOTE_KEY
        )
        best_sources = (
            _find_best_sources(
                lookups.select(*_SEARCH_KEY, "passage", "words"), originals
            )
            .join(nested, _QUOTE_KEY)
            .filter("fit = 0 OR source > nested")
            .groupBy(*_QUOTE_KEY)
            .agg(F.max(struct("words", "fit", "source"))["source"].alias("chosen"))
        )
        sources = _flag_unresolved_quotes(
            sources.join(best_sources, _QUOTE_KEY, "left").select(
                *_QUOTE_KEY,
                coalesce("chosen", "source").alias("source"),
                when(col("is_open"), col("bound"))
                .otherwise(col("before"))
                .alias("before"),
                lit(False).alias("may_tie"),
            )
        )
    return sources


def _build_quote_contexts(
    sources: DataFrame, originals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each quote's `nested` text id and the `context` values that each message can match.

    A text's id is the position of its first occurrence. A message is treated as a reply to the
    text it quotes or, if it quotes nothing, to the preceding message's text.
    """
    passage_sets = _assign_passage_set_ids(originals)
    text_key = ["thread", "wording"]
    first_occurrences = passage_sets.groupBy(*text_key).agg(
        F.min("source").alias("text")
    )
    text_ids = materialize(
        salted_lookup_join(passage_sets, first_occurrences, text_key).select(
            *_SOURCE_KEY, "text"
        ),
        "first-copies",
    )
    quote_texts = salted_lookup_join(
        sources.select(*_QUOTE_KEY, "source"), text_ids, _SOURCE_KEY
    )
    quote_texts = materialize(
        quote_texts.withColumn("nested", _get_nested_quote_value("text", 1)),
        "quoted-texts",
    )
    outer_quotes = (
        quote_texts.groupBy(*_MESSAGE_KEY)
        .agg(min_by("text", "level"))
        .toDF(*_SOURCE_KEY, "quotes")
    )
    previous_texts = text_ids.selectExpr(
        "thread", "source + 1 AS source", "text AS follows"
    )
    no_quote_context = when(col("quotes").isNull(), _QUOTES_NOTHING)
    context = explode(array(lit(_ANY), no_quote_context, coalesce("quotes", "follows")))
    reply_targets = text_ids.join(outer_quotes, _SOURCE_KEY, "left").join(
        previous_texts, _SOURCE_KEY, "left"
    )
    return quote_texts.select(*_QUOTE_KEY, "nested"), reply_targets.select(
        *_SOURCE_KEY, context.alias("context")
    )
