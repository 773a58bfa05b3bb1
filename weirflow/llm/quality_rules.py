"""Rule-based quality filtering against per-language reference profiles.

Each document is profiled with two histograms: character classes and common words. Both are compared
with a language's reference by Jensen-Shannon distance. References are corpus averages, recomputed
after excluding the documents that the initial averages reject. Everything runs as Spark
expressions, and document text is never shuffled.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    avg,
    coalesce,
    col,
    concat,
    desc,
    explode,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from weirflow.frames import collect_metadata, evaluate_once
from weirflow.llm.corpus import select_and_cast
from weirflow.llm.expressions import (
    WHITE_SPACE,
    index_range,
    has_word,
    let,
    split_on_whitespace,
)
from weirflow.storage import materialize

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_WINDOW = 5
_SYMBOLS = "#*$%&|<>"
# Counts for the remaining classes (a-z, whitespace and "other") are derived by subtraction.
_CHAR_CLASSES = (
    r"\p{Ll}",
    r"\p{Lu}\p{Lt}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{N}",
    ".,;:",
    "!?",
    _SYMBOLS,
)
# A sample of size n from a distribution over k bins diverges from it by about 0.18 k / n bits.
_NOISE_PER_BIN = 0.25
_REFERENCES_SCHEMA = (
    "array<struct<lang: string, words: array<string>, "
    "word_shares: array<double>, class_shares: array<double>>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 to 1; their limits are relaxed for sampling noise.

    Histograms are unreliable for short texts, so the corresponding check is skipped for texts below
    `min_chars_for_classes` or `min_words_for_common`.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.2
    max_word_distance: float = 0.22
    min_chars_for_classes: int = 200
    min_words_for_common: int = 50
    common_words: int = 24
    min_reference_documents: int = 10


@dataclass(frozen=True)
class ReferenceProfile:
    """A language's mean relative frequencies. The last `word_shares` entry covers all other words."""

    lang: str
    words: Sequence[str]
    word_shares: Sequence[float]
    class_shares: Sequence[float]


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Sequence[ReferenceProfile] | None = None,
) -> DataFrame:
    """Return counts, distances and a `kept` flag for each (`doc_id`, `text`, `lang`) row.

    `base_failed` flags texts with too few words or too many words in repeated 5-grams. Other texts
    are kept if within the thresholds of any reference; `reference_lang` names the nearest one.
    `lang` is only used to fit references, so it may be wrong or null, or absent if they are given.

    Null or empty text has no words and fails the base rule; long text is not truncated. A distance
    is null and ignored if the text is below its minimum length or there are no references. Ties
    between references are broken by language name. Every input row produces one output row,
    including duplicates and rows with null ids. Other columns are ignored.
    """
    if references is not None:
        texts = select_and_cast(documents, doc_id="bigint", text="string")
        profiles = _profiles(texts, {ref.lang: ref.words for ref in references}, rules)
    else:
        profiles, references = _profile_and_fit_references(documents, rules)
    return _evaluate_profiles(profiles, references, rules).select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        col("nearest.lang").alias("reference_lang"),
        "nearest.class_distance",
        "nearest.word_distance",
    )


def fit_references(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> list[ReferenceProfile]:
    """Fit a reference for each `lang` with enough valid documents, for use on other corpora."""
    return _profile_and_fit_references(documents, rules)[1]


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
    return sqrt(greatest(_array_sum(terms) / 2, lit(0.0)))


def _profile_and_fit_references(
    documents: DataFrame, rules: QualityRules
) -> tuple[DataFrame, list[ReferenceProfile]]:
    texts = select_and_cast(documents, doc_id="bigint", lang="string", text="string")
    common_words = _find_common_words(texts, rules)
    profiles = materialize(_profiles(texts, common_words, rules), "text-profiles")
    initial_refs = _average_profiles_by_language(
        profiles.filter("NOT base_failed"), common_words, rules
    )
    return profiles, _average_profiles_by_language(
        _evaluate_profiles(profiles, initial_refs, rules).filter("kept"),
        common_words,
        rules,
    )


def _find_common_words(texts: DataFrame, rules: QualityRules) -> dict[str, list[str]]:
    """Return the words with the highest document frequency in each language."""
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    ranked = (
        texts.filter("lang IS NOT NULL")
        .select(
            "lang",
            explode(array_distinct(split_on_whitespace(col("text")))).alias("word"),
        )
        .groupBy("lang", "word")
        .count()
        .withColumn("count", when(col("word").rlike(r"^[\p{L}\p{M}]+\z"), col("count")))
        .filter(coalesce("count", lit(0)) * 2 >= rules.min_reference_documents)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= rules.common_words)
    )
    common_words = defaultdict(list)
    for lang, word in sorted(
        collect_metadata(ranked.select("lang", "word"), "common words")
    ):
        common_words[lang].append(word)
    return common_words


def _profiles(
    texts: DataFrame, common_words: Mapping[str, Sequence[str]], rules: QualityRules
) -> DataFrame:
    """Replace each text with its base counts, character class counts and common word counts."""
    text = coalesce("text", lit(""))
    vocabulary = sorted({word for words in common_words.values() for word in words})

    def build_profile(words: Column, residual_chars: Column) -> Column:
        return struct(
            size(words).alias("n_words"),
            length(array_join(words, "")).alias("word_chars"),
            _count_char_class(residual_chars, _SYMBOLS).alias("n_symbols"),
            _count_duplicate_lines(text).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            length(text).alias("n_chars"),
            length(residual_chars).alias("n_unusual"),
            array(
                *(
                    _count_char_class(residual_chars, char_class)
                    for char_class in _CHAR_CLASSES
                )
            ).alias("classes"),
            _build_word_count_map(
                F.filter(words, lambda word: word.isin(vocabulary))
            ).alias("common"),
        )

    residual_chars = regexp_replace(text, f"[a-z{WHITE_SPACE}]+", "")
    profile = let(
        split_on_whitespace(text),
        lambda words: let(residual_chars, lambda chars: build_profile(words, chars)),
    )
    profiles = (
        evaluate_once(texts, "profile", profile).drop("text").select("*", "profile.*")
    )
    derived_counts = array(
        col("word_chars") - col("n_unusual"),
        col("n_chars") - col("word_chars"),
        col("n_unusual") - _array_sum(col("classes")).cast("int"),
    )
    too_repetitive = (
        col("n_repeat_words") * 100 > col("n_words") * rules.max_repeat_percent
    )
    return (
        profiles.withColumn("classes", concat("classes", derived_counts))
        .withColumns({name: col(name).cast("bigint") for name in BASE_COUNTS})
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
        .drop("profile", "n_unusual")
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _count_char_class(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _count_duplicate_lines(text: Column) -> Column:
    nonblank_lines = F.filter(split(text, "\n"), has_word)
    return let(nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""
    ngram_hashes = transform(
        index_range(size(words) - (_REPEAT_WINDOW - 1)),
        lambda i: xxhash64(*(words[i + offset] for offset in range(_REPEAT_WINDOW))),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, i + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(_REPEAT_WINDOW))

        return _array_sum(transform(starts, count_newly_covered)).cast("int")

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        starts = let(sort_array(ngrams), find_duplicate_starts)
        return when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    return let(ngram_hashes, count_from_hashes)


def _build_word_count_map(words: Column) -> Column:
    """Build a map from each distinct word to its number of occurrences."""

    def run_length_encode(sorted_words: Column) -> Column:
        def build_map(run_ends: Column) -> Column:
            def build_entry(end: Column, i: Column) -> Column:
                return struct(
                    sorted_words[end], end - coalesce(get(run_ends, i - 1), lit(-1))
                )

            return map_from_entries(transform(run_ends, build_entry))

        def is_run_end(i: Column) -> Column:
            return ~sorted_words[i].eqNullSafe(get(sorted_words, i + 1))

        return let(F.filter(index_range(size(sorted_words)), is_run_end), build_map)

    return let(sort_array(words), run_length_encode)


def _char_class_frequencies() -> Column:
    return transform("classes", lambda count: try_divide(count, "n_chars"))


def _word_frequencies(words: Column) -> Column:
    """Return each word's relative frequency in a profile, plus a final bin for all other words."""

    def normalize(counts: Column) -> Column:
        histogram = concat(counts, array(col("n_words") - _array_sum(counts)))
        return transform(histogram, lambda count: try_divide(count, "n_words"))

    def get_count(word: Column) -> Column:
        return coalesce(try_element_at("common", word), lit(0)).cast("double")

    return let(transform(words, get_count), normalize)


def _average_profiles_by_language(
    profiles: DataFrame, common_words: Mapping[str, Sequence[str]], rules: QualityRules
) -> list[ReferenceProfile]:
    """Average relative frequencies by language, over profiles that meet the minimum word count."""
    words_by_lang = from_json(
        lit(json.dumps(common_words)), "map<string, array<string>>"
    )
    words = coalesce(
        try_element_at(words_by_lang, "lang"), array().cast("array<string>")
    )
    means = (
        profiles.filter("lang IS NOT NULL")
        .filter(col("n_words") >= max(rules.min_words_for_common, 1))
        .select(
            "lang",
            posexplode(concat(_word_frequencies(words), _char_class_frequencies())),
        )
        .groupBy("lang", "pos")
        .agg(F.round(avg("col"), 9).alias("share"), F.count("*").alias("documents"))
        .filter(col("documents") >= rules.min_reference_documents)
    )
    freqs_by_lang = defaultdict(list)
    for lang, _, freq, _ in sorted(collect_metadata(means, "reference shares")):
        freqs_by_lang[lang].append(freq)
    references = []
    for lang, freqs in freqs_by_lang.items():
        vocabulary = common_words.get(lang, [])
        references.append(
            ReferenceProfile(
                lang,
                vocabulary,
                freqs[: len(vocabulary) + 1],
                freqs[len(vocabulary) + 1 :],
            )
        )
    return references


def _evaluate_profiles(
    profiles: DataFrame, references: Sequence[ReferenceProfile], rules: QualityRules
) -> DataFrame:
    """Add the `nearest` reference, by threshold-normalized distance, and the `kept` flag."""
    n_chars = col("n_chars")
    n_words = col("n_words")

    def normalize_distance(
        distance: Column, threshold: float, bins: Column, n_samples: Column
    ) -> Column:
        return distance / sqrt(
            threshold**2 + try_divide(_NOISE_PER_BIN * size(bins), n_samples)
        )

    def compare_to_reference(reference: Column) -> Column:
        class_freqs = reference["class_shares"]
        word_freqs = reference["word_shares"]
        class_distance = jensen_shannon_distance(_char_class_frequencies(), class_freqs)
        word_distance = jensen_shannon_distance(
            _word_frequencies(reference["words"]), word_freqs
        )
        distances_expr = array(
            when(n_chars >= max(rules.min_chars_for_classes, 1), class_distance),
            when(n_words >= max(rules.min_words_for_common, 1), word_distance),
        )
        return let(
            distances_expr,
            lambda distances: struct(
                greatest(
                    normalize_distance(
                        distances[0], rules.max_class_distance, class_freqs, n_words
                    ),
                    normalize_distance(
                        distances[1], rules.max_word_distance, word_freqs, n_words
                    ),
                ).alias("strain"),
                when(
                    coalesce(distances[0], distances[1]).isNotNull(), reference["lang"]
                ).alias("lang"),
                distances[0].alias("class_distance"),
                distances[1].alias("word_distance"),
            ),
        )

    references_col = from_json(
        lit(json.dumps(list(map(asdict, references)))), _REFERENCES_SCHEMA
    )
    scored = evaluate_once(
        profiles, "nearest", array_min(transform(references_col, compare_to_reference))
    )
    exceeds_threshold = coalesce(col("nearest.strain") > 1, lit(False))
    return scored.withColumn("kept", ~col("base_failed") & ~exceeds_threshold)
