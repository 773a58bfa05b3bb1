"""Synthetic text and DataFrames for tests. Contains no real-world text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weirflow.frames import create_local_dataframe

SYLLABLES = "ka lo mi ne ru sa ti vo ben dal fir gon".split()
STOP_WORDS = {
    "en": "the of and to in is it as".split(),
    "de": "der die und zu im ist es als".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "two words",
    "ÀÉ İ ß 漢字 😀 a\x00b \x1c c",
]
# Column names that the operators use internally, plus some that are hard to quote.
COLLIDING_COLUMNS = (
    "original c0 doc_key digest count kept result seed at part row_no tokens thread place salt "
    "fingerprint lane profile TEXT a.b `"
).split()


class TextGenerator:
    """Generate reproducible random text with a Zipf-like word frequency distribution."""

    def __init__(self, seed: int = 0, lang: str = "en") -> None:
        self.random = Random(seed)
        self._vocabulary = STOP_WORDS[lang] + [
            "".join(syllables) for syllables in product(SYLLABLES, repeat=3)
        ]
        self._weights = list(
            accumulate(1 / (rank + 2) for rank in range(len(self._vocabulary)))
        )

    def words(self, num_words: int) -> list[str]:
        return self.random.choices(
            self._vocabulary, cum_weights=self._weights, k=num_words
        )

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def altered(self, text: str, num_substitutions: int) -> str:
        """Return the text with randomly chosen words replaced by out-of-vocabulary words."""
        words = text.split(" ")
        for index in self.random.sample(
            range(len(words)), min(num_substitutions, len(words))
        ):
            words[index] = f"new{self.random.randrange(10**6)}"
        return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_columns = (lit(f"my {name}").alias(name) for name in COLLIDING_COLUMNS)
    return create_local_dataframe(spark, list(rows), schema).select("*", *extra_columns)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def assert_extra_columns_preserved(rows: Iterable[dict]) -> None:
    assert all(row[name] == f"my {name}" for row in rows for name in COLLIDING_COLUMNS)
