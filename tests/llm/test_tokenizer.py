import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator
from weirflow.llm import tokenizer as tokenizer_module
from weirflow.llm.tokenizer import SharedTokenizer

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85\xa0́aAΣİ1.'",
    *"ÉßÿÀ×!#",
    "'s",
    "<|endoftext|>",
    "word",
]
TEXT_STRATEGY = (
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


@settings(deadline=None, max_examples=150)
@given(texts=st.lists(TEXT_STRATEGY, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, plain_ids, texts):
    actual = tokenizer.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert actual.to_pylist() == list(map(plain_ids, texts))


def test_word_cache_eviction_does_not_change_token_ids(
    tokenizer, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizer_module, "MAX_REMEMBERED_WORDS", 60)
    for text in map(TextGenerator().text, [50] * 6):
        assert tokenizer.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark, tokenizer_folder):
    path = tokenizer_folder / "byte_bpe_50k.json"
    texts = [*EDGE_CASE_TEXTS, "two  spaces\n\nand lines"]
    expected = [
        Tokenizer.from_file(str(path)).encode(text or "").ids for text in texts[-3:]
    ]
    assert (
        SharedTokenizer(spark, path).encode(pa.array(texts)).to_pylist()[-3:]
        == expected
    )


def test_invalid_utf8_is_counted_as_replacement_characters(spark, tokenizer, plain_ids):
    invalid_df = spark.sql("SELECT CAST(X'61FF2062' AS STRING) AS text")
    assert invalid_df.select(tokenizer.count(invalid_df.text)).first()[0] == len(
        plain_ids("a� b")
    )


def test_default_tokenizer_requires_tokenizer_dir_env_var(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        SharedTokenizer(spark)
