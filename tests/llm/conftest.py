from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from weirflow.llm.tokenizer import DEFAULT_TOKENIZER_FILE, SharedTokenizer


@pytest.fixture(scope="session")
def sample(captures) -> str:
    """Return the directory containing the sample tables."""
    return str(captures["sample"])


@pytest.fixture(scope="session")
def tokenizer(spark) -> SharedTokenizer:
    return SharedTokenizer(spark)


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def plain_ids(tokenizer_folder):
    """Return a function that encodes a whole text to token IDs using the tokenizer directly."""
    reference_tokenizer = Tokenizer.from_file(
        str(tokenizer_folder / DEFAULT_TOKENIZER_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
