"""Tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from orderlens.llm.tables import BYTE_VOCABULARY, WORD_VOCABULARY, vocabulary_path


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
