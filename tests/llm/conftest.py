"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from aerostrata.llm.words import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a function that encodes text to reference token IDs with the ``tokenizers`` library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
