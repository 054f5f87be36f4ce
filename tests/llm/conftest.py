"""Shared fixtures for the corpus operator tests."""

import pytest

from cartlake.llm.vocabularies import MULTILINGUAL_RANKS, read_ranks, tokenizer_file


@pytest.fixture(scope="session")
def ranks():
    """Load the multilingual byte-level BPE vocabulary."""
    return read_ranks(tokenizer_file(MULTILINGUAL_RANKS))
