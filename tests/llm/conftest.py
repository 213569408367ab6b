"""Shared fixtures for the corpus operator tests."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from platmark.llm.pieces import SPLIT_PATTERN
from platmark.llm.vocabulary import DEFAULT_RANK_FILE, Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer():
    """A reference tiktoken encoding built from the same BPE ranks as ``vocabulary``."""
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture
def odd_docs(spark):
    return documents(spark, EDGE_CASE_TEXTS)


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
