"""Shared vocabulary fixtures for the byte-pair encoding (BPE) tests."""

from __future__ import annotations

import os

import pytest
import tiktoken

from reelmart.llm import bpe
from reelmart.llm.queries import VOCABULARY_FILE
from tests.llm.corpus import SPLIT_PATTERN


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabulary")
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@pytest.fixture(scope="session")
def library(ranks) -> tiktoken.Encoding:
    """Return a reference tiktoken encoder built from ``ranks``."""
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
