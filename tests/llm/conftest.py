"""Fixtures for the largest dataset, the library's document encoder and an unwrapped reference tokenizer."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rentroll.llm.tokenizing import DocumentEncoder, get_tokenizer_path


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def encoder():
    return DocumentEncoder.from_file(get_tokenizer_path())


@pytest.fixture(scope="session")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
