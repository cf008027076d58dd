"""Fixture providing a directory of empty corpus tables."""

import pytest

from tests.llm.corpus import write_corpus


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])
