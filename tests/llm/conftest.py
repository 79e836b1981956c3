"""Shared SentencePiece model fixture for the tokenization tests."""

import pytest

from tickloom.llm.queries import load_default_piece_model


@pytest.fixture(scope="session")
def piece_model():
    return load_default_piece_model()
