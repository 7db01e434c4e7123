"""Fixtures for the tokenizer directory and a PII tagger trained once per test session."""

import os

import pytest

from reprobe.llm import pii
from reprobe.llm.pii_examples import generate_synthetic_examples


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def tagger(spark):
    return pii.fit_tagger(generate_synthetic_examples(spark))


@pytest.fixture
def no_retraining(tagger, monkeypatch):
    monkeypatch.setattr(pii, "fit_tagger", lambda examples: tagger)
