"""Data fixtures for the corpus tests, in addition to the shared top-level fixtures."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir: str) -> str:
    """Return a directory of 10,000 documents, with enough labels to evaluate a rare-class classifier."""
    return str(Path(sample_dir).with_name("sf0.1"))
