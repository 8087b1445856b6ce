from __future__ import annotations

import os
from pathlib import Path

import pytest

# Python workers import the operators from the repository.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

DOCUMENTS = "doc_id long, text string, lang string, source string, n_tokens int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts: ids count from 0, and a column clashes with result names."""

    def make(texts, langs=None, sources=None):
        rows = [(i, text, (langs or {}).get(i), (sources or {}).get(i), -1) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: null, empty, blank, repeated, very long."""
    return [None, "", " \n\t ", "A", "one two", "One two three four five six", "One two three four five six", "é 漢字 🎉\n\nx\x85y", "long " * 30_000, "x" * 50_000]
