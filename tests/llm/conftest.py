from __future__ import annotations

import os
from pathlib import Path

import pytest

COLUMNS = "doc_id long, text string, source string, id long, row string, size int, key string, start double, line string"

# Rows made up for the tests: nulls in every column, empty and long texts, ties and repeats.
# The last columns carry names that an operator might use for itself.
ODD_ROWS = [
    (1, "the quick brown fox jumps over the lazy dog again and again today", "a", 1, "r", 1, "k", 0.5, "l"),
    (1, "the quick brown fox jumps over the lazy dog again and again today", "a", 1, "r", 1, "k", 0.5, "l"),
    (2, "", "a", None, None, None, None, None, None),
    (3, None, None, 3, "r", 3, "k", 0.5, "l"),
    (None, "text without an id 42", "b", 4, "r", 4, "k", 0.5, "l"),
    (5, "word " * 30_000, "c", 5, "r", 5, "k", 0.5, "l"),
    (6, "\n\n  \n", "b", 6, "r", 6, "k", 0.5, "l"),
    (7, "ünïcödé 日本語 \x01 mark\nsecond line 7\nthird", None, 7, "r", 7, "k", 0.5, "l"),
    (8, "x" * 5_000, "c", 8, "r", 8, "k", 0.5, "l"),
]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(ODD_ROWS, COLUMNS)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
