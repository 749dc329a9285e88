"""Small documents that the tests make up, with the odd rows every corpus job must handle."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, score string"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Build a documents table from (doc_id, text) pairs, with extra columns of clashing names."""

    def make(pairs):
        rows = [(i, t, None if i == 2 else "en", "made up", None if t is None else len(t), "x", "y") for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated, very long and many-script texts, invented for the tests."""
    return [
        (1, None),
        (2, ""),
        (3, "  \n\t "),
        (4, "The same text twice. The same text twice."),
        (5, "The same text twice. The same text twice."),
        (6, "word " * 30_000),
        (7, "日本語 テキスト é ñ  \x85 end"),
        (8, "a  b   c\n\n  d\r\n*** ||| a b c a b c"),
        (9, "x" * 100_000),
        (None, "a row without a key"),
    ]


@pytest.fixture(scope="session")
def vocabulary_text():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()

    return read
