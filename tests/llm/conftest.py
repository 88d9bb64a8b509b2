"""Small corpora made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text, lang, source)."""

    def build(rows):
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls in every column, blank and very long texts, and repeated rows."""
    long_text = " ".join(f"word{i % 977} another" for i in range(60_000))
    rows = [
        (1, None, "en", "web"),
        (2, "", "en", "web"),
        (3, " \t\n ", None, "web"),
        (None, "a text without an id stands here", "en", "web"),
        (4, long_text, "en", "web"),
        (5, "ein kurzer Satz über nichts", "de", None),
        (6, "repeated row of text here", "en", "books"),
        (6, "repeated row of text here", "en", "books"),
        (6, "another text under the same id", "en", "books"),
        (7, "   \U0001f600 x\u0000y", "en", ""),
    ]
    return rows
