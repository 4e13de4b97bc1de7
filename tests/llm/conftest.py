"""Small hand-made document tables for the operator tests."""

from __future__ import annotations

import pytest

# Made-up rows for the tests: nulls, empty and very short texts, repeated rows, ties, a long text.
ODD_ROWS = [
    (7, None, "en", "a"), (3, "", None, "a"), (5, "  \n\t ", "en", None), (9, "one", "en", "a"), (11, "one", "en", "b"),
    (2, "Two words", "de", "b"), (4, "two\twords", "de", "b"), (4, "two\twords", "de", "b"), (None, "no id here at all", "en", "a"),
    (12, "déjà vu 日本語 \U0001f600 ok", "fr", "c"), (13, "word " * 30_000, "en", "a"), (14, "x" * 200_000, "en", "a"),
]


@pytest.fixture(scope="session")
def frame(spark):
    """Make a table of (doc_id, text, lang, source, n_chars) from rows without the last column."""

    def make(rows):
        return spark.createDataFrame([(*r, len(r[1]) if r[1] is not None else None) for r in rows],
                                     "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")

    return make


@pytest.fixture(scope="session")
def odd(frame):
    return frame(ODD_ROWS)


@pytest.fixture(scope="session")
def extra(odd):
    """The odd rows with further columns whose names the operators use themselves."""
    from pyspark.sql import functions as F

    names = ["n", "node", "component_id", "class_id", "leader", "hash", "group", "n_words", "tokens", "line", "score"]
    return odd.select("*", *[F.lit(name).alias(name) for name in names])
