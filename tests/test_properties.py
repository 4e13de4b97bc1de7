"""Property tests: Java-style splitting, token counts, and order-free fold counts."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heldout.functions.text import space_tokens, split_fields, token_count
from heldout.operators import corpus as corpus_ops
from heldout.sources.tables import read_table
from heldout.operators.corpus import folded_records
from heldout.operators.estimation import fold_counts
from heldout.plans import model


def java_split(text: str, delimiter: str) -> list[str]:
    """String.split with a literal one-character delimiter: trailing empty fields dropped."""
    if text == "":
        return [""]
    parts = text.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TEXTS = st.lists(st.text(alphabet="ab ,\t ß", max_size=12), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_split_fields_matches_java_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v STRING")
    rows = df.select("v", split_fields(F.col("v"), ",").alias("c"), space_tokens(F.col("v")).alias("s"),
                     token_count(F.col("v")).alias("n")).collect()
    for r in rows:
        assert r.c == java_split(r.v, ",")
        assert r.s == java_split(r.v, " ")
        if len(java_split(r.v, " ")) >= 2:
            assert r.n == len(java_split(r.v, " "))


def test_fold_counts_do_not_depend_on_partitioning(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    raw = model._raw(spark, tables)
    stop = model._stop_words(spark, tables)
    base = sorted(tuple(r) for r in fold_counts(folded_records(raw, stop)).collect())
    shuffled = raw.repartition(7).orderBy(F.rand(5))
    assert sorted(tuple(r) for r in fold_counts(folded_records(shuffled, stop)).collect()) == base


def test_long_texts_split_into_blocks_give_the_same_records(spark, data_root, monkeypatch):
    documents = read_table(spark, os.path.join(data_root, "sf0.001"), "documents")
    expected = sorted(tuple(r) for r in corpus_ops.ngram_records_from_text(documents).collect())
    monkeypatch.setattr(corpus_ops, "LONG_TEXT_CHARS", 50)
    monkeypatch.setattr(corpus_ops, "TOKEN_BLOCK", 7)
    got = sorted(tuple(r) for r in corpus_ops.ngram_records_from_text(documents, split_long_texts=True).collect())
    assert got == expected
