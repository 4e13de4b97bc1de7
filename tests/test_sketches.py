"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from heldout.plans import analysis, sketches, terms


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_ngrams_within_five_percent(spark, tables_dir):
    exact = analysis.ngram_occurrences(spark, tables_dir).count()
    estimate = sketches.approx_distinct_ngrams(spark, tables_dir).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_distinct_terms_within_five_percent(spark, tables_dir):
    exact = terms.distinct_term_count(spark, tables_dir).first().n_terms
    estimate = sketches.approx_distinct_terms(spark, tables_dir).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_heavy_ngrams_bounds(spark, tables_dir):
    counts = {r.ngram: r.c for r in analysis.ngram_occurrences(spark, tables_dir).collect()}
    n = sum(counts.values())
    got = {r.ngram: r.c_estimate for r in sketches.approx_heavy_ngrams(spark, tables_dir).collect()}
    assert {g for g, c in counts.items() if c >= 0.001 * n} <= set(got)
    assert all(counts[g] >= 0.0009 * n for g in got)
    assert all(counts[g] <= est <= counts[g] + 0.0001 * n for g, est in got.items())


def test_count_quantiles_rank_bounds(spark, tables_dir):
    values = sorted(r.c for r in analysis.ngram_occurrences(spark, tables_dir).collect())
    d = len(values)
    rows = sketches.approx_count_quantiles(spark, tables_dir).orderBy("quantile").collect()
    assert [r.quantile for r in rows] == [0.5, 0.9, 0.99, 0.999]
    assert [r.value for r in rows] == sorted(r.value for r in rows)
    for r in rows:
        ranks = [i for i, v in enumerate(values, 1) if v == r.value]
        assert ranks and min(abs(i - r.quantile * d) for i in ranks) <= 0.01 * d + 1


def test_top_continuations_sketch_matches_exact_counts_when_small(spark, tables_dir):
    got = sketches.approx_top_continuations(spark, tables_dir)
    assert got.where(F.col("rank") > 5).count() == 0
    kept = analysis.kept_ngram_records(spark, tables_dir)
    exact = {(r.prefix, r.word): r.n for r in kept.select(
        F.substring_index("ngram", " ", 2).alias("prefix"),
        F.substring_index(F.substring_index("ngram", " ", 3), " ", -1).alias("word"),
    ).groupBy("prefix", "word").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in got.collect():
        assert r.c_estimate >= exact[(r.prefix, r.word)]
