"""Approximate corpus summaries built from mergeable sketches.

Each sketch is built per task and merged, so memory per task is bounded by
the sketch size, not by the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.operators.ranking import with_prefix_word
from heldout.plans.analysis import kept_ngram_records, ngram_occurrences
from heldout.plans.terms import _terms

# HyperLogLog++ relative standard deviation; 1% keeps a 5% error bound at five sigmas.
DISTINCT_RSD = 0.01
QUANTILES = [0.5, 0.9, 0.99, 0.999]
# percentile_approx accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.001
# Frequent-items support below HEAVY_SHARE, so no heavy n-gram can be missed.
CANDIDATE_SUPPORT = 0.0009
TOP_CONTINUATIONS = 5
TRACKED_WORDS_PER_PREFIX = 1_000


def approx_distinct_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n_distinct_estimate): HyperLogLog estimate of the distinct kept n-grams."""
    kept = kept_ngram_records(spark, tables_dir)
    return kept.agg(F.approx_count_distinct("ngram", DISTINCT_RSD).cast("double").alias("n_distinct_estimate"))


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n_terms_estimate): HyperLogLog estimate of the distinct normalised terms."""
    return _terms(spark, tables_dir).agg(
        F.approx_count_distinct("term", DISTINCT_RSD).cast("double").alias("n_terms_estimate")
    )


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(quantile, value): approximate quantiles of how often kept n-grams occur."""
    counts = ngram_occurrences(spark, tables_dir)
    q = counts.agg(F.percentile_approx("c", QUANTILES, QUANTILE_ACCURACY).alias("v"))
    return q.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("quantile"),
        F.col("value").cast("bigint"),
    )


def approx_heavy_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ngram, c_estimate) of the n-grams making up at least a thousandth of kept records.

    A frequent-items sketch (at most 1/support counters per task) proposes a
    bounded candidate set that contains every heavy n-gram; one more pass
    counts the candidates exactly, so the estimates carry no error.
    """
    kept = kept_ngram_records(spark, tables_dir).select("ngram")
    candidates = kept.freqItems(["ngram"], CANDIDATE_SUPPORT).select(F.explode("ngram_freqItems").alias("ngram"))
    n = kept.count()
    # At most 1 / CANDIDATE_SUPPORT candidates: a bounded broadcast.
    exact = kept.join(F.broadcast(candidates), "ngram", "left_semi").groupBy("ngram").agg(
        F.count(F.lit(1)).alias("c_estimate")
    )
    return exact.where(F.col("c_estimate") >= F.lit(HEAVY_SHARE * n))


def approx_top_continuations(spark: SparkSession, tables_dir: str, k: int = TOP_CONTINUATIONS) -> DataFrame:
    """(prefix, rank, word, c_estimate): the most frequent third words of each prefix, from sketches.

    A frequent-items sketch per prefix replaces ranking every n-gram; it is
    merged across tasks, so a prefix with a large share of the corpus is
    never gathered in one place. Words with equal estimates rank alphabetically.
    """
    kept = with_prefix_word(kept_ngram_records(spark, tables_dir))
    tops = kept.groupBy("prefix").agg(
        F.expr(f"approx_top_k(word, {TRACKED_WORDS_PER_PREFIX}, {TRACKED_WORDS_PER_PREFIX})").alias("top")
    )
    best = F.expr(f"slice(array_sort(transform(top, t -> struct(-t.count AS minus, t.item AS item))), 1, {k})")
    return tops.select("prefix", F.posexplode(best).alias("i", "t")).select(
        "prefix",
        (F.col("i") + 1).cast("int").alias("rank"),
        F.col("t.item").alias("word"),
        (-F.col("t.minus")).cast("bigint").alias("c_estimate"),
    )
