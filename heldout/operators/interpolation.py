"""Linear interpolation of unigram, bigram and trigram estimates (deleted interpolation).

For a continuation (w1, w2, w3):

    P(w3 | w1 w2) = l1 * c(w3) / N + l2 * c(w2 w3) / c(w2 .) + l3 * c(w1 w2 w3) / c(w1 w2 .)

The estimates come from one fold; the weights are fitted to the other fold
by expectation-maximisation: each iteration credits every held-out
occurrence to the three estimates in proportion to their weighted
probabilities and makes the average credit the new weight. An iteration is
one aggregation over the held-out trigrams, returning three numbers.
Held-out trigrams that all three estimates give probability 0 (a third word
never seen in the estimation fold) carry no information about the weights
and are left out of the fit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heldout.functions.text import first_tokens, third_token
from heldout.session import cut_lineage

ITERATIONS = 50
TOLERANCE = 1e-10


def trigram_parts(records: DataFrame) -> DataFrame:
    """(w1, w2, w3) of each record: the first three tokens of its n-gram."""
    prefix = first_tokens(F.col("ngram"), 2)
    return records.select(
        F.substring_index(prefix, " ", 1).alias("w1"),
        F.substring_index(prefix, " ", -1).alias("w2"),
        third_token(F.col("ngram")).alias("w3"),
    )


def level_tables(parts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three estimates of ``parts`` as tables: (w1, w2, w3, p3), (w2, w3, p2), (w3, p1).

    Each level is a grouped count divided by its history's count, joined on
    the history key. Counts are partially aggregated, so a frequent word or
    prefix never gathers its records in one task; N is read as a scalar.
    """
    tri = parts.groupBy("w1", "w2", "w3").agg(F.count(F.lit(1)).alias("c3"))
    hist2 = tri.groupBy("w1", "w2").agg(F.sum("c3").alias("h2"))
    bi = tri.groupBy("w2", "w3").agg(F.sum("c3").alias("c2"))
    hist1 = bi.groupBy("w2").agg(F.sum("c2").alias("h1"))
    uni = tri.groupBy("w3").agg(F.sum("c3").alias("c1"))
    n = parts.count()
    p3 = tri.join(hist2, ["w1", "w2"]).select("w1", "w2", "w3", (F.col("c3") / F.col("h2")).alias("p3"))
    p2 = bi.join(hist1, "w2").select("w2", "w3", (F.col("c2") / F.col("h1")).alias("p2"))
    p1 = uni.select("w3", (F.col("c1") / F.lit(float(max(n, 1)))).alias("p1"))
    return p3, p2, p1


def with_estimates(trigrams: DataFrame, tables: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Attach p1, p2, p3 to (w1, w2, w3) rows; an unseen level gives 0."""
    p3, p2, p1 = tables
    return (
        trigrams.join(p3, ["w1", "w2", "w3"], "left")
        .join(p2, ["w2", "w3"], "left")
        .join(p1, "w3", "left")
        .fillna(0.0, subset=["p1", "p2", "p3"])
    )


def heldout_table(estimation: DataFrame, heldout: DataFrame) -> DataFrame:
    """Held-out occurrences per distinct triple of estimation-fold probabilities: (n, p1, p2, p3).

    The EM update depends on a trigram only through its three probabilities,
    so trigrams sharing them are summed into one row; every iteration then
    reads this smaller table and the fitted weights are unchanged.
    """
    counts = heldout.groupBy("w1", "w2", "w3").agg(F.count(F.lit(1)).alias("n"))
    joined = with_estimates(counts, level_tables(estimation))
    informative = joined.where(F.col("p1") + F.col("p2") + F.col("p3") > 0)
    return informative.groupBy("p1", "p2", "p3").agg(F.sum("n").alias("n")).select("n", "p1", "p2", "p3")


def fit_weights(table: DataFrame, iterations: int = ITERATIONS, tolerance: float = TOLERANCE) -> tuple[float, float, float]:
    """EM weights (l1, l2, l3) over a saved (n, p1, p2, p3) table."""
    weights = (1 / 3, 1 / 3, 1 / 3)
    for _ in range(iterations):
        mix: Column = sum((F.lit(w) * F.col(f"p{i + 1}") for i, w in enumerate(weights)), F.lit(0.0))
        credit = [F.sum(F.col("n") * F.lit(w) * F.col(f"p{i + 1}") / mix).alias(f"e{i + 1}") for i, w in enumerate(weights)]
        row = table.agg(*credit, F.sum("n").alias("total")).first()
        if not row["total"]:
            return weights
        new = tuple(float(row[f"e{i + 1}"]) / float(row["total"]) for i in range(3))
        done = max(abs(a - b) for a, b in zip(new, weights)) < tolerance
        weights = new
        if done:
            break
    return weights


def interpolated_model(folded: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """(prefix, word, ngram, probability, lambda1, lambda2, lambda3) for every distinct kept trigram.

    ``folded`` holds kept records with ``ngram`` and ``fold``. Weights are
    fitted with fold 0 as estimation data and fold 1 as held-out data; the
    scores then use estimates from all records.
    """
    estimation = trigram_parts(folded.where(F.col("fold") == 0))
    heldout = trigram_parts(folded.where(F.col("fold") == 1))
    table = cut_lineage(heldout_table(estimation, heldout), "interpolation-heldout")
    # Every EM iteration reads the table again; keep it cached while fitting.
    table.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        l1, l2, l3 = fit_weights(table, iterations)
    finally:
        table.unpersist()
    parts = cut_lineage(trigram_parts(folded), "interpolation-trigrams")
    trigrams = parts.select("w1", "w2", "w3").distinct()
    scores = with_estimates(trigrams, level_tables(parts))
    return scores.select(
        F.concat_ws(" ", "w1", "w2").alias("prefix"),
        F.col("w3").alias("word"),
        F.concat_ws(" ", "w1", "w2", "w3").alias("ngram"),
        (F.lit(l1) * F.col("p1") + F.lit(l2) * F.col("p2") + F.lit(l3) * F.col("p3")).alias("probability"),
        F.lit(l1).alias("lambda1"),
        F.lit(l2).alias("lambda2"),
        F.lit(l3).alias("lambda3"),
    )
