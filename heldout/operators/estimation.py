"""Deleted (two-way held-out) estimation of n-gram probabilities.

With c0, c1 the counts of an n-gram in the two folds and N all kept records:

    Nr0[r]  = n-grams with c0 = r        Tr01[r] = their summed c1
    Nr1[r]  = n-grams with c1 = r        Tr10[r] = their summed c0
    P(g)    = (Tr01[c0] + Tr10[c1]) / (N * (Nr0[c0] + Nr1[c1]))

Plan: the per-n-gram counts are the only large table. They are reduced once
to a joint histogram (c0, c1, k), from which both class tables and N follow.
A class table has at most about sqrt(2N) rows (m distinct positive counts
need m(m+1)/2 records), and its actual size is checked before it is
broadcast; beyond the limit the tables are saved and joined by a shuffle, in
which adaptive execution can split the crowded classes 0 and 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.session import cut_lineage

# Class tables up to this many rows are broadcast to the count rows.
BROADCAST_CLASS_ROWS = 2_000_000

# Holds sums of BIGINT counts.
WIDE = "decimal(38,0)"

PARAMS = ["NR0", "NR1", "TR01", "TR10"]


def fold_counts(folded: DataFrame) -> DataFrame:
    """Per distinct n-gram, its records in fold 0 and fold 1: (ngram, c0, c1).

    Partial aggregation runs before the shuffle, so a very frequent n-gram
    collapses to one row per map task.
    """
    return folded.groupBy("ngram").agg(
        F.count_if(F.col("fold") == 0).alias("c0"),
        F.count_if(F.col("fold") == 1).alias("c1"),
    )


def joint_histogram(counts: DataFrame) -> DataFrame:
    """How many n-grams share each (c0, c1): (c0, c1, k)."""
    return counts.groupBy("c0", "c1").agg(F.count(F.lit(1)).alias("k"))


def class_totals(hist: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Class tables from the joint histogram: (c0, nr0, tr01) and (c1, nr1, tr10).

    Summed counts are decimals, since counts that fit a BIGINT can add up to more.
    """
    by_c0 = hist.groupBy("c0").agg(
        F.sum("k").alias("nr0"), F.sum(F.col("c1").cast(WIDE) * F.col("k")).alias("tr01")
    )
    by_c1 = hist.groupBy("c1").agg(
        F.sum("k").alias("nr1"), F.sum(F.col("c0").cast(WIDE) * F.col("k")).alias("tr10")
    )
    return by_c0, by_c1


def class_table(counts: DataFrame) -> DataFrame:
    """The frequency-class table (r, nr0, tr01, nr1, tr10), one row per r seen in either fold."""
    by_c0, by_c1 = class_totals(joint_histogram(counts))
    return (
        by_c0.withColumnRenamed("c0", "r")
        .join(by_c1.withColumnRenamed("c1", "r"), "r", "full")
        .select(
            "r",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["nr0", "tr01", "nr1", "tr10"]],
        )
    )


def deleted_probability(tr01, tr10, nr0, nr1, n):
    """P = (tr01 + tr10) / (N * (nr0 + nr1)), the denominator formed in DOUBLE; null if it is 0."""
    num = (F.col(tr01).cast(WIDE) + F.col(tr10).cast(WIDE)).cast("double")
    den = F.col(n).cast("double") * (F.col(nr0) + F.col(nr1)).cast("double")
    return F.when(den != 0, num / den)


@dataclass
class DeletedEstimate:
    """A fitted model: materialised counts, their class tables and the corpus total."""

    counts: DataFrame
    by_c0: DataFrame
    by_c1: DataFrame
    n: int
    broadcast: bool

    def _with_classes(self) -> DataFrame:
        """The counts with the class totals of each n-gram, tr01 and tr10 as decimals."""
        by_c0 = F.broadcast(self.by_c0) if self.broadcast else self.by_c0
        by_c1 = F.broadcast(self.by_c1) if self.broadcast else self.by_c1
        return self.counts.join(by_c0, "c0").join(by_c1, "c1")

    def wide(self) -> DataFrame:
        """(ngram, c0, c1, nr0, nr1, tr01, tr10, n): each n-gram with its class totals, all BIGINT."""
        return self._with_classes().select(
            "ngram", "c0", "c1", "nr0", "nr1", F.col("tr01").cast("bigint"), F.col("tr10").cast("bigint"),
            F.lit(self.n).cast("bigint").alias("n"),
        )

    def probabilities(self) -> DataFrame:
        """(ngram, c0, c1, probability), one row per distinct n-gram."""
        return self._with_classes().withColumn("n", F.lit(float(self.n))).select(
            "ngram", "c0", "c1",
            deleted_probability("tr01", "tr10", "nr0", "nr1", "n").alias("probability"),
        )

    def long_parameters(self) -> DataFrame:
        """(ngram, param, value): four rows per n-gram, tagged NR0, NR1, TR01, TR10; values are decimals."""
        tagged = ", ".join(f"'{tag}', CAST({tag} AS {WIDE})" for tag in PARAMS)
        return self._with_classes().select("ngram", F.expr(f"stack(4, {tagged}) AS (param, value)"))


def fit(counts: DataFrame, materialized: bool = False, broadcast_rows: int = BROADCAST_CLASS_ROWS) -> DeletedEstimate:
    """Fit the class tables and N to per-n-gram fold counts (ngram, c0, c1).

    Unless ``materialized`` says the counts already come from saved files,
    they are written to the shared folder first, so the size check and the
    final join read them instead of re-running the count. The joint
    histogram is written too: it is tiny, and reading it spares the class
    tables and the size check a scan of the counts each.
    """
    if not materialized:
        counts = cut_lineage(counts, "fold-counts")
    hist = cut_lineage(joint_histogram(counts), "joint-histogram")
    row = hist.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum((F.col("c0").cast(WIDE) + F.col("c1")) * F.col("k")), F.lit(0)).alias("n"),
    ).first()
    by_c0, by_c1 = class_totals(hist)
    # Each class table has at most as many rows as the joint histogram, and usually far fewer.
    small = row["rows"] <= broadcast_rows
    if not small:
        # Saved tables, unlike aggregates, leave adaptive execution free to split the common classes.
        by_c0, by_c1 = cut_lineage(by_c0, "classes-0"), cut_lineage(by_c1, "classes-1")
        small = max(by_c0.count(), by_c1.count()) <= broadcast_rows
    return DeletedEstimate(counts, by_c0, by_c1, int(row["n"]), small)


def unpivot_contributions(counts: DataFrame) -> DataFrame:
    """Each n-gram's four contributions to the class totals: (ngram, param, r, contribution)."""
    return counts.select(
        "ngram",
        F.expr(
            "stack(4, 'NR0', c0, CAST(1 AS BIGINT), 'NR1', c1, CAST(1 AS BIGINT), "
            "'TR01', c0, c1, 'TR10', c1, c0) AS (param, r, contribution)"
        ),
    )


def pivot_parameters(params: DataFrame) -> DataFrame:
    """Long (ngram, param, param_value) rows to one row per n-gram of nr0, nr1, tr01, tr10.

    Each parameter is the largest value tagged exactly with its name, 0 when
    none; other tags add nothing. Conditional aggregation is one pass with
    partial aggregation, whatever order the lines arrive in.
    """
    aggs = [
        F.coalesce(F.max(F.when(F.col("param") == tag, F.col("param_value"))), F.lit(0)).cast("bigint").alias(tag.lower())
        for tag in PARAMS
    ]
    return params.groupBy("ngram").agg(*aggs)
