"""Queries over the fitted model: class tables, diagnostics and per-prefix views.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Models
are fitted from the raw corpus (``ngram_lines`` and ``stop_words``) or from
saved fold counts (``count_lines``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.functions.text import before_first_tab, first_tokens, token_count
from heldout.operators.corpus import DEFAULT_SEED, MIN_TOKENS, fold_of, kept_records, parse_ngram_records
from heldout.operators.estimation import (
    class_table,
    deleted_probability,
    fit,
    pivot_parameters as pivot_long_parameters,
    unpivot_contributions as unpivot,
)
from heldout.operators.interpolation import interpolated_model
from heldout.operators.ranking import (
    rank_all_within_prefix,
    split_prefix_word as split_ngram,
    top_k_continuations as top_k,
    with_prefix_word,
)
from heldout.plans.model import _raw, _stop_words, corpus_fold_counts
from heldout.session import cut_lineage
from heldout.sources.stages import parse_count_lines, parse_param_lines, parse_probability_lines, summed_counts
from heldout.sources.tables import read_table

SEEDS = [42, 43, 44, 45, 46]


def corpus_probabilities(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """(ngram, c0, c1, probability) of every distinct kept n-gram of the raw corpus."""
    return fit(corpus_fold_counts(spark, tables_dir, seed)).probabilities()


def _saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summed_counts(parse_count_lines(read_table(spark, tables_dir, "count_lines")))


def count_of_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(r, nr0, tr01, nr1, tr10) of the raw corpus, one row per r seen in either fold."""
    return class_table(corpus_fold_counts(spark, tables_dir)).select("r", "nr0", "tr01", "nr1", "tr10")


def adjusted_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per frequency class r: its totals, the count deleted estimation assigns, and its ratio to r.

    adjusted_count = (tr01 + tr10) / (nr0 + nr1) is what the model expects an
    n-gram seen r times in each fold to occur in the other; discount =
    adjusted_count / r (null for r = 0) shows how strongly rare n-grams are
    discounted and unseen ones credited.
    """
    classes = count_of_counts(spark, tables_dir)
    adjusted = (F.col("tr01") + F.col("tr10")).cast("double") / (F.col("nr0") + F.col("nr1")).cast("double")
    return classes.select(
        "r", "nr0", "nr1", "tr01", "tr10",
        adjusted.alias("adjusted_count"),
        F.when(F.col("r") > 0, adjusted / F.col("r")).alias("discount"),
    )


def unpivot_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ngram, param, r, contribution), four rows per distinct n-gram of the saved counts."""
    return unpivot(_saved_counts(spark, tables_dir))


def wide_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ngram, c0, c1, nr0, nr1, tr01, tr10, n) from the saved counts."""
    return fit(_saved_counts(spark, tables_dir)).wide()


def deleted_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ngram, c0, c1, probability) from the saved counts."""
    return fit(_saved_counts(spark, tables_dir)).probabilities()


def pivot_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ngram, nr0, nr1, tr01, tr10) from saved long parameter lines, in any order."""
    parsed = parse_param_lines(read_table(spark, tables_dir, "param_lines")).where("valid")
    return pivot_long_parameters(parsed).select("ngram", "nr0", "nr1", "tr01", "tr10")


def model_consistency_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row checking the model's identities, including that flipping every fold leaves P unchanged."""
    model = fit(corpus_fold_counts(spark, tables_dir))
    swapped = fit(model.counts.select("ngram", F.col("c1").alias("c0"), F.col("c0").alias("c1")), materialized=True)
    p = model.probabilities()
    p_swapped = swapped.probabilities().select("ngram", F.col("probability").alias("p_swapped"))
    per_ngram = p.join(p_swapped, "ngram").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("c0").alias("sum_c0"),
        F.sum("c1").alias("sum_c1"),
        F.sum("probability").alias("probability_sum"),
        F.max(F.abs(F.col("probability") - F.col("p_swapped"))).alias("swap_max_diff"),
    )
    c0_sums = model.by_c0.agg(F.sum("nr0").alias("nr0"), F.sum("tr01").alias("tr01")).first()
    c1_sums = model.by_c1.agg(F.sum("nr1").alias("nr1"), F.sum("tr10").alias("tr10")).first()

    def scalar(v) -> F.Column:
        return F.lit(int(v or 0)).cast("bigint")

    zero = F.lit(0).cast("bigint")
    return per_ngram.select(
        F.lit(model.n).cast("bigint").alias("n"),
        F.col("n_distinct").cast("bigint"),
        F.coalesce("sum_c0", zero).alias("sum_c0"),
        F.coalesce("sum_c1", zero).alias("sum_c1"),
        scalar(c0_sums["nr0"]).alias("sum_nr0"),
        scalar(c1_sums["nr1"]).alias("sum_nr1"),
        scalar(c0_sums["tr01"]).alias("sum_tr01"),
        scalar(c1_sums["tr10"]).alias("sum_tr10"),
        F.coalesce("probability_sum", F.lit(0.0)).alias("probability_sum"),
        F.coalesce("swap_max_diff", F.lit(0.0)).alias("swap_max_diff"),
    )


def kept_ngram_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, ngram) of every kept raw record."""
    return kept_records(parse_ngram_records(_raw(spark, tables_dir)), _stop_words(spark, tables_dir))


def fold_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows (fold 0, fold 1): records, distinct n-grams and n-grams seen only in that fold."""
    counts = corpus_fold_counts(spark, tables_dir)
    sums = counts.agg(
        F.sum("c0").alias("r0"), F.sum("c1").alias("r1"),
        F.count_if(F.col("c0") > 0).alias("d0"), F.count_if(F.col("c1") > 0).alias("d1"),
        F.count_if((F.col("c0") > 0) & (F.col("c1") == 0)).alias("o0"),
        F.count_if((F.col("c1") > 0) & (F.col("c0") == 0)).alias("o1"),
    )
    rows = sums.select(F.expr("stack(2, 0, r0, d0, o0, 1, r1, d1, o1) AS (fold, n_records, n_distinct, n_only)"))
    zero = F.lit(0).cast("bigint")
    return rows.select(
        F.col("fold").cast("int"),
        F.coalesce("n_records", zero).alias("n_records"),
        F.coalesce("n_distinct", zero).alias("n_distinct"),
        F.coalesce("n_only", zero).alias("n_only"),
    )


def ngram_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ngram, c): kept records of each distinct kept n-gram, folds ignored."""
    return kept_ngram_records(spark, tables_dir).groupBy("ngram").agg(F.count(F.lit(1)).alias("c"))


def frequency_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(c, n_ngrams): how many distinct kept n-grams occur exactly c times."""
    return ngram_occurrences(spark, tables_dir).groupBy("c").agg(F.count(F.lit(1)).alias("n_ngrams"))


def top_ngrams_by_count(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent kept n-grams: (rank, ngram, c).

    ``orderBy().limit()`` keeps a top-k per partition before merging, so no
    task sees more than ``k`` rows per input partition.
    """
    top = ngram_occurrences(spark, tables_dir).orderBy(F.col("c").desc(), F.col("ngram").asc()).limit(k)
    w = Window.orderBy(F.col("c").desc(), F.col("ngram").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ngram", "c")


def seed_stability(spark: SparkSession, tables_dir: str, seeds: list[int] = SEEDS) -> DataFrame:
    """(ngram, p_min, p_max, p_mean) of each n-gram's probability over several fold seeds.

    All seeds are counted in one scan and one shuffle; each seed then gets
    its own (small, size-checked) class tables.
    """
    records = kept_ngram_records(spark, tables_dir)
    folds = [fold_of(F.col("record_id"), s).alias(f"f{s}") for s in seeds]
    aggs = []
    for s in seeds:
        aggs += [F.count_if(F.col(f"f{s}") == 0).alias(f"c0_{s}"), F.count_if(F.col(f"f{s}") == 1).alias(f"c1_{s}")]
    counts = cut_lineage(records.select("ngram", *folds).groupBy("ngram").agg(*aggs))
    wide = counts
    for s in seeds:
        model = fit(counts.select("ngram", F.col(f"c0_{s}").alias("c0"), F.col(f"c1_{s}").alias("c1")), materialized=True)
        by_c0 = model.by_c0.select(F.col("c0").alias(f"c0_{s}"), F.col("nr0").alias(f"nr0_{s}"), F.col("tr01").alias(f"tr01_{s}"))
        by_c1 = model.by_c1.select(F.col("c1").alias(f"c1_{s}"), F.col("nr1").alias(f"nr1_{s}"), F.col("tr10").alias(f"tr10_{s}"))
        if model.broadcast:
            by_c0, by_c1 = F.broadcast(by_c0), F.broadcast(by_c1)
        p_s = deleted_probability(f"tr01_{s}", f"tr10_{s}", f"nr0_{s}", f"nr1_{s}", "_n")
        wide = (
            wide.join(by_c0, f"c0_{s}")
            .join(by_c1, f"c1_{s}")
            .withColumn("_n", F.lit(model.n))
            .withColumn(f"p_{s}", p_s)
        )
    ps = [F.col(f"p_{s}") for s in seeds]
    return wide.select(
        "ngram",
        F.least(*ps).alias("p_min"),
        F.greatest(*ps).alias("p_max"),
        (sum(ps[1:], ps[0]) / F.lit(float(len(seeds)))).alias("p_mean"),
    )


def model_cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, cross_entropy, perplexity): mean -ln P over kept records, and e to that power."""
    model = fit(corpus_fold_counts(spark, tables_dir))
    p = model.probabilities()
    total = p.agg(F.sum((F.col("c0") + F.col("c1")).cast("double") * -F.ln("probability")).alias("nll"))
    ce = F.when(F.lit(model.n) > 0, F.col("nll") / F.lit(float(max(model.n, 1))))
    return total.select(
        F.lit(model.n).cast("bigint").alias("n"),
        ce.alias("cross_entropy"),
        F.exp(ce).alias("perplexity"),
    )


def interpolated_trigram_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated next-word probabilities with weights fitted on the held-out fold.

    Returns (prefix, word, ngram, probability, lambda1, lambda2, lambda3), one
    row per distinct trigram (first three tokens) of the kept records.
    """
    records = kept_ngram_records(spark, tables_dir)
    return interpolated_model(records.withColumn("fold", fold_of(F.col("record_id"))))


def top_k_continuations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(prefix, rank, word, ngram, probability): the ``k`` likeliest words after every prefix."""
    return top_k(corpus_probabilities(spark, tables_dir), k)


def conditional_next_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(prefix, ngram, probability, conditional): P normalised to sum to one within each prefix.

    Prefix totals are a partial aggregation (safe for a prefix with a large
    share of the n-grams). They are saved before they are joined back, so
    adaptive execution can split such a prefix.
    """
    p = with_prefix_word(corpus_probabilities(spark, tables_dir).select("ngram", "probability"))
    totals = p.groupBy("prefix").agg(F.sum("probability").alias("_mass"))
    return p.join(cut_lineage(totals, "prefix-totals"), "prefix").select(
        "prefix", "ngram", "probability", (F.col("probability") / F.col("_mass")).alias("conditional")
    )


def prefix_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prefix: continuations, records, probability mass, best probability and top word."""
    p = with_prefix_word(corpus_probabilities(spark, tables_dir))
    return p.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("n_continuations"),
        F.sum(F.col("c0") + F.col("c1")).alias("n_records"),
        F.sum("probability").alias("probability_mass"),
        F.max("probability").alias("max_probability"),
        F.min_by("word", F.struct((-F.col("probability")).alias("p"), F.col("ngram"))).alias("top_word"),
    )


def _usable_saved_probabilities(spark: SparkSession, tables_dir: str, table: str = "probability_lines") -> DataFrame:
    parsed = parse_probability_lines(read_table(spark, tables_dir, table))
    finite = ~F.isnan("probability") & (F.abs("probability") != F.lit(math.inf))
    return parsed.where(F.col("valid") & finite & (token_count(F.col("ngram")) >= MIN_TOKENS)).select(
        "ngram", "probability"
    )


def top_continuations_from_saved(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` words per prefix straight from a saved probability file; repeats are candidates."""
    return top_k(_usable_saved_probabilities(spark, tables_dir), k)


def report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-grams that only one of two saved reports has, or whose rank or probability differs between them.

    Returns (ngram, prefix, old_rank, new_rank, old_probability,
    new_probability), null where a report lacks the n-gram. An n-gram on
    several lines of a report has the largest of their probabilities.
    """
    def ranked(table: str, age: str) -> DataFrame:
        lines = _usable_saved_probabilities(spark, tables_dir, table)
        once = lines.groupBy("ngram").agg((F.max("probability") + 0.0).alias("probability"))  # -0.0 becomes 0.0
        ranks = rank_all_within_prefix(once.withColumn("prefix", first_tokens(F.col("ngram"), 2)))
        return ranks.select("ngram", F.col("rank").cast("bigint").alias(f"{age}_rank"), F.col("probability").alias(f"{age}_probability"))

    both = ranked("probability_lines_previous", "old").join(ranked("probability_lines", "new"), "ngram", "full")
    same = F.col("old_rank").eqNullSafe(F.col("new_rank")) & F.col("old_probability").eqNullSafe(F.col("new_probability"))
    return both.where(~same).select(
        "ngram", first_tokens(F.col("ngram"), 2).alias("prefix"), "old_rank", "new_rank", "old_probability", "new_probability")


def split_prefix_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(ngram, prefix, word) for each saved probability line that has a tab."""
    lines = read_table(spark, tables_dir, "probability_lines").where(F.col("value").contains("\t"))
    return split_ngram(lines.select(before_first_tab("value").alias("ngram")))
