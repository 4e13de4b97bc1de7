"""How well the model predicts text it was not built from, and which stop list suits it.

Scores depend on an n-gram only through its few counts, so the corpus is
reduced to a histogram of those counts in one scan and one shuffle; everything
after that is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.text import first_tokens, long_ngram_tokens, md5_bucket
from heldout.operators.corpus import DEFAULT_SEED, filter_min_tokens, fold_of, kept_records, parse_ngram_records, with_stop_flag
from heldout.operators.estimation import WIDE, class_totals, fit, joint_histogram
from heldout.operators.ranking import rank_all_within_prefix, with_prefix_word
from heldout.plans.model import _raw, _stop_words
from heldout.session import cut_lineage
from heldout.sources.tables import read_table

TEST_BUCKETS = 10


def next_word_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: how often the true third word of a tenth of all records is ranked first, or in the first five.

    The tenth is chosen by record id, and the model is built from the other
    records. A record whose three tokens the model lacks has no rank and adds 0
    to the mean reciprocal rank.
    """
    records = kept_records(parse_ngram_records(_raw(spark, tables_dir)), _stop_words(spark, tables_dir))
    test = md5_bucket(F.concat(F.lit("test:"), F.col("record_id")), TEST_BUCKETS) == 0
    fold = fold_of(F.col("record_id"))
    counts = cut_lineage(records.groupBy("ngram").agg(
        F.count_if(~test & (fold == 0)).alias("c0"), F.count_if(~test & (fold == 1)).alias("c1"), F.count_if(test).alias("asked")), "split-counts")
    model = fit(counts.where("c0 + c1 > 0").select("ngram", "c0", "c1"), materialized=True)
    asked = counts.where("asked > 0").groupBy(first_tokens(F.col("ngram"), 3).alias("trigram")).agg(F.sum("asked").alias("n"))
    asked = cut_lineage(asked.withColumn("prefix", first_tokens(F.col("trigram"), 2)), "predictions")
    # Only prefixes that are asked for are ranked.
    continuations = with_prefix_word(model.probabilities().select("ngram", "probability"))
    ranked = cut_lineage(rank_all_within_prefix(continuations.join(asked.select("prefix").distinct(), "prefix", "left_semi")), "ranks")
    best = ranked.groupBy(first_tokens(F.col("ngram"), 3).alias("trigram")).agg(F.min("rank").alias("rank"))
    known = ranked.select("prefix", F.lit(True).alias("known")).distinct()
    found = asked.join(cut_lineage(best, "best-ranks"), "trigram", "left").join(cut_lineage(known, "known-prefixes"), "prefix", "left")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    sums = found.agg(total(F.lit(True)).alias("n_test"), total(F.col("known")).alias("n_known_prefix"), total(F.col("rank") == 1).alias("n_top1"),
                     total(F.col("rank") <= 5).alias("n_top5"), F.coalesce(F.sum(F.col("n") / F.col("rank")), F.lit(0.0)).alias("_reciprocal"))
    share = lambda c: F.when(F.col("n_test") > 0, F.col(c) / F.col("n_test"))
    return sums.select("n_test", "n_known_prefix", "n_top1", "n_top5", share("n_top1").alias("top1_share"), share("n_top5").alias("top5_share"),
                       share("_reciprocal").alias("mean_reciprocal_rank"))


def _with_deleted_score(hist: DataFrame) -> DataFrame:
    """Add ``score`` = (tr01 + tr10) / (nr0 + nr1) to a histogram with columns c0, c1 and k."""
    by_c0, by_c1 = class_totals(hist)
    score = (F.col("tr01") + F.col("tr10")).cast("double") / (F.col("nr0") + F.col("nr1")).cast("double")
    return hist.join(by_c0, "c0").join(by_c1, "c1").select(*hist.columns, score.alias("score"))


def held_out_cross_entropy(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """(method, n_records, cross_entropy) of fold-1 records under estimates from fold 0 alone.

    Fold 0 is halved once more. ``add_one`` scores an n-gram by its fold-0 count
    plus one, ``deleted`` by deleted estimation between the two halves; each
    method's scores are scaled to sum to one over all n-grams.
    """
    records = kept_records(parse_ngram_records(_raw(spark, tables_dir)), _stop_words(spark, tables_dir))
    part = md5_bucket(F.concat(F.lit(f"{seed}:"), F.col("record_id")), 4)  # 0 and 2: the halves of fold 0
    counts = records.withColumn("part", part).groupBy("ngram").agg(
        F.count_if(F.col("part") == 0).alias("c0"), F.count_if(F.col("part") == 2).alias("c1"), F.count_if(F.col("part") % 2 == 1).alias("held_out"))
    hist = cut_lineage(counts.groupBy("c0", "c1").agg(F.count(F.lit(1)).alias("k"), F.sum("held_out").alias("held_out")), "split-histogram")
    methods = {"add_one": hist.withColumn("score", (F.col("c0") + F.col("c1") + 1).cast("double")), "deleted": _with_deleted_score(hist)}

    def row(name: str, scored: DataFrame) -> DataFrame:
        sums = scored.agg(
            F.sum("held_out").alias("n"), F.sum(F.col("k") * F.col("score")).alias("mass"),
            F.sum(F.when(F.col("score") > 0, F.col("held_out") * F.ln("score"))).alias("logs"),
            F.count_if((F.col("score") == 0) & (F.col("held_out") > 0)).alias("impossible"))
        entropy = F.when(F.col("impossible") > 0, F.lit(float("inf"))).when(F.col("n") > 0, F.ln("mass") - F.col("logs") / F.col("n"))
        return sums.select(F.lit(name).alias("method"), F.coalesce("n", F.lit(0)).alias("n_records"), entropy.alias("cross_entropy"))

    return reduce(DataFrame.unionByName, [row(*m) for m in methods.items()])


def stop_list_comparison(spark: SparkSession, tables_dir: str, lists: tuple[str, ...] = ("stop_words", "stop_words_alt")) -> DataFrame:
    """(list_name, n_input, n_kept, kept_share, cross_entropy): the model of one corpus under each stop list.

    Whether a list keeps an n-gram depends on the n-gram alone, so all lists
    share one count of the corpus.
    """
    raw = _raw(spark, tables_dir)
    records = filter_min_tokens(parse_ngram_records(raw))
    fold = fold_of(F.col("record_id"))
    counts = cut_lineage(records.groupBy("ngram").agg(F.count_if(fold == 0).alias("c0"), F.count_if(fold == 1).alias("c1")), "all-counts")
    n_input = raw.count()

    def row(name: str) -> DataFrame:
        flagged = with_stop_flag(counts, read_table(spark, tables_dir, name), long_ngram_tokens(F.col("ngram")), "_stop")
        scored = _with_deleted_score(cut_lineage(joint_histogram(flagged.where(~F.col("_stop"))), "list-histogram"))
        times = (F.col("c0") + F.col("c1")).cast(WIDE) * F.col("k")
        sums = scored.agg(F.coalesce(F.sum(times), F.lit(0)).cast("bigint").alias("n_kept"), F.sum(times.cast("double") * F.ln("score")).alias("logs"))
        return sums.select(
            F.lit(name).alias("list_name"), F.lit(n_input).cast("bigint").alias("n_input"), "n_kept",
            F.when(F.lit(n_input > 0), F.col("n_kept") / F.lit(max(n_input, 1))).alias("kept_share"),
            F.when(F.col("n_kept") > 0, F.ln(F.col("n_kept").cast("double")) - F.col("logs") / F.col("n_kept")).alias("cross_entropy"))

    return reduce(DataFrame.unionByName, map(row, lists))
