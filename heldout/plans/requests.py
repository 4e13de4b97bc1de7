"""Next-word requests answered against the trigram model.

A request names a two-word prefix and how many continuations it wants
(``k``, 5 when null). Rows sharing a request id are re-logged copies and
count once. A prefix matches a model prefix only when exactly equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.text import first_tokens, format_12
from heldout.operators.ranking import (
    DEFAULT_K,
    rank_all_within_prefix,
    rank_within_prefix,
    with_position,
    with_prefix_word,
)
from heldout.plans.analysis import corpus_probabilities, kept_ngram_records
from heldout.session import cut_lineage
from heldout.sources.tables import read_table

# Up to this many ranks per prefix, a window with a per-task limit ranks the
# continuations; beyond it every continuation is ranked through a global sort.
WINDOW_RANK_LIMIT = 1_000

REASON_NULL_PREFIX = "null_prefix"
REASON_NO_K = "no_k"
REASON_UNSEEN_PREFIX = "unseen_prefix"


def distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request id, with ``wanted`` = k, or 5 when k is null."""
    requests = read_table(spark, tables_dir, "prefix_requests").dropDuplicates(["request_id"])
    return requests.withColumn("wanted", F.coalesce(F.col("k"), F.lit(DEFAULT_K)))


def model_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct prefixes of the kept n-grams; neither counts nor probabilities are needed to know them."""
    return kept_ngram_records(spark, tables_dir).select(first_tokens(F.col("ngram"), 2).alias("prefix")).distinct()


def answer_requests(requests: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Join requests to the ranked continuations of their prefix, up to each request's ``wanted``.

    Ranks are only needed up to the largest ``wanted`` of any request, a
    scalar read from the requests. Up to ``WINDOW_RANK_LIMIT`` the ranking
    keeps that many rows per prefix in each task before shuffling; beyond it
    every continuation is ranked through a range-partitioned sort, so no
    prefix is gathered in one task. Only prefixes that somebody asked for are
    ranked. They and the ranks are saved before they are joined, so adaptive
    execution can split a prefix that many n-grams or requests share.
    """
    largest = requests.agg(F.max("wanted")).first()[0]
    ranked_limit = max(int(largest or 0), 0)
    asked = requests.where(F.col("prefix").isNotNull() & (F.col("wanted") > 0)).select(
        "request_id", "prefix", "wanted"
    )
    prefixes = cut_lineage(asked.select("prefix").distinct(), "asked-prefixes")
    continuations = with_prefix_word(probabilities.select("ngram", "probability")).join(prefixes, "prefix", "left_semi")
    if ranked_limit <= WINDOW_RANK_LIMIT:
        ranked = rank_within_prefix(continuations, ranked_limit)
    else:
        ranked = rank_all_within_prefix(continuations)
    return asked.join(cut_lineage(ranked, "ranked-continuations"), "prefix").where(F.col("rank") <= F.col("wanted")).select(
        "request_id", "prefix", F.col("rank").cast("int"), "word", "ngram", "probability"
    )


def predict_next_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, prefix, rank, word, ngram, probability) for every answerable request."""
    return answer_requests(distinct_requests(spark, tables_dir), corpus_probabilities(spark, tables_dir))


def _with_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    # saved, so adaptive execution can split the requests of a popular prefix
    seen = cut_lineage(model_prefixes(spark, tables_dir), "model-prefixes").withColumn("_seen", F.lit(True))
    requests = distinct_requests(spark, tables_dir).join(seen, "prefix", "left")
    reason = (
        F.when(F.col("prefix").isNull(), F.lit(REASON_NULL_PREFIX))
        .when(F.col("k").isNotNull() & (F.col("k") <= 0), F.lit(REASON_NO_K))
        .when(F.col("_seen").isNull(), F.lit(REASON_UNSEEN_PREFIX))
    )
    return requests.withColumn("reason", reason)


def unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, prefix, reason) for requests that get no answer, by the first failed check."""
    return _with_reason(spark, tables_dir).where(F.col("reason").isNotNull()).select("request_id", "prefix", "reason")


def request_coverage_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(client, n_requests, n_answered, answered_share); null clients form their own group."""
    return (
        _with_reason(spark, tables_dir)
        .groupBy("client")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("reason").isNull()).alias("n_answered"))
        .withColumn("answered_share", F.col("n_answered") / F.col("n_requests"))
    )


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(micros_per_day)).cast("int"))


def request_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, prefix, n_requests, n_clients): daily demand per requested prefix."""
    requests = distinct_requests(spark, tables_dir).withColumn("day", utc_date(F.col("requested_at")))
    return requests.groupBy("day", "prefix").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("client").alias("n_clients")
    )


def next_word_report_for_prefixes(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """(line, position): the ``k`` best continuations of each distinct requested prefix.

    A line is ``w1 w2 w3 TAB probability with 12 decimals``, ordered by prefix
    then rank over the whole report.
    """
    prefixes = read_table(spark, tables_dir, "prefix_requests").where(F.col("prefix").isNotNull()).select("prefix").distinct()
    continuations = with_prefix_word(corpus_probabilities(spark, tables_dir).select("ngram", "probability"))
    asked = continuations.join(cut_lineage(prefixes, "asked-prefixes"), "prefix", "left_semi")
    rows = rank_within_prefix(asked, k).select(
        "prefix",
        "rank",
        F.concat_ws("\t", first_tokens(F.col("ngram"), 3), format_12(F.col("probability"))).alias("line"),
    )
    return with_position(rows, [F.col("prefix").asc(), F.col("rank").asc()]).select("line", "position")


def _followed(ways: DataFrame, further: DataFrame) -> DataFrame:
    """Each way of ``ways`` prolonged by the one of ``further`` that begins where it ends."""
    # A way that has ended gets a key that no prefix has, and one of its own, so that they don't all meet in one task.
    end = F.coalesce("last", F.concat("prefix", F.lit("  ")))
    onward = further.select(F.col("prefix").alias("_from"), F.col("added").alias("_added"), F.col("n").alias("_n"), F.col("last").alias("_last"))
    return ways.join(onward, end == F.col("_from"), "left").select(
        "prefix", F.concat("added", F.coalesce("_added", F.lit(""))).alias("added"), (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"),
        F.col("_last").alias("last"))


def phrase_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(prefix, phrase, n_added): each requested start with up to ten likeliest next words added, one after the other.

    Ways of two and of four words are made for all prefixes by joining shorter
    ways, so ten words take five joins.
    """
    continuations = with_prefix_word(corpus_probabilities(spark, tables_dir).select("ngram", "probability"))
    best = continuations.groupBy("prefix").agg(F.min_by("word", F.struct((-F.col("probability")).alias("p"), F.col("ngram"))).alias("word"))
    one = cut_lineage(best.select("prefix", F.concat(F.lit(" "), "word").alias("added"), F.lit(1).alias("n"),
                                  F.concat_ws(" ", F.substring_index("prefix", " ", -1), "word").alias("last")), "ways-1")
    two = cut_lineage(_followed(one, one), "ways-2")
    four = cut_lineage(_followed(two, two), "ways-4")
    starts = read_table(spark, tables_dir, "prefix_requests").where(F.col("prefix").isNotNull()).select("prefix").distinct()
    ways = _followed(_followed(two.join(starts, "prefix", "left_semi"), four), four)
    return ways.select("prefix", F.concat("prefix", "added").alias("phrase"), F.col("n").alias("n_added"))
