"""How often phrases were printed, from the year and match count of each raw record.

Records are ``ngram TAB year TAB match_count TAB ...``. Rows that share a shard
and a key are one line delivered again, and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heldout.functions.text import bigint_digits
from heldout.operators.corpus import filter_stop_words
from heldout.operators.estimation import WIDE
from heldout.operators.ranking import with_prefix_word
from heldout.plans.model import _raw, _stop_words
from heldout.session import cut_lineage, output_folder


def printed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(value, ngram, year, matches)`` of each kept n-gram's lines, each once; year or matches are null where bad."""
    fields = F.split(F.col("value"), "\t", -1)
    lines = _raw(spark, tables_dir).select(
        "shard", "key", "value", F.get(fields, 0).alias("ngram"), bigint_digits(F.get(fields, 1)).alias("year"), bigint_digits(F.get(fields, 2)).alias("matches"))
    return filter_stop_words(lines, _stop_words(spark, tables_dir)).dropDuplicates(["shard", "key"])


def _share(part: str, whole: str) -> F.Column:
    return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole).cast("double"))


def yearly_ngram_usage(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(ngram, year, n_occurrences, year_share): how often each n-gram was printed in each year.

    Lines with a missing or bad year or match count are quarantined under ``out_dir``.
    """
    out = output_folder(spark, out_dir, "yearly-usage")
    lines = cut_lineage(printed_counts(spark, tables_dir), "printed-counts")
    usable = F.col("year").isNotNull() & F.col("matches").isNotNull()
    lines.where(~usable).select("value").write.mode("errorifexists").parquet(f"{out}/quarantine")
    counts = lines.where(usable).groupBy("ngram", "year").agg(F.sum(F.col("matches").cast("decimal(20,0)")).cast(WIDE).alias("n_occurrences"))
    counts = cut_lineage(counts, "yearly-counts")
    years = cut_lineage(counts.groupBy("year").agg(F.sum("n_occurrences").alias("_year")), "year-totals")
    return counts.join(years, "year").select("ngram", "year", "n_occurrences", _share("n_occurrences", "_year").alias("year_share"))


def next_words_by_decade(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(prefix, decade, rank, word, n_occurrences, share): the ``k`` most printed next words of each decade."""
    lines = with_prefix_word(printed_counts(spark, tables_dir).where("year IS NOT NULL AND matches IS NOT NULL"))
    decade = (F.col("year") - F.col("year") % 10).alias("decade")
    counts = cut_lineage(lines.groupBy("prefix", decade, "word").agg(
        F.sum(F.col("matches").cast("decimal(20,0)")).cast(WIDE).alias("n_occurrences")), "decade-counts")
    totals = counts.groupBy("prefix", "decade").agg(F.sum("n_occurrences").alias("_all"))
    place = F.row_number().over(Window.partitionBy("prefix", "decade").orderBy(F.desc("n_occurrences"), "word"))
    top = counts.withColumn("rank", place).where(F.col("rank") <= k)
    return top.join(totals, ["prefix", "decade"]).select("prefix", "decade", "rank", "word", "n_occurrences", _share("n_occurrences", "_all").alias("share"))
