"""Ordering, global positions and per-prefix ranking of continuations.

A continuation is an n-gram of at least three tokens, keyed by its two-word
prefix; its word is the third token. Ranking within a prefix is by
probability descending, then n-gram ascending (byte order), so ranks have no
ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heldout.functions.text import first_tokens, format_12, space_tokens, third_token
from heldout.session import cut_lineage, fresh_folder

DEFAULT_K = 5


def with_prefix_word(df: DataFrame, ngram: str = "ngram") -> DataFrame:
    """Add prefix (first two tokens) and word (third token); for n-grams of >= 3 tokens."""
    return df.withColumn("prefix", first_tokens(F.col(ngram), 2)).withColumn("word", third_token(F.col(ngram)))


def split_prefix_word(df: DataFrame, ngram: str = "ngram") -> DataFrame:
    """Prefix and word of any n-gram: prefix null below two tokens, word null below three."""
    t = space_tokens(F.col(ngram))
    return df.select(
        F.col(ngram).alias("ngram"),
        F.when(F.size(t) >= 2, F.concat_ws(" ", F.get(t, 0), F.get(t, 1))).alias("prefix"),
        F.get(t, 2).alias("word"),
    )


def report_order(prefix: str = "prefix", probability: str = "probability", tiebreak: str = "ngram") -> list[Column]:
    """Report order: prefix ascending, probability descending (NaN first), then tiebreak."""
    return [F.col(prefix).asc(), F.col(probability).desc(), F.col(tiebreak).asc()]


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of each row in a total order, without a single-task window.

    The frame is range-partitioned, sorted in parallel and written as a
    Parquet table in the shared folder: part file ``i`` holds the ``i``-th
    range, in order. A row's place is the number of rows in earlier files
    (a table with one row per file) plus its row index inside its file.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "ordered")
    df.orderBy(*order).write.parquet(path)
    ordered = spark.read.schema(df.schema).parquet(path).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    files = ordered.groupBy("_file").agg(F.count(F.lit(1)).alias("_size")).select(
        "_file",
        "_size",
        F.regexp_extract("_file", r"^part-(\d+)", 1).cast("bigint").alias("_part"),
        F.regexp_extract("_file", r"-c(\d+)", 1).cast("bigint").alias("_chunk"),
    )
    before = Window.orderBy("_part", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per written file: a bounded broadcast. Saved, so the rows are counted once, however often the result is read.
    offsets = cut_lineage(offsets, "file-offsets")
    return (
        ordered.join(F.broadcast(offsets), "_file")
        .withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("bigint"))
        .drop("_file", "_row", "_offset")
    )


def rank_within_prefix(df: DataFrame, limit: int | None = None, rank: str = "rank") -> DataFrame:
    """Add ``rank`` within each prefix by probability descending, then n-gram ascending.

    With a ``limit``, Spark keeps at most ``limit`` rows per prefix in each
    map task before the shuffle, so a prefix holding a large share of all
    n-grams sends only ``limit`` rows per task to its reducer. Without one,
    each prefix is ranked in a single task; use ``rank_all_within_prefix``
    to rank without a limit at scale.
    """
    w = Window.partitionBy("prefix").orderBy(F.col("probability").desc(), F.col("ngram").asc())
    ranked = df.withColumn(rank, F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col(rank) <= limit)
    return ranked


def rank_all_within_prefix(df: DataFrame, rank: str = "rank") -> DataFrame:
    """Rank every row within its prefix, with no limit, without gathering a prefix in one task.

    Rows get their place in the global (prefix, probability desc, ngram)
    order from a range-partitioned sort, which splits a crowded prefix over
    many tasks; the rank is that place minus the prefix's first place, a
    partially aggregated minimum, saved and joined back on the prefix, so that
    adaptive execution can split a crowded prefix there too.
    """
    positioned = with_position(df, report_order("prefix", "probability", "ngram"), "_pos")
    starts = positioned.groupBy("prefix").agg(F.min("_pos").alias("_start"))
    return (
        positioned.join(cut_lineage(starts, "prefix-starts"), "prefix")
        .withColumn(rank, (F.col("_pos") - F.col("_start") + 1).cast("int"))
        .drop("_pos", "_start")
    )


def top_k_continuations(probabilities: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` likeliest words of every prefix: (prefix, rank, word, ngram, probability)."""
    ranked = rank_within_prefix(with_prefix_word(probabilities.select("ngram", "probability")), k)
    return ranked.select("prefix", F.col("rank").cast("int"), "word", "ngram", "probability")


def ranked_report(probabilities: DataFrame) -> DataFrame:
    """(ngram, report_ngram, probability, probability_text, position) in report order.

    ``report_ngram`` is the first three tokens; longer n-grams keep their own
    row, so a report line can repeat. Only (ngram, probability) travel
    through the sort; the printed columns are derived after it.
    """
    return in_report_order(probabilities.select("ngram", "probability"), "ngram").select(
        "ngram",
        first_tokens(F.col("ngram"), 3).alias("report_ngram"),
        "probability",
        format_12(F.col("probability")).alias("probability_text"),
        "position",
    )


def in_report_order(rows: DataFrame, ngram: str) -> DataFrame:
    """Add to (``ngram``, probability) rows their ``position`` in report order.

    The n-gram travels through the sort in two parts, its prefix and the rest.
    Both are then plain sort columns; a prefix taken from the whole n-gram
    would be cut out of it again for every comparison.
    """
    prefix = first_tokens(F.col(ngram), 2)
    parts = rows.select(prefix.alias("prefix"), F.substring(F.col(ngram), F.length(prefix) + 1, F.length(ngram)).alias("rest"), "probability")
    positioned = with_position(parts, report_order("prefix", "probability", "rest"))
    return positioned.select(F.concat("prefix", "rest").alias(ngram), "probability", "position")


def report_line(df: DataFrame) -> Column:
    """A report line: ``w1 w2 w3 TAB probability with 12 decimals``."""
    return F.concat_ws("\t", F.col("report_ngram"), F.col("probability_text"))
