"""Term count jobs over comma-separated text lines and document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.operators.terms import count_terms, document_lines, explode_fields, normalized_terms
from heldout.plans.requests import utc_date
from heldout.session import cut_lineage, output_folder
from heldout.sources.stages import write_tsv
from heldout.sources.tables import read_table, read_text_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _terms(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return normalized_terms(_lines(spark, tables_dir), keep=keep)


def word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(term, n) over all term lines, also written as ``TERM TAB n`` lines into a new folder."""
    out = output_folder(spark, out_dir, "word-count")
    counts = cut_lineage(count_terms(_terms(spark, tables_dir)))
    write_tsv(counts, f"{out}/term_counts", ["term", "n"])
    return counts


def word_count_text_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """(term, n) over plain comma-separated text files, written as ``TERM TAB n`` into a new folder."""
    out = output_folder(spark, out_dir, "word-count")
    counts = cut_lineage(count_terms(normalized_terms(read_text_lines(spark, path))))
    write_tsv(counts, f"{out}/term_counts", ["term", "n"])
    return counts


def document_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, line_no, value): document text as plain lines."""
    return document_lines(read_table(spark, tables_dir, "documents"))


def word_count_from_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, n) over the comma-separated fields of every document line."""
    lines = document_lines(read_table(spark, tables_dir, "documents")).withColumn(
        "line_id", F.concat_ws(":", F.col("doc_id").cast("string"), F.col("line_no").cast("string"))
    )
    return count_terms(normalized_terms(lines.select("line_id", "value")))


def explode_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, pos, field): raw comma-separated fields."""
    return explode_fields(_lines(spark, tables_dir))


def normalize_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, pos, term): each field normalised into a term."""
    return _terms(spark, tables_dir)


def term_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, term, n); null sources form their own group."""
    return count_terms(_terms(spark, tables_dir, keep=("source",)), "source").select("source", "term", "n")


def term_line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(term, n_lines, n): lines containing each term at least once, and its occurrences.

    Counted in two partial aggregations (per line and term, then per term),
    so a term present in most lines never gathers its line ids in one task.
    """
    per_line = _terms(spark, tables_dir).groupBy("term", "line_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_line.groupBy("term").agg(F.count(F.lit(1)).alias("n_lines"), F.sum("_n").alias("n"))


def top_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """(rank, term, n): the ``k`` most frequent terms, ties broken by term."""
    order = [F.col("n").desc(), F.col("term").asc()]
    top = count_terms(_terms(spark, tables_dir)).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "n")


def distinct_term_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n_terms, n_occurrences): exact distinct terms and total fields."""
    counts = count_terms(_terms(spark, tables_dir))
    return counts.agg(
        F.count(F.lit(1)).alias("n_terms"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_occurrences")
    )


def term_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, term, n) by the UTC date each line was written."""
    lines = _lines(spark, tables_dir).withColumn("day", utc_date(F.col("written_at")))
    return count_terms(normalized_terms(lines, keep=("day",)), "day").select("day", "term", "n")
