"""Scans of the project's tables with fixed schemas (never inferred).

Tables are Parquet files or folders named ``<table>.parquet`` inside one
folder; ``tables_dir`` is that folder and may be any URI Spark can open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed schemas of every table the jobs read. Columns not listed are never read.
SCHEMAS = {
    "ngram_lines": "key BIGINT, value STRING, shard STRING, written_at TIMESTAMP",
    "text_lines": "line_id BIGINT, value STRING, source STRING, written_at TIMESTAMP",
    "stop_words": "word STRING",
    "stop_words_alt": "word STRING",
    "count_lines": "value STRING",
    "param_lines": "value STRING",
    "total_lines": "value STRING",
    "probability_lines": "value STRING",
    "probability_lines_previous": "value STRING",
    "prefix_requests": "request_id BIGINT, prefix STRING, k INT, requested_at TIMESTAMP, client STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}

# The record schema of a raw n-gram record file: a byte offset and the line.
RAW_RECORD_SCHEMA = "key BIGINT, value STRING"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread_few_files(df: DataFrame) -> DataFrame:
    """Deal out the rows of ``df`` by their values when it comes from fewer files than cores.

    A table stored in a handful of files scans in a handful of tasks; when
    each row then explodes into many (documents into n-grams), spreading the
    rows first lets every core share the work. The number of parts is left to
    Spark, so a large table gets more of them rather than larger ones, whose
    n-grams would no longer fit a task's memory. Tables of many files are
    returned unchanged, so no shuffle is added at scale.
    """
    if len(df.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(*df.columns)


def read_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw n-gram records as ``(key BIGINT, value STRING)``, one row per stored record."""
    return read_table(spark, tables_dir, "ngram_lines").select("key", "value")


def read_sequence_file_records(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value, shard)`` from Hadoop SequenceFiles of (LongWritable, Text) pairs.

    ``path`` may be a file, a folder or a pattern. ``shard`` is the name of the
    file that a record lies in. SequenceFiles can only be opened through the RDD
    API, which moves rows through Python; a corpus that is read often is better
    converted to Parquet once.
    """
    rdd = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text"
    )
    records = spark.createDataFrame(rdd, RAW_RECORD_SCHEMA, verifySchema=False)
    return records.withColumn("shard", F.substring_index(F.input_file_name(), "/", -1))


def read_text_lines(spark: SparkSession, path: str, id_col: str = "line_id") -> DataFrame:
    """Plain text files as (line_id, value), one row per line (newline-separated).

    ``line_id`` joins the file name and a per-row id that is unique within
    the read; the same files read with the same split settings get the same
    ids.
    """
    lines = spark.read.schema("value STRING").option("lineSep", "\n").text(path)
    return lines.select(
        F.concat_ws(":", F.col("_metadata.file_name"), F.monotonically_increasing_id().cast("string")).alias(id_col),
        "value",
    )
