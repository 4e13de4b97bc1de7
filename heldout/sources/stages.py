"""Saved stage files of the trigram model: parsing with quarantine, and writing.

A stage file is header-less, unquoted, tab-separated text, one record per
line. Parsers keep every line, mark it ``valid`` or not and leave the typed
columns null on invalid lines, so a restart can quarantine bad lines instead
of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.text import bigint_digits, parse_decimal
from heldout.session import fresh_folder

TAB = "\t"


def _fields(value: Column) -> Column:
    return F.split(value, TAB, -1)


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """``ngram TAB c0 TAB c1`` lines to (value, ngram, c0, c1, valid).

    Valid: at least three fields, the second and third non-empty ASCII digit
    runs that fit BIGINT; further fields are ignored.
    """
    f = _fields(F.col("value"))
    c0 = bigint_digits(F.get(f, 1))
    c1 = bigint_digits(F.get(f, 2))
    valid = (F.size(f) >= 3) & c0.isNotNull() & c1.isNotNull()
    return lines.select(
        "value",
        F.when(valid, F.get(f, 0)).alias("ngram"),
        F.when(valid, c0).alias("c0"),
        F.when(valid, c1).alias("c1"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def parse_param_lines(lines: DataFrame) -> DataFrame:
    """``ngram TAB PARAM TAB value`` lines to (value, ngram, param, param_value, valid).

    Valid: at least three fields and the third a non-empty ASCII digit run
    that fits BIGINT. Tags are kept exactly as written.
    """
    f = _fields(F.col("value"))
    v = bigint_digits(F.get(f, 2))
    valid = (F.size(f) >= 3) & v.isNotNull()
    return lines.select(
        "value",
        F.when(valid, F.get(f, 0)).alias("ngram"),
        F.when(valid, F.get(f, 1)).alias("param"),
        F.when(valid, v).alias("param_value"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def parse_probability_lines(lines: DataFrame) -> DataFrame:
    """``ngram TAB probability`` lines to (value, ngram, probability, valid).

    Valid: at least two fields, the second a signed decimal with optional
    exponent, or NaN, Infinity or -Infinity (kept as such).
    """
    f = _fields(F.col("value"))
    p = parse_decimal(F.get(f, 1))
    valid = (F.size(f) >= 2) & p.isNotNull()
    return lines.select(
        "value",
        F.when(valid, F.get(f, 0)).alias("ngram"),
        F.when(valid, p).alias("probability"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def parse_total_lines(lines: DataFrame) -> DataFrame:
    """A saved corpus total: the whole line a digit run fitting BIGINT, as (value, n, valid)."""
    n = bigint_digits(F.col("value"))
    return lines.select("value", n.alias("n"), n.isNotNull().alias("valid"))


def summed_counts(parsed_counts: DataFrame) -> DataFrame:
    """Valid count lines with lines of one n-gram added up: (ngram, c0, c1)."""
    return (
        parsed_counts.where("valid")
        .groupBy("ngram")
        .agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1"))
    )


def write_quarantine(parsed: DataFrame, path: str) -> None:
    """Write the invalid lines, exactly as read, to their own folder."""
    parsed.where(~F.col("valid")).select("value").write.mode("errorifexists").text(path)


def write_tsv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write header-less, unquoted ``a TAB b ...`` part files into a new folder.

    Numbers are written in Spark's shortest round-trip form; a null double is
    written as ``NaN`` so the line stays parseable. Rows that hold a line feed
    fit no line and are left out; ``write_unprintable`` saves them. Fails if
    ``path`` exists.
    """
    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("NaN"))

    lines = df.select(F.concat_ws(TAB, *[text(c) for c in columns]).alias("value"))
    lines.where(~F.contains("value", F.lit("\n"))).write.mode("errorifexists").text(path)


def write_unprintable(df: DataFrame, path: str, column: str = "ngram") -> None:
    """Write the rows whose ``column`` holds a line feed as Parquet, since no text line can."""
    df.where(F.contains(column, F.lit("\n"))).write.mode("errorifexists").parquet(path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read stage part files back with a fixed schema, failing on any malformed line.

    Lines are split on tabs directly (no CSV quoting), so quotes, edge spaces
    and empty fields come back exactly. A line with the wrong number of
    fields raises an error; so does a number that does not cast under ANSI
    mode.
    """
    fields = spark.createDataFrame([], schema).schema.fields
    lines = spark.read.schema("value STRING").option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), TAB, -1)
    checked = F.when(F.size(parts) == len(fields), parts).otherwise(
        F.raise_error(F.concat(F.lit("malformed stage line: "), F.col("value")))
    )
    split = lines.select(checked.alias("_f"))
    return split.select(*[F.get(F.col("_f"), i).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)])


def write_total(spark: SparkSession, n: int, path: str) -> None:
    """Save a corpus total as a one-line text file in a new folder."""
    spark.range(1).select(F.lit(str(int(n))).alias("value")).write.mode("errorifexists").text(path)


def read_total(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved corpus total back as one row ``n BIGINT``."""
    lines = spark.read.schema("value STRING").option("lineSep", "\n").text(path)
    return parse_total_lines(lines).where("valid").select("n")


def write_single_ordered_file(df: DataFrame, path: str, line: Column, position: str = "position") -> None:
    """Write ``line`` of every row as one text file, in ``position`` order.

    The lines are formatted and ordered in parallel part files; the one task
    that a single file needs only copies them, one part after the other.
    """
    spark = df.sparkSession
    parts = fresh_folder(spark, "report-lines")
    write_ordered_parts(df, parts, line, position)
    _append_text_files(spark, parts, path)


def _append_text_files(spark: SparkSession, folder: str, path: str) -> None:
    """Copy the lines of the part files in ``folder``, in name order, into one text file."""
    jvm, context = spark.sparkContext._jvm, spark.sparkContext._jsc
    root = jvm.org.apache.hadoop.fs.Path(folder)
    conf = jvm.org.apache.hadoop.conf.Configuration(context.hadoopConfiguration())
    files = [f.getPath() for f in root.getFileSystem(conf).listStatus(root)]
    parts = sorted(f.toString() for f in files if f.getName().startswith("part-"))
    conf.set("textinputformat.record.delimiter", "\n")  # a carriage return belongs to its line
    kinds = [jvm.java.lang.Class.forName(f"org.apache.hadoop.{name}") for name in
             ("mapreduce.lib.input.TextInputFormat", "io.LongWritable", "io.Text")]
    lines = context.newAPIHadoopFile(",".join(parts), *kinds, conf).values()
    lines.coalesce(1).saveAsTextFile(path)


def write_ordered_parts(df: DataFrame, path: str, line: Column, position: str = "position") -> None:
    """Write ``line`` in ``position`` order as range-partitioned part files, without lines that hold a line feed.

    Concatenating the part files in name order gives the total order; this is
    the form to use when the report is too large for one writer.
    """
    (
        df.select(F.col(position), line.alias("value"))
        .where(~F.contains("value", F.lit("\n")))
        .repartitionByRange(position)
        .sortWithinPartitions(position)
        .select("value")
        .write.mode("errorifexists")
        .text(path)
    )
