"""The trigram model as four steps that each start from saved text folders.

A run lives in one folder. Each step reads what earlier steps left there and
saves its own output, so a stopped run goes on from its last finished step:

1. ``fold_counts`` (``ngram TAB c0 TAB c1``) and ``corpus_total`` from raw records;
2. ``parameters`` (``ngram TAB param TAB value``) from the fold counts;
3. ``probabilities`` (``ngram TAB probability``) from the parameters and the total;
4. ``ranked``, the ordered rows, and ``report``, one ordered text file.

An output is written as a new attempt and counts once Spark has marked it
complete. What a crashed step left behind is passed over, never deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.text import before_first_tab
from heldout.operators.corpus import DEFAULT_SEED, folded_records
from heldout.operators.estimation import deleted_probability, fit, fold_counts, pivot_parameters
from heldout.operators.ranking import ranked_report, report_line
from heldout.operators.tables import new_attempt, newest_complete
from heldout.plans.model import COUNTS_SCHEMA, PROBABILITIES_SCHEMA, _raw, _stop_words
from heldout.session import fresh_folder
from heldout.sources.stages import read_total, read_tsv, write_single_ordered_file, write_total, write_tsv

PARAMETERS_SCHEMA = "ngram STRING, param STRING, param_value BIGINT"


def saved_once(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """The complete output under ``folder``; ``write`` gets a new path to fill if there is none yet."""
    path = newest_complete(spark, folder)
    if path is None:
        path = new_attempt(folder)
        write(path)
    return path


def finished(spark: SparkSession, out: str, name: str) -> str:
    """The output ``name`` of an earlier step; an error if that step has not finished."""
    path = newest_complete(spark, f"{out}/{name}")
    if path is None:
        raise FileNotFoundError(f"{out} has no finished {name}; run the earlier steps first")
    return path


def count_step(raw: DataFrame, stop_words, out: str, seed: int = DEFAULT_SEED) -> None:
    """Save fold counts and their total. Records whose n-gram holds a line feed are quarantined and not counted."""
    spark = raw.sparkSession
    broken = F.contains(before_first_tab("value"), F.lit("\n"))
    saved_once(spark, f"{out}/quarantine", raw.where(broken).write.parquet)
    folded = folded_records(raw.where(~broken), stop_words, seed)
    counts = saved_once(spark, f"{out}/fold_counts", lambda path: write_tsv(fold_counts(folded), path, ["ngram", "c0", "c1"]))

    def total(path: str) -> None:
        row = read_tsv(spark, counts, COUNTS_SCHEMA).agg(F.sum(F.col("c0") + F.col("c1"))).first()
        write_total(spark, row[0] or 0, path)

    saved_once(spark, f"{out}/corpus_total", total)


def parameter_step(spark: SparkSession, out: str) -> None:
    """Save each n-gram's four class totals, from the saved fold counts."""
    counts = read_tsv(spark, finished(spark, out, "fold_counts"), COUNTS_SCHEMA)
    saved_once(spark, f"{out}/parameters", lambda path: write_tsv(
        fit(counts, materialized=True).long_parameters(), path, ["ngram", "param", "value"]))


def estimation_step(spark: SparkSession, out: str) -> None:
    """Save each n-gram's probability, from the saved parameters and the total."""
    parameters = read_tsv(spark, finished(spark, out, "parameters"), PARAMETERS_SCHEMA)
    n = read_total(spark, finished(spark, out, "corpus_total")).first()["n"]
    probability = deleted_probability("tr01", "tr10", "nr0", "nr1", "n").alias("probability")
    rows = pivot_parameters(parameters).withColumn("n", F.lit(n)).select("ngram", probability)
    saved_once(spark, f"{out}/probabilities", lambda path: write_tsv(rows, path, ["ngram", "probability"]))


def report_step(spark: SparkSession, out: str) -> DataFrame:
    """Save the ordered report, from the saved probabilities, and return its rows."""
    probabilities = read_tsv(spark, finished(spark, out, "probabilities"), PROBABILITIES_SCHEMA)
    ranked = spark.read.parquet(saved_once(spark, f"{out}/ranked", lambda path: ranked_report(probabilities).write.parquet(path)))
    saved_once(spark, f"{out}/report", lambda path: write_single_ordered_file(ranked, path, report_line(ranked)))
    return ranked


def trigram_model_in_steps(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all steps that ``out_dir`` lacks, each from the folders saved before it.

    Returns (ngram, report_ngram, probability, probability_text, position).
    Unlike the other jobs, this one goes on in an existing folder. Without
    ``out_dir`` it starts afresh.
    """
    out = out_dir or fresh_folder(spark, "model-steps")
    count_step(_raw(spark, tables_dir), _stop_words(spark, tables_dir), out)
    parameter_step(spark, out)
    estimation_step(spark, out)
    return report_step(spark, out)
