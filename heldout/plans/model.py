"""The trigram model job and its restartable steps.

The whole job runs: raw records -> fold counts (saved) -> corpus total
(saved) -> long parameters (saved) -> probabilities (saved) -> ranked report
(one ordered file). Each step can also restart from the saved output of the
previous one; malformed saved lines are quarantined, not fatal.

Every job writes into a new folder (``out_dir`` or a fresh folder under the
cluster's checkpoint folder) and refuses to write into an existing one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from heldout.functions.text import first_tokens, format_12, space_tokens
from heldout.operators.corpus import (
    DEFAULT_SEED,
    MIN_TOKENS,
    fold_of,
    folded_records,
    in_small_parts,
    kept_records,
    ngram_records_from_text,
    parse_ngram_records,
)
from heldout.operators.estimation import (
    deleted_probability,
    fit,
    fold_counts,
    pivot_parameters,
)
from heldout.operators.ranking import in_report_order, ranked_report, report_line
from heldout.session import cut_lineage, output_folder
from heldout.sources.stages import (
    parse_count_lines,
    parse_param_lines,
    parse_probability_lines,
    parse_total_lines,
    read_total,
    read_tsv,
    summed_counts,
    write_quarantine,
    write_single_ordered_file,
    write_ordered_parts,
    write_total,
    write_tsv,
    write_unprintable,
)
from heldout.sources.tables import read_sequence_file_records, read_table, spread_few_files

COUNTS_SCHEMA = "ngram STRING, c0 BIGINT, c1 BIGINT"
PARAMS_SCHEMA = "ngram STRING, param STRING, value BIGINT"
PROBABILITIES_SCHEMA = "ngram STRING, probability DOUBLE"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ngram_lines").select("shard", "key", "value")


def _stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def corpus_fold_counts(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Lazy (ngram, c0, c1) of the raw corpus, one row per distinct kept n-gram."""
    return fold_counts(folded_records(_raw(spark, tables_dir), _stop_words(spark, tables_dir), seed))


def _save_counts(counts: DataFrame, out: str) -> DataFrame:
    """Save the counts as stage lines, n-grams that fit no line apart, and return them as a saved table.

    Whether any n-gram fits no line is told while the table is written; it is
    read for them only then.
    """
    broken = Observation()
    found = F.count_if(F.contains("ngram", F.lit("\n"))).alias("n")
    counts = cut_lineage(counts.observe(broken, found), "fold-counts")
    with ThreadPoolExecutor(max_workers=2) as pool:
        lines = pool.submit(write_tsv, counts, f"{out}/fold_counts", ["ngram", "c0", "c1"])
        write_unprintable(counts if broken.get["n"] else counts.limit(0), f"{out}/quarantine/fold_counts")
        lines.result()
    return counts


def _saved_total(spark: SparkSession, n: int, out: str) -> int:
    write_total(spark, n, f"{out}/corpus_total")
    return int(spark.read.text(f"{out}/corpus_total").first()[0])  # may exceed a BIGINT


def _estimate_and_report(spark: SparkSession, counts: DataFrame, out: str, single_file: bool = True) -> DataFrame:
    """Saved counts -> total, long parameters, probabilities and the ordered report.

    The stage files and the report depend only on the fitted model, so they
    are written as concurrent Spark jobs. N-grams with a line feed are rows of
    the result but fit no line of these files.
    """
    model = fit(counts, materialized=True)
    with ThreadPoolExecutor(max_workers=3) as pool:
        total = pool.submit(_saved_total, spark, model.n, out)
        writes = [
            pool.submit(write_tsv, model.long_parameters(), f"{out}/parameters", ["ngram", "param", "value"]),
            pool.submit(write_tsv, model.probabilities(), f"{out}/probabilities", ["ngram", "probability"]),
        ]
        report = ranked_report(model.probabilities())
        _write_report(report, f"{out}/report", single_file)
        for w in writes:
            w.result()
        if total.result() != model.n:
            raise RuntimeError("the saved corpus total does not read back equal")
    return report


def _write_report(report: DataFrame, path: str, single_file: bool) -> None:
    if single_file:
        write_single_ordered_file(report, path, report_line(report))
    else:
        write_ordered_parts(report, path, report_line(report))


def model_job(raw: DataFrame, stop_words, out_dir: str | None = None, seed: int = DEFAULT_SEED,
              single_file: bool = True) -> DataFrame:
    """The whole model over any raw records frame with ``shard``, ``key`` and ``value``.

    ``stop_words`` is a frame with a ``word`` column or a list of words.
    Saves fold counts, the total, long parameters, probabilities and the
    report under ``out_dir`` (a fresh shared folder by default) and returns
    (ngram, report_ngram, probability, probability_text, position).
    """
    spark = raw.sparkSession
    out = output_folder(spark, out_dir, "trigram-model")
    counts = _save_counts(fold_counts(folded_records(raw, stop_words, seed)), out)
    return _estimate_and_report(spark, counts, out, single_file)


def trigram_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  seed: int = DEFAULT_SEED, single_file: bool = True) -> DataFrame:
    """Raw n-gram records to the ranked next-word report, saving every stage.

    Returns (ngram, report_ngram, probability, probability_text, position).
    """
    return model_job(_raw(spark, tables_dir), _stop_words(spark, tables_dir), out_dir, seed, single_file)


def trigram_model_from_sequence_files(spark: SparkSession, corpus: str, stop_words, out_dir: str | None = None,
                                      seed: int = DEFAULT_SEED, single_file: bool = True) -> DataFrame:
    """``model_job`` over raw records in Hadoop SequenceFiles; a record's shard is the name of its file."""
    return model_job(read_sequence_file_records(spark, corpus), stop_words, out_dir, seed, single_file)


def fold_counts_step(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """The counting step alone: saves fold counts and N (derived from the saved counts)."""
    out = output_folder(spark, out_dir, "fold-counts")
    saved = _save_counts(corpus_fold_counts(spark, tables_dir, seed), out)
    n = saved.agg(F.coalesce(F.sum(F.col("c0") + F.col("c1")), F.lit(0))).first()[0]
    write_total(spark, n, f"{out}/corpus_total")
    return saved


def corpus_total(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """N, the number of kept records, saved as a one-line file and read back as BIGINT."""
    out = output_folder(spark, out_dir, "corpus-total")
    records = parse_ngram_records(_raw(spark, tables_dir))
    n = kept_records(records, _stop_words(spark, tables_dir)).count()
    write_total(spark, n, f"{out}/corpus_total")
    return read_total(spark, f"{out}/corpus_total")


def stage_tsv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Fold counts written as stage files and read back typed, byte for byte.

    N-grams with a line feed come back from the Parquet table beside the lines.
    """
    out = output_folder(spark, out_dir, "stage-roundtrip")
    _save_counts(corpus_fold_counts(spark, tables_dir, seed), out)
    apart = spark.read.schema(COUNTS_SCHEMA).parquet(f"{out}/quarantine/fold_counts")
    return read_tsv(spark, f"{out}/fold_counts", COUNTS_SCHEMA).unionByName(apart)


def _valid_counts(spark: SparkSession, tables_dir: str, out: str, min_tokens: int | None = None) -> DataFrame:
    """Saved count lines, invalid ones quarantined, lines of one n-gram added up and saved.

    The quarantine and the summed counts are written as concurrent jobs.
    """
    parsed = parse_count_lines(read_table(spark, tables_dir, "count_lines"))
    if min_tokens is not None:
        long_enough = F.size(space_tokens(F.col("ngram"))) >= min_tokens
        parsed = parsed.withColumn("valid", F.col("valid") & F.coalesce(long_enough, F.lit(False)))
    with ThreadPoolExecutor(max_workers=2) as pool:
        quarantine = pool.submit(write_quarantine, parsed, f"{out}/quarantine/count_lines")
        counts = pool.submit(cut_lineage, summed_counts(parsed), "saved-counts")
        quarantine.result()
        return counts.result()


def class_parameters_step(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long parameters (ngram, param, value) from saved fold counts; four rows per n-gram."""
    out = output_folder(spark, out_dir, "class-parameters")
    model = fit(_valid_counts(spark, tables_dir, out), materialized=True)
    write_tsv(model.long_parameters(), f"{out}/parameters", ["ngram", "param", "value"])
    return read_tsv(spark, f"{out}/parameters", PARAMS_SCHEMA)


def saved_total(spark: SparkSession, tables_dir: str) -> int:
    """The corpus total N saved in total_lines."""
    row = parse_total_lines(read_table(spark, tables_dir, "total_lines")).where("valid").first()
    if row is None:
        raise ValueError("total_lines holds no valid corpus total")
    return int(row["n"])


def _probabilities_from_parameters(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    parsed = parse_param_lines(read_table(spark, tables_dir, "param_lines"))
    write_quarantine(parsed, f"{out}/quarantine/param_lines")
    wide = pivot_parameters(parsed.where("valid")).withColumn("n", F.lit(saved_total(spark, tables_dir)))
    return wide.select(
        "ngram", "nr0", "nr1",
        deleted_probability("tr01", "tr10", "nr0", "nr1", "n").alias("probability"),
    )


def probability_step(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(ngram, probability) from saved long parameters and the saved total."""
    out = output_folder(spark, out_dir, "probabilities")
    probabilities = _probabilities_from_parameters(spark, tables_dir, out).select("ngram", "probability")
    write_tsv(probabilities, f"{out}/probabilities", ["ngram", "probability"])
    return read_tsv(spark, f"{out}/probabilities", PROBABILITIES_SCHEMA).select(
        "ngram", F.when(~F.isnan("probability"), F.col("probability")).alias("probability")
    )


def sort_report_step(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     single_file: bool = True) -> DataFrame:
    """The ordered report from saved probabilities; every valid line is a row.

    Returns (report_ngram, probability, probability_text, position).
    """
    out = output_folder(spark, out_dir, "report")
    parsed = parse_probability_lines(read_table(spark, tables_dir, "probability_lines"))
    long_enough = F.coalesce(F.size(space_tokens(F.col("ngram"))) >= MIN_TOKENS, F.lit(False))
    parsed = parsed.withColumn("valid", F.col("valid") & long_enough)
    write_quarantine(parsed, f"{out}/quarantine/probability_lines")
    rows = parsed.where("valid").select(first_tokens(F.col("ngram"), 3).alias("report_ngram"), "probability")
    report = in_report_order(rows, "report_ngram").withColumn("probability_text", format_12(F.col("probability")))
    _write_report(report, f"{out}/report", single_file)
    return report.select("report_ngram", "probability", "probability_text", "position")


def resume_from_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       single_file: bool = True) -> DataFrame:
    """Saved fold counts through parameters and probabilities to the ordered report."""
    out = output_folder(spark, out_dir, "resume-counts")
    counts = _valid_counts(spark, tables_dir, out, min_tokens=MIN_TOKENS)
    return _estimate_and_report(spark, counts, out, single_file)


def resume_from_parameters(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           single_file: bool = True) -> DataFrame:
    """Saved long parameters and total through probabilities to the ordered report.

    N-grams of fewer than three tokens, or whose nr0 + nr1 is 0, are
    quarantined rather than reported.
    """
    out = output_folder(spark, out_dir, "resume-parameters")
    probabilities = _probabilities_from_parameters(spark, tables_dir, out)
    usable = (F.size(space_tokens(F.col("ngram"))) >= MIN_TOKENS) & ((F.col("nr0") + F.col("nr1")) != 0)
    probabilities = cut_lineage(probabilities.withColumn("_usable", usable))
    probabilities.where(~F.col("_usable")).select("ngram").write.mode("errorifexists").text(
        f"{out}/quarantine/ngrams"
    )
    kept = probabilities.where("_usable").select("ngram", "probability")
    write_tsv(kept, f"{out}/probabilities", ["ngram", "probability"])
    report = ranked_report(read_tsv(spark, f"{out}/probabilities", PROBABILITIES_SCHEMA))
    _write_report(report, f"{out}/report", single_file)
    return report


def document_fold_counts(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Lazy (ngram, c0, c1) over every three consecutive tokens of the documents."""
    documents = spread_few_files(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    records = ngram_records_from_text(in_small_parts(documents))
    kept = kept_records(records, _stop_words(spark, tables_dir))
    return fold_counts(kept.withColumn("fold", fold_of(F.col("record_id"), seed)))


def trigram_model_from_documents(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ranked report over document text: (ngram, probability, probability_text, position)."""
    model = fit(document_fold_counts(spark, tables_dir, seed))
    report = ranked_report(model.probabilities())
    return report.select("ngram", "probability", "probability_text", "position")
