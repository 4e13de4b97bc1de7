"""Corpus load: raw record scans, filters, load statistics and saved-stage checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.functions.text import long_ngram_tokens, md5_bucket
from heldout.operators.corpus import (
    REASON_NO_FIELDS,
    REASON_STOP_WORD,
    REASON_TOO_FEW_TOKENS,
    annotate_records,
    assign_folds as assign,
    filter_min_tokens as min_tokens,
    filter_stop_words as drop_stop_words,
    kept_records,
    ngram_records_from_text as text_records,
    parse_ngram_records as parse_records,
    stop_word_list,
)
from heldout.operators.tables import merge_into_keyed_table
from heldout.plans.model import COUNTS_SCHEMA, _raw, _stop_words, corpus_fold_counts, read_tsv
from heldout.session import fresh_folder, output_folder
from heldout.sources.stages import (
    parse_count_lines as parse_counts,
    parse_param_lines as parse_params,
    parse_probability_lines as parse_probabilities,
    parse_total_lines,
    summed_counts,
    write_quarantine,
    write_total,
    write_tsv,
)
from heldout.sources.tables import read_raw_records, read_table

SAMPLE_BUCKETS = 100


def scan_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, value) of every stored raw record, read with the fixed record schema."""
    return read_raw_records(spark, tables_dir)


def parse_ngram_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, ngram) of every raw record that is not only tabs."""
    return parse_records(_raw(spark, tables_dir))


def filter_min_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, ngram) of records with at least three tokens."""
    return min_tokens(parse_records(_raw(spark, tables_dir)))


def filter_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, ngram) of records of at least three tokens with no stop word."""
    return drop_stop_words(parse_records(_raw(spark, tables_dir)), _stop_words(spark, tables_dir))


def assign_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, ngram, fold) of every kept record."""
    records = kept_records(parse_records(_raw(spark, tables_dir)), _stop_words(spark, tables_dir))
    return assign(records).select("record_id", "ngram", "fold")


def ngram_records_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_id, ngram): every three consecutive tokens of every document."""
    return text_records(read_table(spark, tables_dir, "documents"))


def _annotated(spark: SparkSession, tables_dir: str, raw: DataFrame | None = None) -> DataFrame:
    table = read_table(spark, tables_dir, "ngram_lines") if raw is None else raw
    return annotate_records(table, _stop_words(spark, tables_dir))


def _load_counters(kept: F.Column, ngram: F.Column) -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("n_input"),
        F.count_if(kept).alias("n_kept"),
        F.count_distinct(F.when(kept, ngram)).alias("n_distinct"),
    ]


def corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n_input, n_kept, n_distinct): the counting step's counters as one row."""
    rows = _annotated(spark, tables_dir)
    return rows.agg(*_load_counters(F.col("reason").isNull(), F.col("ngram")))


def shard_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard: records read and kept, distinct kept n-grams and the write-time range."""
    rows = _annotated(spark, tables_dir)
    return rows.groupBy("shard").agg(
        *_load_counters(F.col("reason").isNull(), F.col("ngram")),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )


def rejected_records_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(reason, n_records) for the three rejection rules, 0 when a rule rejects nothing."""
    rows = _annotated(spark, tables_dir)
    counts = rows.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in
                        [REASON_NO_FIELDS, REASON_TOO_FEW_TOKENS, REASON_STOP_WORD]])
    return counts.select(
        F.expr(
            f"stack(3, '{REASON_NO_FIELDS}', {REASON_NO_FIELDS}, '{REASON_TOO_FEW_TOKENS}', {REASON_TOO_FEW_TOKENS}, "
            f"'{REASON_STOP_WORD}', {REASON_STOP_WORD}) AS (reason, n_records)"
        )
    )


def stop_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n_records): records of at least three tokens containing each stop-word entry.

    Each record emits only its distinct stop-word tokens, which are then
    counted with partial aggregation; entries matching nothing get 0.
    """
    stop = _stop_words(spark, tables_dir)
    words = stop_word_list(stop)
    records = min_tokens(parse_records(_raw(spark, tables_dir)))
    tokens = F.array_distinct(long_ngram_tokens(F.col("ngram")))
    if words is not None:
        hits = records.select(F.explode(F.filter(tokens, lambda t: t.isin(words))).alias("word"))
    else:
        hits = records.select(F.explode(tokens).alias("word")).join(stop.select("word").distinct(), "word", "left_semi")
    counted = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n_records"))
    entries = stop.where(F.col("word").isNotNull()).select("word").distinct()
    return entries.join(counted, "word", "left").select("word", F.coalesce("n_records", F.lit(0)).alias("n_records"))


def sampled_corpus_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records and kept share estimated from a reproducible 1% sample of raw records.

    A record is sampled when md5('sample:shard:key') falls in bucket 0 of
    100, so copies of a record are in or out together and the sample does
    not depend on partitioning.
    """
    raw = read_table(spark, tables_dir, "ngram_lines")
    bucket = md5_bucket(F.concat(F.lit("sample:"), F.col("shard"), F.lit(":"), F.col("key").cast("string")), SAMPLE_BUCKETS)
    rows = _annotated(spark, tables_dir, raw.where(bucket == 0))
    stats = rows.agg(F.count(F.lit(1)).alias("n_sampled"), F.count_if(F.col("reason").isNull()).alias("n_sampled_kept"))
    return stats.select(
        "n_sampled",
        "n_sampled_kept",
        F.when(F.col("n_sampled") > 0, F.col("n_sampled_kept") / F.col("n_sampled")).alias("kept_share"),
        (F.col("n_sampled_kept") * SAMPLE_BUCKETS).cast("bigint").alias("n_kept_estimate"),
    )


def upsert_raw_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the raw records into a table keyed by (shard, key); re-delivered lines leave one row."""
    path = target or fresh_folder(spark, "raw-records")
    rows = read_table(spark, tables_dir, "ngram_lines").select("shard", "key", "value", "written_at")
    return merge_into_keyed_table(spark, path, rows, ["shard", "key"], "written_at")


def parse_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(value, ngram, c0, c1, valid) for every saved count line."""
    return parse_counts(read_table(spark, tables_dir, "count_lines"))


def parse_saved_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(value, ngram, param, param_value, valid) for every saved parameter line."""
    return parse_params(read_table(spark, tables_dir, "param_lines"))


def parse_saved_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(value, ngram, probability, valid) for every saved probability line."""
    return parse_probabilities(read_table(spark, tables_dir, "probability_lines"))


def saved_stage_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(stage, n_lines, n_valid, n_quarantined) per saved stage table; invalid lines are quarantined."""
    out = output_folder(spark, out_dir, "stage-validation")
    parsers = {
        "count_lines": parse_counts,
        "param_lines": parse_params,
        "probability_lines": parse_probabilities,
        "total_lines": parse_total_lines,
    }
    summaries = []
    parsed_stages = {stage: parser(read_table(spark, tables_dir, stage)) for stage, parser in parsers.items()}
    # The four quarantine folders are independent writes: run them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(parsed_stages)) as pool:
        writes = [pool.submit(write_quarantine, parsed, f"{out}/quarantine/{stage}")
                  for stage, parsed in parsed_stages.items()]
        for w in writes:
            w.result()
    for stage, parsed in parsed_stages.items():
        summaries.append(
            parsed.agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("valid").alias("n_valid")).select(
                F.lit(stage).alias("stage"), "n_lines", "n_valid"
            )
        )
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result.withColumn("n_quarantined", F.col("n_lines") - F.col("n_valid"))


def upsert_fold_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved fold counts plus the counts of newly arrived raw records, n-gram by n-gram.

    Both sides are stacked and summed in one aggregation (no join), then
    saved as the new fold counts with their new corpus total.
    """
    out = output_folder(spark, out_dir, "fold-counts-merge")
    parsed = parse_counts(read_table(spark, tables_dir, "count_lines"))
    write_quarantine(parsed, f"{out}/quarantine/count_lines")
    merged = summed_counts(parsed).unionByName(corpus_fold_counts(spark, tables_dir)).groupBy("ngram").agg(
        F.sum("c0").alias("c0"), F.sum("c1").alias("c1")
    )
    write_tsv(merged, f"{out}/fold_counts", ["ngram", "c0", "c1"])
    saved = read_tsv(spark, f"{out}/fold_counts", COUNTS_SCHEMA)
    n = saved.agg(F.coalesce(F.sum(F.col("c0") + F.col("c1")), F.lit(0))).first()[0]
    write_total(spark, n, f"{out}/corpus_total")
    return saved
