"""Streaming jobs over arriving record files, term lines and requests.

Each job reads a table folder as a file stream, keeps its state in Spark's
state store under a checkpoint in the shared folder, and folds each
micro-batch into an output table in ``foreachBatch``. Output folders are
keyed by batch id and written once, so a batch replayed after a restart
writes a newer attempt of its own output that readers take instead of the
older one; nothing is added twice and nothing is deleted. Nothing is dropped as late: aggregations
carry no watermark, so late rows update their own key or window.

A job processes everything available, stops, and returns its current result;
restarting it with the same ``out_dir`` continues from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.operators.corpus import annotate_records, folded_records, stop_word_list
from heldout.operators.estimation import fold_counts
from heldout.operators.ranking import rank_all_within_prefix, with_prefix_word
from heldout.operators.tables import (
    compacted_log,
    file_system,
    latest_per_key,
    newest_batch,
    newest_complete,
    read_batches,
    summed_log,
    write_batch,
    write_once,
)
from heldout.operators.terms import normalized_terms
from heldout.plans.analysis import corpus_probabilities
from heldout.session import cut_lineage, fresh_folder
from heldout.sources.tables import SCHEMAS, read_table, table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a file stream with its fixed schema; new files in its folder are new rows."""
    path = table_path(tables_dir, name)
    fs, p, _ = file_system(spark, path)
    if not fs.getFileStatus(p).isDirectory():
        # A table stored as one file: a one-file glob streams it.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, out: str, handle, mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


COMPACT_EVERY = 20


def _keyed_update_job(stream: DataFrame, out: str, keys: list[str], schema: str) -> DataFrame:
    """Run an update-mode aggregation, folding changed rows into a table keyed by ``keys``.

    Each batch's changed rows are logged under its batch id; every
    ``COMPACT_EVERY`` batches the log is folded into a snapshot, and the
    table is the newest row per key.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/table/batches", batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            folded = compacted_log(spark, f"{out}/table", schema, keys, upto=batch_id)
            write_once(folded, f"{out}/table/compacted/v={batch_id}")

    _run(stream, out, handle)
    return compacted_log(spark, f"{out}/table", schema, keys).drop("batch")


def _additive_job(stream: DataFrame, out: str, keys: list[str], count: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Count each batch by itself with ``count`` and add the batches up by ``keys``.

    The counts of a batch are logged under its batch id; every
    ``COMPACT_EVERY`` batches the log is folded into a snapshot. As a batch is
    an ordinary table, ``count`` may join and save it.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(count(batch), f"{out}/table/batches", batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            write_once(summed_log(spark, f"{out}/table", schema, keys, upto=batch_id), f"{out}/table/compacted/v={batch_id}")

    _run(stream, out, handle, mode="append")
    return summed_log(spark, f"{out}/table", schema, keys)


def streaming_fold_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """(ngram, c0, c1) kept current as raw record files arrive."""
    out = out_dir or fresh_folder(spark, "streaming-fold-counts")
    raw = stream_table(spark, tables_dir, "ngram_lines", max_files_per_trigger).select("shard", "key", "value")
    stop = read_table(spark, tables_dir, "stop_words")
    return _additive_job(raw, out, ["ngram"], lambda batch: fold_counts(folded_records(batch, stop)), "ngram STRING, c0 BIGINT, c1 BIGINT")


TOTALS_SCHEMA = "n_input BIGINT, n_kept BIGINT, n_distinct BIGINT"


def running_totals(spark: SparkSession, out: str) -> DataFrame:
    """(batch, n_input, n_kept, n_distinct): the totals of the corpus load after each batch of the stream in ``out``."""
    return read_batches(spark, f"{out}/totals", TOTALS_SCHEMA).select("batch", "n_input", "n_kept", "n_distinct")


def streaming_corpus_statistics(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Running (n_input, n_kept, n_distinct) of the corpus load, updated after every batch.

    One stream yields all three totals: each record counts once, and each kept
    n-gram that the state store has not seen yet adds a row of its own. A stop
    list too large for the filter itself is matched by a join in each batch,
    and new n-grams are then told by a join with those of earlier batches.
    """
    out = out_dir or fresh_folder(spark, "streaming-corpus-statistics")
    stop = read_table(spark, tables_dir, "stop_words")
    raw = stream_table(spark, tables_dir, "ngram_lines", max_files_per_trigger).select("value")
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    totals = [F.coalesce(F.sum(c), zero).alias(c) for c in ("n_input", "n_kept", "n_distinct")]

    def rows(records: DataFrame, new_ngrams: DataFrame) -> DataFrame:
        kept = F.col("reason").isNull().cast("bigint")
        return records.select(one.alias("n_input"), kept.alias("n_kept"), zero.alias("n_distinct")).unionByName(
            new_ngrams.select(zero.alias("n_input"), zero.alias("n_kept"), one.alias("n_distinct")))

    def kept_ngrams(records: DataFrame) -> DataFrame:
        return records.where(F.col("reason").isNull()).select("ngram").dropDuplicates(["ngram"])

    if stop_word_list(stop) is not None:
        records = annotate_records(raw, stop)
        _run(rows(records, kept_ngrams(records)).agg(*totals), out, lambda batch, batch_id: write_batch(batch, f"{out}/totals", batch_id), mode="complete")
    else:
        def handle(batch: DataFrame, batch_id: int) -> None:
            records = cut_lineage(annotate_records(batch, stop), "annotated-batch")
            known = read_batches(spark, f"{out}/ngrams", "ngram STRING").where(F.col("batch") < batch_id)
            write_batch(kept_ngrams(records).join(known, "ngram", "left_anti"), f"{out}/ngrams", batch_id)
            new = read_batches(spark, f"{out}/ngrams", "ngram STRING").where(F.col("batch") == batch_id)
            before = running_totals(spark, out).where(F.col("batch") == batch_id - 1).drop("batch")
            write_batch(rows(records, new).agg(*totals).unionByName(before).agg(*totals), f"{out}/totals", batch_id)

        _run(raw, out, handle, mode="append")
    return newest_batch(spark, f"{out}/totals", TOTALS_SCHEMA).agg(*totals)


def streaming_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """(term, n) kept current as term lines arrive."""
    out = out_dir or fresh_folder(spark, "streaming-word-count")
    lines = stream_table(spark, tables_dir, "text_lines", max_files_per_trigger)
    counts = normalized_terms(lines).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return _keyed_update_job(counts, out, ["term"], "term STRING, n BIGINT")


def streaming_hourly_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """(window_start, n_records, n_kept) per hour of write time, however late rows arrive."""
    out = out_dir or fresh_folder(spark, "streaming-hourly-ingest")
    raw = stream_table(spark, tables_dir, "ngram_lines", max_files_per_trigger)
    stop = read_table(spark, tables_dir, "stop_words")

    def hourly(batch: DataFrame) -> DataFrame:
        return annotate_records(batch, stop).groupBy(F.window("written_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("reason").isNull()).alias("n_kept"))

    return _additive_job(raw, out, ["window_start"], hourly, "window_start TIMESTAMP, n_records BIGINT, n_kept BIGINT")


def streaming_request_rate(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """(window_start, client, n_requests, n_null_prefix) per ten minutes of request time.

    Request ids seen in any earlier batch are remembered in the state store,
    so a request logged twice counts once.
    """
    out = out_dir or fresh_folder(spark, "streaming-request-rate")
    requests = stream_table(spark, tables_dir, "prefix_requests", max_files_per_trigger).dropDuplicates(["request_id"])
    rate = requests.groupBy(F.window("requested_at", "10 minutes").start.alias("window_start"), "client").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("prefix").isNull()).alias("n_null_prefix")
    )
    return _keyed_update_job(
        rate, out, ["window_start", "client"], "window_start TIMESTAMP, client STRING, n_requests BIGINT, n_null_prefix BIGINT"
    )


def streaming_next_word_answers(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """(request_id, prefix, rank, word, ngram, probability) for requests as they arrive.

    The model is built once beforehand and saved with every n-gram ranked in
    its prefix; each new request is answered once by joining it to that
    table.
    """
    out = out_dir or fresh_folder(spark, "streaming-next-word")
    model_path = newest_complete(spark, f"{out}/model")
    if model_path is None:
        ranked = rank_all_within_prefix(with_prefix_word(corpus_probabilities(spark, tables_dir).select("ngram", "probability")))
        model_path = write_once(ranked.select("prefix", "rank", "word", "ngram", "probability"), f"{out}/model")
    model = spark.read.parquet(model_path)
    requests = stream_table(spark, tables_dir, "prefix_requests", max_files_per_trigger).dropDuplicates(["request_id"])
    schema = "request_id BIGINT, prefix STRING, rank INT, word STRING, ngram STRING, probability DOUBLE"

    def handle(batch: DataFrame, batch_id: int) -> None:
        wanted = batch.where(F.col("prefix").isNotNull()).select(
            "request_id", "prefix", F.coalesce(F.col("k"), F.lit(5)).alias("wanted")
        )
        answers = wanted.join(model, "prefix").where(F.col("rank") <= F.col("wanted"))
        write_batch(answers.select("request_id", "prefix", F.col("rank").cast("int"), "word", "ngram", "probability"),
                    f"{out}/answers", batch_id)

    _run(requests, out, handle, mode="append")
    return read_batches(spark, f"{out}/answers", schema).drop("batch")


def streaming_upsert_raw_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw records kept as a table keyed by (shard, key); re-deliveries leave one row.

    Each batch writes only its own rows, one per key, under its batch id
    (a replay writes a newer attempt of that batch); the table is the row
    with the latest ``written_at`` per key. Every ``COMPACT_EVERY`` batches
    the log is folded into a snapshot, so reads touch one snapshot and the
    batches after it.
    """
    out = out_dir or fresh_folder(spark, "streaming-raw-records")
    keys = ["shard", "key"]
    schema = "shard STRING, key BIGINT, value STRING, written_at TIMESTAMP"
    raw = stream_table(spark, tables_dir, "ngram_lines", max_files_per_trigger).select("shard", "key", "value", "written_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_key(batch, keys, "written_at"), f"{out}/table/batches", batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            folded = compacted_log(spark, f"{out}/table", schema, keys, "written_at", upto=batch_id)
            write_once(folded, f"{out}/table/compacted/v={batch_id}")

    _run(raw, out, handle, mode="append")
    return compacted_log(spark, f"{out}/table", schema, keys, "written_at")
