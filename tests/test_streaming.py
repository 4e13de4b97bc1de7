"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from heldout.plans import corpus, model, requests, terms
from heldout.streaming import jobs
from tests.helpers import assert_same_rows


def _split_table(src: str, dest_dir: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Copy row slices of one Parquet table into ``dest_dir`` as separate files."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dest_dir, exist_ok=True)
    for i in range(parts)[start:stop]:
        pq.write_table(table.slice(i * step, step), os.path.join(dest_dir, f"part-{i:03d}.parquet"))


def _stream_tables(data_root: str, scratch: str, name: str, parts: int, upto: int | None) -> str:
    src = os.path.join(data_root, "sf0.001")
    folder = os.path.join(scratch, "tables")
    _split_table(os.path.join(src, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"), parts, 0, upto)
    for other in ("stop_words", "ngram_lines", "prefix_requests", "text_lines"):
        target = os.path.join(folder, f"{other}.parquet")
        if other != name and not os.path.exists(target):
            _split_table(os.path.join(src, f"{other}.parquet"), target, 1)
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fold_counts_survive_restart(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 3)
    tables = _stream_tables(data_root, scratch, "ngram_lines", 4, 2)
    out = os.path.join(scratch, "out")
    jobs.streaming_fold_counts(spark, tables, out_dir=out, max_files_per_trigger=1)
    _split_table(os.path.join(data_root, "sf0.001", "ngram_lines.parquet"), os.path.join(tables, "ngram_lines.parquet"), 4, 2)
    streamed = jobs.streaming_fold_counts(spark, tables, out_dir=out, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(model.corpus_fold_counts(spark, tables))
    # A further restart with nothing new changes nothing.
    assert _rows(jobs.streaming_fold_counts(spark, tables, out_dir=out)) == _rows(streamed)


@pytest.mark.parametrize("limit", [100_000, 3])
def test_totals_after_every_batch(spark, data_root, scratch, monkeypatch, limit):
    # Above the limit, the stop list is matched by joins instead of a constant set.
    monkeypatch.setattr("heldout.operators.corpus.INLINE_STOP_WORDS_LIMIT", limit)
    tables, out = _stream_tables(data_root, scratch, "ngram_lines", 3, 1), os.path.join(scratch, "out")
    for files in (1, 2, 3):
        _split_table(os.path.join(data_root, "sf0.001", "ngram_lines.parquet"), os.path.join(tables, "ngram_lines.parquet"), 3, files - 1, files)
        wanted = _rows(corpus.corpus_statistics(spark, tables))
        assert _rows(jobs.streaming_corpus_statistics(spark, tables, out_dir=out)) == wanted
        newest = jobs.running_totals(spark, out).where(F.col("batch") == files - 1)
        assert _rows(newest.drop("batch")) == wanted


def test_large_stop_lists_change_no_counts(spark, data_root, scratch, monkeypatch):
    tables = _stream_tables(data_root, scratch, "ngram_lines", 2, None)
    counts, hours = (_rows(job(spark, tables, max_files_per_trigger=1)) for job in (jobs.streaming_fold_counts, jobs.streaming_hourly_ingest))
    monkeypatch.setattr("heldout.operators.corpus.INLINE_STOP_WORDS_LIMIT", 3)
    assert _rows(jobs.streaming_fold_counts(spark, tables, max_files_per_trigger=1)) == counts
    assert _rows(jobs.streaming_hourly_ingest(spark, tables, max_files_per_trigger=1)) == hours


def test_word_count_stream(spark, data_root, scratch):
    tables = _stream_tables(data_root, scratch, "text_lines", 3, None)
    streamed = jobs.streaming_word_count(spark, tables, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(terms.word_count(spark, tables, out_dir=os.path.join(scratch, "wc")))


def test_next_word_answers_stream(spark, data_root, scratch):
    tables = _stream_tables(data_root, scratch, "prefix_requests", 3, None)
    streamed = jobs.streaming_next_word_answers(spark, tables, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(requests.predict_next_word(spark, tables))


def test_upsert_raw_records_stream(spark, data_root, scratch):
    tables = _stream_tables(data_root, scratch, "ngram_lines", 3, None)
    streamed = jobs.streaming_upsert_raw_records(spark, tables, max_files_per_trigger=1)
    assert _rows(streamed) == _rows(corpus.upsert_raw_records(spark, tables, target=os.path.join(scratch, "keyed")))


def test_hourly_ingest_and_request_rate_streams(spark, data_root, scratch):
    tables = _stream_tables(data_root, scratch, "ngram_lines", 3, None)
    _split_table(os.path.join(data_root, "sf0.001", "prefix_requests.parquet"),
                 os.path.join(scratch, "req_tables", "prefix_requests.parquet"), 3)
    hourly_sql = """
    WITH t AS (
      SELECT written_at, split_part(value, chr(9), 1) AS ngram,
             (length(value) > 0 AND rtrim(value, chr(9)) = '') AS no_fields FROM ngram_lines
    ), k AS (
      SELECT written_at, NOT no_fields AND len(string_split(rtrim(ngram, ' '), ' ')) >= 3
             AND NOT list_has_any(string_split(rtrim(ngram, ' '), ' '), (SELECT list(word) FROM stop_words)) AS kept
      FROM t
    )
    SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, written_at)) AS window_start,
           count(*)::BIGINT AS n_records, count(*) FILTER (WHERE kept)::BIGINT AS n_kept
    FROM k GROUP BY 1"""
    assert_same_rows(jobs.streaming_hourly_ingest(spark, tables, max_files_per_trigger=1), tables, hourly_sql)
    rate_sql = """
    WITH r AS (SELECT DISTINCT ON (request_id) * FROM prefix_requests ORDER BY request_id)
    SELECT timezone('UTC', time_bucket(INTERVAL 10 MINUTE, requested_at)) AS window_start, client,
           count(*)::BIGINT AS n_requests, count(*) FILTER (WHERE prefix IS NULL)::BIGINT AS n_null_prefix
    FROM r GROUP BY ALL"""
    req_tables = os.path.join(scratch, "req_tables")
    assert_same_rows(jobs.streaming_request_rate(spark, req_tables, max_files_per_trigger=1), req_tables, rate_sql)


def test_streams_match_batch_on_odd_rows(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        return
    assert _rows(jobs.streaming_fold_counts(spark, odd, out_dir=os.path.join(scratch, "f"))) == _rows(
        model.corpus_fold_counts(spark, odd))
    assert _rows(jobs.streaming_corpus_statistics(spark, odd, out_dir=os.path.join(scratch, "s"))) == _rows(
        corpus.corpus_statistics(spark, odd))
    assert _rows(jobs.streaming_upsert_raw_records(spark, odd, out_dir=os.path.join(scratch, "u"))) == _rows(
        corpus.upsert_raw_records(spark, odd, target=os.path.join(scratch, "t")))


def test_upsert_stream_compacts_its_log(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    tables = _stream_tables(data_root, scratch, "ngram_lines", 5, None)
    out = os.path.join(scratch, "out")
    streamed = jobs.streaming_upsert_raw_records(spark, tables, out_dir=out, max_files_per_trigger=1)
    assert os.path.isdir(os.path.join(out, "table", "compacted"))
    assert _rows(streamed) == _rows(corpus.upsert_raw_records(spark, tables, target=os.path.join(scratch, "keyed")))
