"""Hand-worked examples of the model, the report, folds and the term count."""

from __future__ import annotations

import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from heldout.operators import corpus as C
from heldout.operators.estimation import class_table, fit, pivot_parameters
from heldout.operators.ranking import (
    rank_all_within_prefix,
    rank_within_prefix,
    ranked_report,
    report_line,
    top_k_continuations,
    with_prefix_word,
)
from heldout.plans import corpus as corpus_jobs
from heldout.plans import model as model_jobs
from heldout.plans import requests as request_jobs
from heldout.plans import terms as term_jobs
from heldout.sources.stages import write_single_ordered_file
from tests.tables import T0, raw_lines, write_tables

TAIL = "\t1990\t7\t5\t3"
# Invented n-gram lines covering every token-splitting rule.
RAW = [
    "red fox runs" + TAIL,   # kept, counts once whatever the tail says
    "red fox runs",          # kept, no tab needed
    "red fox" + TAIL,        # two tokens
    "the red fox" + TAIL,    # stop word
    "The old dog" + TAIL,    # case-sensitive match: kept
    "red fox the," + TAIL,   # 'the,' is not 'the'
    "red fox runs fast" + TAIL,
    "red  fox" + TAIL,       # inner empty token counts
    " red fox" + TAIL,       # leading empty token counts
    "red fox " + TAIL,       # trailing empty token does not
    '" red fox' + TAIL,      # quote is data
    "",                      # one empty token
    "\t\t",                  # no fields
]
STOP = [("the",), ("of",)]

COUNTS = [
    ("red fox runs", 3, 2), ("red fox jumps", 1, 2), ("red fox sleeps", 1, 0), ("red fox hides", 1, 0),
    ("old dog barks", 0, 1), ("old dog sleeps", 2, 4), ("The old dog", 2, 1),
]
EXPECTED_P = {
    "red fox runs": Fraction(6, 60), "red fox jumps": Fraction(6, 100), "red fox sleeps": Fraction(4, 100),
    "red fox hides": Fraction(4, 100), "old dog barks": Fraction(3, 60), "old dog sleeps": Fraction(7, 60),
    "The old dog": Fraction(7, 80),
}
REPORT = [
    "The old dog\t0.087500000000",
    "old dog sleeps\t0.116666666667",
    "old dog barks\t0.050000000000",
    "red fox runs\t0.100000000000",
    "red fox jumps\t0.060000000000",
    "red fox hides\t0.040000000000",
    "red fox sleeps\t0.040000000000",
]


def test_raw_record_rules(spark, scratch):
    tables = write_tables(spark, scratch, ngram_lines=raw_lines(RAW), stop_words=STOP)
    stats = corpus_jobs.corpus_statistics(spark, tables).first()
    assert (stats.n_input, stats.n_kept, stats.n_distinct) == (13, 8, 7)
    reasons = {r.reason: r.n_records for r in corpus_jobs.rejected_records_by_reason(spark, tables).collect()}
    assert reasons == {"no_fields": 1, "too_few_tokens": 3, "stop_word": 1}
    kept = {r.ngram for r in corpus_jobs.filter_stop_words(spark, tables).collect()}
    assert kept == {"red fox runs", "The old dog", "red fox the,", "red fox runs fast", "red  fox", " red fox", '" red fox'}


def test_class_tables_and_probabilities(spark):
    counts = spark.createDataFrame(COUNTS, "ngram STRING, c0 BIGINT, c1 BIGINT")
    classes = {r.r: (r.nr0, r.tr01, r.nr1, r.tr10) for r in class_table(counts).collect()}
    assert classes == {0: (1, 1, 2, 2), 1: (3, 2, 2, 2), 2: (2, 5, 2, 4), 3: (1, 2, 0, 0), 4: (0, 0, 1, 2)}
    model = fit(counts)
    assert model.n == 20
    got = {r.ngram: r.probability for r in model.probabilities().collect()}
    assert got == pytest.approx({k: float(v) for k, v in EXPECTED_P.items()}, rel=1e-12)


def test_large_counts_do_not_change_probabilities(spark):
    scale = 10**9
    counts = spark.createDataFrame([(g, a * scale, b * scale) for g, a, b in COUNTS], "ngram STRING, c0 BIGINT, c1 BIGINT")
    got = {r.ngram: r.probability for r in fit(counts).probabilities().collect()}
    assert got == pytest.approx({k: float(v) for k, v in EXPECTED_P.items()}, rel=1e-12)


def test_pivot_ignores_line_order_and_unknown_tags(spark):
    rows = [("g", "TR10", 4), ("g", "nr0", 9), ("g", "NR0", 1), ("g", "NR2", 7), ("g", "NR0", 3), ("h", "NR1", 2)]
    df = spark.createDataFrame(rows, "ngram STRING, param STRING, param_value BIGINT")
    for frame in (df, df.orderBy(F.rand(3)).repartition(3)):
        got = {r.ngram: (r.nr0, r.nr1, r.tr01, r.tr10) for r in pivot_parameters(frame).collect()}
        assert got == {"g": (3, 0, 0, 4), "h": (0, 2, 0, 0)}


def test_report_file_bytes(spark, scratch):
    counts = spark.createDataFrame(COUNTS, "ngram STRING, c0 BIGINT, c1 BIGINT")
    report = ranked_report(fit(counts).probabilities())
    write_single_ordered_file(report, f"{scratch}/report", report_line(report))
    parts = [p for p in sorted(os.listdir(f"{scratch}/report")) if p.startswith("part-")]
    assert len(parts) == 1
    with open(f"{scratch}/report/{parts[0]}", encoding="utf-8") as f:
        assert f.read().splitlines() == REPORT
    positions = [r.position for r in report.orderBy("position").collect()]
    assert positions == list(range(1, 8))


def test_top_k_for_one_prefix(spark):
    counts = spark.createDataFrame(COUNTS, "ngram STRING, c0 BIGINT, c1 BIGINT")
    top = top_k_continuations(fit(counts).probabilities(), 3).where(F.col("prefix") == "red fox")
    assert [r.word for r in top.orderBy("rank").collect()] == ["runs", "jumps", "hides"]


def test_twelve_decimals_round_half_up(spark):
    row = spark.range(1).select(F.format_string("%.12f", F.lit(1 / 8192)).alias("t")).first()
    assert row.t == "0.000122070313"


def test_folds_follow_the_seeded_hash(spark):
    ids = spark.createDataFrame([("1:0",), ("1:1",), ("1:3",), ("1:5",)], "record_id STRING")
    got = {r.record_id: r.fold for r in C.assign_folds(ids).collect()}
    assert got == {"1:0": 1, "1:1": 1, "1:3": 0, "1:5": 0}


def test_term_count_rules(spark, scratch):
    # Invented catalogue lines covering the comma-splitting and trimming rules.
    values = ["bus, Car ,bus", "red car,,BUS,,", ",,,", "", "\tcar\t,straße"]
    lines = [(i, v, None, T0) for i, v in enumerate(values)]
    tables = write_tables(spark, scratch + "/t", text_lines=lines)
    got = {r.term: r.n for r in term_jobs.word_count(spark, tables, out_dir=scratch + "/out").collect()}
    assert got == {"BUS": 3, "CAR": 2, "": 2, "RED CAR": 1, "STRASSE": 1}
    with open(next(os.path.join(scratch, "out/term_counts", p) for p in os.listdir(scratch + "/out/term_counts")
                   if p.startswith("part-") and os.path.getsize(os.path.join(scratch, "out/term_counts", p)) > 0),
              encoding="utf-8") as f:
        assert all(line.count("\t") == 1 for line in f.read().splitlines())


def test_large_stop_list_join_path_matches_inline(spark, scratch, monkeypatch):
    tables = write_tables(spark, scratch, ngram_lines=raw_lines(RAW), stop_words=STOP)
    inline = sorted(r.ngram for r in corpus_jobs.filter_stop_words(spark, tables).collect())
    monkeypatch.setattr(C, "INLINE_STOP_WORDS_LIMIT", 1)
    joined = sorted(r.ngram for r in corpus_jobs.filter_stop_words(spark, tables).collect())
    assert joined == inline
    stats = corpus_jobs.corpus_statistics(spark, tables).first()
    assert (stats.n_input, stats.n_kept, stats.n_distinct) == (13, 8, 7)


def test_model_job_refuses_an_existing_folder(spark, scratch):
    tables = write_tables(spark, scratch + "/t", ngram_lines=raw_lines(RAW), stop_words=STOP)
    model_jobs.fold_counts_step(spark, tables, out_dir=scratch + "/out")
    with pytest.raises(Exception):
        model_jobs.fold_counts_step(spark, tables, out_dir=scratch + "/out")


def test_full_ranking_equals_window_ranking(spark):
    counts = spark.createDataFrame(COUNTS, "ngram STRING, c0 BIGINT, c1 BIGINT")
    p = with_prefix_word(fit(counts).probabilities().select("ngram", "probability"))
    by_window = sorted((r.prefix, r.rank, r.ngram) for r in rank_within_prefix(p).collect())
    by_sort = sorted((r.prefix, r.rank, r.ngram) for r in rank_all_within_prefix(p).collect())
    assert by_window == by_sort


def test_huge_k_uses_the_full_ranking(spark, monkeypatch):
    counts = spark.createDataFrame(COUNTS, "ngram STRING, c0 BIGINT, c1 BIGINT")
    probabilities = fit(counts).probabilities()
    asked = spark.createDataFrame([(1, "red fox", 2), (2, "old dog", 10)], "request_id BIGINT, prefix STRING, wanted INT")
    expected = sorted(tuple(r) for r in request_jobs.answer_requests(asked, probabilities).collect())
    monkeypatch.setattr(request_jobs, "WINDOW_RANK_LIMIT", 1)
    assert sorted(tuple(r) for r in request_jobs.answer_requests(asked, probabilities).collect()) == expected
    assert len(expected) == 4


def test_class_tables_beyond_the_broadcast_limit_join_by_shuffle(spark, data_root, monkeypatch):
    counts = model_jobs.corpus_fold_counts(spark, os.path.join(data_root, "sf0.001"))
    broadcast = fit(counts)
    assert broadcast.broadcast
    expected = sorted(tuple(r) for r in broadcast.probabilities().collect())
    shuffled = fit(counts, broadcast_rows=1)
    assert not shuffled.broadcast
    assert sorted(tuple(r) for r in shuffled.probabilities().collect()) == expected


def test_large_stop_list_gives_the_same_model_from_documents(spark, tables, monkeypatch):
    from heldout.operators import corpus as operators

    want = {(r.ngram, r.c0, r.c1) for r in model_jobs.document_fold_counts(spark, tables).collect()}
    monkeypatch.setattr(operators, "INLINE_STOP_WORDS_LIMIT", 1)
    assert {(r.ngram, r.c0, r.c1) for r in model_jobs.document_fold_counts(spark, tables).collect()} == want


def test_documents_are_counted_in_parts_of_bounded_size(spark, scratch, monkeypatch):
    texts = [" ".join(f"w{i * k % 97}" for k in range(40)) for i in range(1200)] + [None, "", "two words", "a  b\n\tc"]
    rows = [(i % 1000, text) for i, text in enumerate(texts)] + [(None, "a b c"), (7, "a b c"), (7, "a b c")]
    cores = spark.sparkContext.defaultParallelism
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").withColumns({"lang": F.lit("en"), "source": F.lit("s"), "n_chars": F.lit(1).cast("bigint")})
    documents.repartition(cores).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("w5",)], "word STRING").write.parquet(f"{scratch}/stop_words.parquet")
    want = sorted(tuple(r) for r in model_jobs.document_fold_counts(spark, scratch).collect())
    stored = spark.read.parquet(f"{scratch}/documents.parquet")
    assert C.in_small_parts(stored).rdd.getNumPartitions() == stored.rdd.getNumPartitions()

    size = sum(os.path.getsize(f"{scratch}/documents.parquet/{f}") for f in os.listdir(f"{scratch}/documents.parquet") if f.endswith(".parquet"))
    monkeypatch.setattr(C, "TEXT_PART_BYTES", size // (5 * cores))
    assert C.in_small_parts(stored).rdd.getNumPartitions() >= 5 * cores
    counts = model_jobs.document_fold_counts(spark, scratch)
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in counts.collect()) == want


def test_an_existing_output_folder_is_refused(spark, tables, scratch):
    with open(os.path.join(scratch, "other.txt"), "w") as f:
        f.write("kept")
    for job in (model_jobs.trigram_model, model_jobs.fold_counts_step, term_jobs.word_count):
        with pytest.raises(FileExistsError):
            job(spark, tables, out_dir=scratch)
    assert os.listdir(scratch) == ["other.txt"]


def test_counts_near_the_bigint_limit_give_a_probability(spark):
    largest = 2**63 - 1
    counts = spark.createDataFrame([("a b c", largest, 1), ("a b d", largest, largest)], "ngram STRING, c0 BIGINT, c1 BIGINT")
    model = fit(counts)
    total = 3 * largest + 1
    assert model.n == total
    found = {r.ngram: r.probability for r in model.probabilities().collect()}
    assert found == {"a b c": pytest.approx((largest + 1 + largest) / (total * 3)), "a b d": pytest.approx((largest + 1 + largest) / (total * 3))}
