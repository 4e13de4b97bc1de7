"""The model in steps: equal to one run, continued after any step, and safe with n-grams that fit no line."""

from __future__ import annotations

import os

import pytest

from heldout.plans import model, steps
from tests.tables import raw_lines, write_tables

# Made-up records: quotes, carriage returns, edge and doubled spaces, and n-grams with a line feed.
LINES = ['" red fox\t1990', " lead space x", "double  space y", "back\r return \r", "a b c\t1", "a b c\t2", "a b d", "x\ny z w\t3", "one two\nthree four", "\n"]


@pytest.fixture
def small(spark, scratch):
    return write_tables(spark, scratch, ngram_lines=raw_lines(LINES * 3), stop_words=[("the",)])


def test_continuing_after_any_step_changes_nothing(spark, tables, scratch):
    whole = sorted(model.trigram_model(spark, tables).collect())
    out = f"{scratch}/run"
    steps.count_step(model._raw(spark, tables), model._stop_words(spark, tables), out)
    with pytest.raises(FileNotFoundError):
        steps.estimation_step(spark, out)
    for _ in range(2):
        assert sorted(steps.trigram_model_in_steps(spark, tables, out).collect()) == whole
    # no step ran twice
    assert all(len(os.listdir(f"{out}/{name}")) == 1 for name in ("fold_counts", "corpus_total", "parameters", "probabilities", "ranked", "report"))


def test_an_unfinished_attempt_is_passed_over(spark, tables, scratch):
    out = f"{scratch}/run"
    os.makedirs(f"{out}/fold_counts/attempt=9")
    with open(f"{out}/fold_counts/attempt=9/part-00000", "w", encoding="utf-8") as f:
        f.write("half a li")
    assert sorted(steps.trigram_model_in_steps(spark, tables, out).collect()) == sorted(model.trigram_model(spark, tables).collect())


def test_records_with_a_line_feed_are_quarantined(spark, small, scratch):
    rows = steps.trigram_model_in_steps(spark, small, f"{scratch}/run").collect()
    assert {r.ngram for r in rows} == {'" red fox', " lead space x", "double  space y", "back\r return \r", "a b c", "a b d"}
    quarantined = spark.read.parquet(steps.finished(spark, f"{scratch}/run", "quarantine"))
    assert sorted(r.value for r in quarantined.collect()) == sorted(["x\ny z w\t3", "one two\nthree four", "\n"] * 3)


def test_the_whole_job_keeps_ngrams_with_a_line_feed(spark, small, scratch):
    rows = {r.ngram: r for r in model.trigram_model(spark, small, f"{scratch}/whole").collect()}
    assert {"x\ny z w", "one two\nthree four"} < set(rows) and len(rows) == 8
    counts = sorted(model.fold_counts_step(spark, small).collect())
    assert sorted(model.stage_tsv_roundtrip(spark, small).collect()) == counts and len(counts) == 8
    apart = spark.read.parquet(f"{scratch}/whole/quarantine/fold_counts")
    assert {r.ngram for r in apart.collect()} == {"x\ny z w", "one two\nthree four"}
    lines = spark.read.option("lineSep", "\n").text(f"{scratch}/whole/report").collect()
    assert len(lines) == 6


def test_counts_near_the_bigint_limit_still_give_a_report(spark, scratch):
    lines = [(f"a b {w}\t{2**62}\t{2**62 - 1}",) for w in "cd"]
    rows = model.resume_from_counts(spark, write_tables(spark, scratch, count_lines=lines)).collect()
    assert len(rows) == 2 and all(0 < r.probability < 1 for r in rows)
