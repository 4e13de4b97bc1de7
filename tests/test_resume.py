"""Restarting from saved stage files gives the same report as an uninterrupted run."""

from __future__ import annotations

import os

from heldout.plans import model

REPORT_COLUMNS = ["ngram", "report_ngram", "probability", "probability_text", "position"]


def _as_table(spark, text_folder: str, table_path: str) -> None:
    spark.read.schema("value STRING").option("lineSep", "\n").text(text_folder).write.parquet(table_path)


def _rows(df):
    return sorted(tuple(r[c] for c in REPORT_COLUMNS) for r in df.collect())


def test_resumed_runs_equal_the_fused_run(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    fused_dir = os.path.join(scratch, "fused")
    fused = _rows(model.trigram_model(spark, tables, out_dir=fused_dir))

    saved = os.path.join(scratch, "saved_tables")
    os.makedirs(saved)
    _as_table(spark, os.path.join(fused_dir, "fold_counts"), os.path.join(saved, "count_lines.parquet"))
    _as_table(spark, os.path.join(fused_dir, "parameters"), os.path.join(saved, "param_lines.parquet"))
    _as_table(spark, os.path.join(fused_dir, "corpus_total"), os.path.join(saved, "total_lines.parquet"))
    _as_table(spark, os.path.join(fused_dir, "probabilities"), os.path.join(saved, "probability_lines.parquet"))

    assert _rows(model.resume_from_counts(spark, saved, out_dir=os.path.join(scratch, "r1"))) == fused
    assert _rows(model.resume_from_parameters(spark, saved, out_dir=os.path.join(scratch, "r2"))) == fused

    report = model.sort_report_step(spark, saved, out_dir=os.path.join(scratch, "r3"))
    expected = sorted((r[1], r[2], r[3], r[4]) for r in fused)
    assert sorted(tuple(r) for r in report.select("report_ngram", "probability", "probability_text", "position").collect()) == expected


def test_report_file_equals_positions(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "run")
    report = model.trigram_model(spark, tables, out_dir=out)
    lines = []
    for part in sorted(p for p in os.listdir(os.path.join(out, "report")) if p.startswith("part-")):
        with open(os.path.join(out, "report", part), encoding="utf-8") as f:
            lines += f.read().splitlines()
    expected = [f"{r.report_ngram}\t{r.probability_text}" for r in report.orderBy("position").collect()]
    assert lines == expected
