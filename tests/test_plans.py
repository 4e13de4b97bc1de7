"""Physical plan shapes the jobs rely on at scale."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from heldout.operators.ranking import with_position
from heldout.plans import analysis, corpus, model, terms
from heldout.sources.stages import write_unprintable


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_broadcasts_class_tables_and_limits_before_the_shuffle(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(analysis.top_k_continuations(spark, tables))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_counting_scans_only_needed_columns_with_partial_aggregation(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(model.corpus_fold_counts(spark, tables))
    assert "ReadSchema: struct<key:bigint,value:string,shard:string>" in plan
    assert "partial_count" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_no_python_evaluation_in_batch_plans(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for df in (corpus.corpus_statistics(spark, tables), terms.word_count_from_documents(spark, tables),
               analysis.prefix_fanout(spark, tables)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_positions_count_the_rows_of_each_file_once(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("a"), "id")
    placed = with_position(rows, [F.col("a").asc(), F.col("id").desc()])
    plan = _plan(placed)
    assert "Window" not in plan and "Aggregate" not in plan  # else each use of the result would count them again
    want = sorted(((i % 7, i) for i in range(1000)), key=lambda r: (r[0], -r[1]))
    assert [(r.a, r.id) for r in sorted(placed.collect(), key=lambda r: r.position)] == want


def test_counts_are_searched_for_line_feeds_only_when_there_are_some(spark, scratch, monkeypatch):
    files = {}

    def noted(df, path):
        files[path] = len(df.inputFiles())
        write_unprintable(df, path)

    monkeypatch.setattr(model, "write_unprintable", noted)
    for name, rows in {"none": [], "plain": [("a b c", 1, 0)], "broken": [("a b c", 1, 0), ("a b\nc d", 0, 2)]}.items():
        saved = model._save_counts(spark.createDataFrame(rows, model.COUNTS_SCHEMA), f"{scratch}/{name}")
        assert sorted(tuple(r) for r in saved.collect()) == sorted(rows)
        path = f"{scratch}/{name}/quarantine/fold_counts"
        assert (files[path] > 0) == (name == "broken")
        assert [tuple(r) for r in spark.read.parquet(path).collect()] == rows[1:]
