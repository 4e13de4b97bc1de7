"""Sums of long arrays over tasks, and the memory that hashing takes."""

import tracemalloc

import numpy as np
import pyarrow as pa

from heldout.llm import words


def test_total_adds_up_in_pieces_and_without_a_second_worker_per_task(spark, monkeypatch):
    monkeypatch.setattr(words, "PIECE", 3)
    monkeypatch.setattr(words, "TASKS", 2)
    rows = spark.range(100, numPartitions=5)
    monkeypatch.setattr(type(rows), "rdd", None)

    def count(batches):
        return sum((np.bincount(b.column("id").to_numpy() % 8, minlength=8) for b in batches), np.zeros(8, np.int64))

    assert words.total(rows, count, 8).tolist() == [13, 13, 13, 13, 12, 12, 12, 12]
    assert words.total(rows.where("false"), count, 8).tolist() == [0] * 8


def test_hashing_long_columns_takes_little_memory():
    texts = pa.array(["some words of a text " * 500] * 800)  # 8 MB
    tracemalloc.start()
    for part in words.text_slices(iter([pa.record_batch({"text": texts})])):
        words.WordHashes(part.column("text"), lower=True).shingle_sets(3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 << 20
