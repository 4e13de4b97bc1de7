"""Stage files, SequenceFiles and keyed tables round-trip without loss."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from heldout.__main__ import main
from heldout.plans import model

from heldout.operators.tables import merge_into_keyed_table, read_keyed_table
from heldout.plans.terms import word_count_text_files
from heldout.sources.stages import read_total, read_tsv, write_single_ordered_file, write_total, write_tsv
from heldout.sources.tables import read_sequence_file_records, spread_few_files
from tests.tables import T0

# N-grams that break naive CSV handling: quotes, edge spaces, accents, backslashes, length.
ODD_NGRAMS = ['" red fox', " lead space x", "double  space y", "straße café ü", "back\\slash z",
              "quote\"inside w", "x" * 5000 + " y z", "'single' q r", ""]


def test_counts_roundtrip_byte_for_byte(spark, scratch):
    rows = [(g, i, 2**40 + i) for i, g in enumerate(ODD_NGRAMS)]
    df = spark.createDataFrame(rows, "ngram STRING, c0 BIGINT, c1 BIGINT")
    write_tsv(df, f"{scratch}/counts", ["ngram", "c0", "c1"])
    back = read_tsv(spark, f"{scratch}/counts", "ngram STRING, c0 BIGINT, c1 BIGINT")
    assert sorted(back.collect()) == sorted(df.collect())


def test_total_roundtrip(spark, scratch):
    write_total(spark, 2_245_444_717, f"{scratch}/n")
    assert read_total(spark, f"{scratch}/n").first().n == 2_245_444_717


def test_sequence_file_records(spark, scratch):
    # Keys from 2**32 up are written as LongWritable.
    pairs = [(2**32 + i, v) for i, v in enumerate(["red fox runs\t1990\t1", "", "\t\t"])]
    spark.sparkContext.parallelize(pairs, 2).saveAsSequenceFile(f"{scratch}/seq")
    got = read_sequence_file_records(spark, f"{scratch}/seq")
    assert got.schema.simpleString() == "struct<key:bigint,value:string,shard:string>"
    assert sorted((r.key, r.value) for r in got.collect()) == sorted(pairs)
    assert {r.shard for r in got.collect()} <= {"part-00000", "part-00001"}


def test_keyed_table_merge_is_idempotent_and_order_free(spark, scratch):
    schema = "shard STRING, key BIGINT, value STRING, written_at TIMESTAMP"
    rows = [("a", 1, "x", T0), ("a", 1, "x", T0), ("a", 2, "y", T0), ("b", 1, "z", T0)]
    df = spark.createDataFrame(rows, schema)
    first = merge_into_keyed_table(spark, f"{scratch}/t1", df, ["shard", "key"], "written_at")
    again = merge_into_keyed_table(spark, f"{scratch}/t1", df, ["shard", "key"], "written_at")
    assert sorted(first.collect()) == sorted(again.collect())
    assert first.count() == 3
    part1, part2 = df.where(F.col("key") == 1), df.where(F.col("key") == 2)
    merge_into_keyed_table(spark, f"{scratch}/t2", part2, ["shard", "key"], "written_at")
    merge_into_keyed_table(spark, f"{scratch}/t2", part1, ["shard", "key"], "written_at")
    assert sorted(read_keyed_table(spark, f"{scratch}/t2", schema).collect()) == sorted(first.collect())
    replay = merge_into_keyed_table(spark, f"{scratch}/t3", df, ["shard", "key"], "written_at", version=0)
    replayed = merge_into_keyed_table(spark, f"{scratch}/t3", df, ["shard", "key"], "written_at", version=0)
    assert sorted(replay.collect()) == sorted(replayed.collect())


def test_word_count_over_text_files(spark, scratch):
    # Invented catalogue lines, written as two plain text files.
    with open(f"{scratch}/a.txt", "w", encoding="utf-8") as f:
        f.write("bus, Car ,bus\nred car,,BUS,,\n")
    with open(f"{scratch}/b.txt", "w", encoding="utf-8") as f:
        f.write(",,,\n\n\tcar\t,straße\n")
    got = {r.term: r.n for r in word_count_text_files(spark, f"{scratch}/*.txt", out_dir=f"{scratch}/out").collect()}
    assert got == {"BUS": 3, "CAR": 2, "": 2, "RED CAR": 1, "STRASSE": 1}


def test_ordered_part_files_concatenate_to_the_report(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    report = model.trigram_model(spark, tables, out_dir=f"{scratch}/run", single_file=False)
    parts = sorted(p for p in os.listdir(f"{scratch}/run/report") if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(f"{scratch}/run/report/{p}", encoding="utf-8") as f:
            lines += f.read().splitlines()
    assert lines == [f"{r.report_ngram}\t{r.probability_text}" for r in report.orderBy("position").collect()]


def test_single_report_file_holds_the_ordered_parts(spark, scratch):
    texts = ["b", "", "two\rparts", "\r", " c ", "ü\t1", "lost\nline"] * 40
    rows = spark.createDataFrame(list(enumerate(texts)), "position BIGINT, text STRING").repartition(7)
    write_single_ordered_file(rows, f"{scratch}/one", F.col("text"))
    files = [p for p in os.listdir(f"{scratch}/one") if p.startswith("part-")]
    assert len(files) == 1
    with open(f"{scratch}/one/{files[0]}", "rb") as f:
        assert f.read() == "".join(f"{t}\n" for t in texts if t != "lost\nline").encode()


def test_command_line_runs_a_job(spark, data_root, scratch):
    assert main(["word_count", os.path.join(data_root, "sf0.001"), f"{scratch}/wc"]) == 0
    assert any(p.startswith("part-") for p in os.listdir(f"{scratch}/wc/term_counts"))


def test_a_table_of_one_file_is_spread_by_its_size(spark, scratch):
    spark.range(5000).selectExpr("id AS doc_id", "'some text' AS text").coalesce(1).write.parquet(f"{scratch}/one")
    parts = 3 * spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        spread = spread_few_files(spark.read.parquet(f"{scratch}/one"))
        assert spread.rdd.getNumPartitions() == parts and spread.distinct().count() == 5000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
