"""The bitmap of keys keeps every row with a partner and few of the others."""

from pyspark.sql import functions as F

from heldout.llm.key_filter import may_match


def test_all_matches_and_few_other_rows_stay(spark):
    rows = spark.range(40_000).select(F.col("id").alias("a"), F.col("id").cast("string").alias("b"))
    keys = rows.where("a % 20 = 0")
    kept = may_match(rows, keys)
    assert kept.columns == rows.columns
    assert kept.join(keys, ["a", "b"]).count() == 2_000
    assert kept.count() < 2_000 + 38_000 // 5
    assert may_match(rows.union(rows), keys.select("b")).join(keys, "b").count() == 4_000


def test_a_full_bitmap_lets_rows_through_but_loses_none(spark):
    rows = spark.range(5_000).toDF("a")
    assert may_match(rows, rows.where("a < 1000"), max_words=1).where("a < 1000").count() == 1_000


def test_no_keys_keep_no_rows_and_nulls_count_as_a_key(spark):
    rows = spark.createDataFrame([(1,), (None,)], "a LONG")
    assert may_match(rows, rows.where("false")).count() == 0
    assert (None,) in may_match(rows, rows.where("a IS NULL")).collect()
