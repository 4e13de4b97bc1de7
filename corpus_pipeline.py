"""Prepare documents for training: five stages, each written as Parquet before the next reads it.

Toxic documents go; repeated lines are taken out of the texts; one document of
each group of near copies stays; the rest is mixed to target weights; and the
chosen texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm import byte_bpe, line_dedup, ngram_join, queries, source_mix, toxicity
from heldout.session import fresh_folder

MIX_SHARE = 0.9
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier, learned from the labels table, doesn't find toxic."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that occur earlier in the corpus; n_chars follows the text."""
    return line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group whose sets of 5-word shingles are alike by 0.8 or more."""
    return ngram_join.keep_one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with nine tenths of all words, each at most once, nearer to the target weights than what comes in."""
    chosen = source_mix.mix_sources(queries.with_length_class(docs), queries.MIX_LEVELS, queries.MIX_WEIGHTS, MIX_SHARE, max_epochs=1)
    return chosen.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every text."""
    return byte_bpe.encode_documents(docs, queries.vocabulary_file(VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = fresh_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
