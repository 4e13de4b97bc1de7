"""Jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

They run the operators of this package with production settings over whole
tables and return one row per document with compact columns that can be checked.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm import byte_bpe, fingerprints, line_dedup, ngram_join, quality_rules, source_mix, span_dedup, token_alignment, token_files, toxicity
from heldout.session import fresh_folder

END_OF_TEXT = 1
WORD_VOCABULARY = 49_408
# The tree is length class, language, source. Paths without a weight weigh 1.
MIX_LEVELS = ["length_class", "lang", "source"]
MIX_WEIGHTS = {("short",): 1.0, ("article",): 3.0, ("long",): 2.0, ("short", "en"): 3.0, ("article", "en"): 3.0, ("long", "en"): 3.0}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """A fifth of the documents, by doc_id, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are alike by 0.9 or more, and how many others each is alike."""
    rows = ngram_join.similar_documents(_table(spark, tables_dir, "documents"), size=3, percent=90)
    return rows.select("doc_id", "n_shingles", "component_id", "n_links")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels that are not held out."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.where(~is_held_out()))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and list what the files hold."""
    tokens = token_files.tokenize_words(_table(spark, tables_dir, "documents"), vocabulary_file("word_bpe_49k.json"), WORD_VOCABULARY, END_OF_TEXT)
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(tokens, folder, WORD_VOCABULARY)
    rows = token_files.read_token_files(spark, folder)
    return rows.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def texts_without_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without spans of 50 or more words that an earlier document has."""
    rows = span_dedup.remove_repeated_spans(_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def fingerprints_of_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they say the texts are.

    In the copy the second half of the text gives way to the beginning of the next document.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fingerprints.with_next_document(fingerprints.with_fingerprint(docs, "text", "fingerprint"), ["text", "fingerprint"])
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half)))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       "fingerprint", F.col("next.fingerprint").alias("next_fingerprint"), "edited")
    rows = fingerprints.with_fingerprint(rows, "edited", "edited_fingerprint")
    return rows.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(_table(spark, tables_dir, "documents"), ranks), ranks)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document and whether the learned quality rules keep it."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    rows = quality_rules.text_statistics(docs.select("doc_id", "text"))
    rules = quality_rules.learn_rules(rows.join(labels.select("doc_id", "quality"), "doc_id"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       quality_rules.passes(rules).alias("kept"))


def with_length_class(docs: DataFrame) -> DataFrame:
    """Add the top level of the mix: short texts, articles and long texts, by characters."""
    n = F.length("text")
    return docs.withColumn("length_class", F.when(n < 1000, "short").when(n < 20_000, "article").otherwise("long"))


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mix of half of all words, by length class, language and source, and how often each is used."""
    docs = with_length_class(_table(spark, tables_dir, "documents"))
    return source_mix.mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS).select("doc_id", *MIX_LEVELS, "n_words", "epochs")


def texts_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the lines that an earlier place has, up to one word."""
    return line_dedup.remove_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def token_alignment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its linked pairs are in the corpus."""
    docs, postings = token_alignment.align_documents(
        _table(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model"))
    return token_alignment.score_documents(docs, postings).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
