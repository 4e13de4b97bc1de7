"""Raw n-gram records: parsing, filtering, fold assignment and load statistics.

A raw record is one line of an n-gram export; only the text before its first
tab (the n-gram) matters. A record is *kept* when its n-gram has at least
three space-separated tokens and none of them is a stop word. Kept records
are split into two folds by a seeded hash of the record id, so the split is
reproducible and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heldout.functions.text import (
    before_first_tab,
    contains_any_token,
    long_ngram_tokens,
    md5_bucket,
    only_tabs,
    token_count,
)
from heldout.session import cut_lineage

MIN_TOKENS = 3
DEFAULT_SEED = 42

# Stop lists up to this many distinct entries are compiled into the filter as
# a constant hash set; larger lists are matched with a join instead.
INLINE_STOP_WORDS_LIMIT = 100_000

REASON_NO_FIELDS = "no_fields"
REASON_TOO_FEW_TOKENS = "too_few_tokens"
REASON_STOP_WORD = "stop_word"
REJECT_REASONS = [REASON_NO_FIELDS, REASON_TOO_FEW_TOKENS, REASON_STOP_WORD]

# Tokens of the ``ngram`` column of an n-gram of at least two tokens, as SQL.
NGRAM_TOKENS_SQL = "split(rtrim(ngram), ' ', -1)"

StopWords = DataFrame | Iterable[str]


def record_id(*parts) -> Column:
    """Record ids like ``shard:key``: the parts as decimal text joined by colons."""
    return F.concat_ws(":", *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in parts])


def parse_ngram_records(raw: DataFrame, id_cols=("shard", "key")) -> DataFrame:
    """Raw records to (record_id, ngram); rows made only of tabs are dropped."""
    return raw.where(~only_tabs(F.col("value"))).select(
        record_id(*id_cols).alias("record_id"),
        before_first_tab("value").alias("ngram"),
    )


def stop_word_list(stop_words: StopWords, limit: int | None = None) -> list[str] | None:
    """Distinct stop words as a sorted list, or None when there are more than ``limit``.

    Entries are used exactly as stored; only the bounded, distinct list ever
    reaches the driver.
    """
    if limit is None:
        limit = INLINE_STOP_WORDS_LIMIT
    if not isinstance(stop_words, DataFrame):
        return sorted({w for w in stop_words if w is not None})
    rows = (
        stop_words.select(F.col("word"))
        .where(F.col("word").isNotNull())
        .distinct()
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        return None
    return sorted(r[0] for r in rows)


def with_stop_flag(df: DataFrame, stop_words: StopWords, tokens: Column, out: str = "has_stop_word") -> DataFrame:
    """Add ``out``: whether any element of the array ``tokens`` is a stop word.

    Small lists become a constant hash set tested inside ``exists`` (one
    pass, no shuffle). Whether an n-gram has a stop word depends on nothing but
    the n-gram, so for larger lists the distinct n-grams that have one are found
    with a join and saved, and the rows of ``df`` are matched by ``ngram``.
    """
    words = stop_word_list(stop_words)
    if words is not None:
        return df.withColumn(out, F.exists(tokens, lambda t: t.isin(words)))
    hits = (
        df.select("ngram", F.explode(F.array_distinct(tokens)).alias("_token"))
        .join(stop_words.select(F.col("word").alias("_token")).distinct(), "_token", "left_semi")
        .select("ngram")
        .distinct()
        .withColumn(out, F.lit(True))
    )
    return df.join(cut_lineage(hits, "stopped-ngrams"), "ngram", "left").fillna(False, subset=[out]).select(*df.columns, out)


def _drop_stop_word_records(records: DataFrame, stop_words: StopWords) -> DataFrame:
    """Records (n-grams of at least two tokens) with no token equal to a stop word."""
    words = stop_word_list(stop_words)
    if words is not None:
        return records.where(~contains_any_token(NGRAM_TOKENS_SQL, words))
    tokens = long_ngram_tokens(F.col("ngram"))
    return with_stop_flag(records, stop_words, tokens, "_stop").where(~F.col("_stop")).drop("_stop")


def annotate_records(raw: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add ``ngram`` and ``reason``: the first rule a record fails, null when kept.

    Rules in order: no_fields (value made only of tabs), too_few_tokens (fewer
    than three tokens), stop_word (a token equals a stop word).
    """
    with_ngram = raw.withColumn("ngram", before_first_tab("value"))
    words = stop_word_list(stop_words)
    long_enough = token_count(F.col("ngram")) >= MIN_TOKENS
    if words is not None:
        has_stop = contains_any_token(NGRAM_TOKENS_SQL, words)
        flagged = with_ngram
    else:
        flagged = with_stop_flag(with_ngram, stop_words, long_ngram_tokens(F.col("ngram")), "_stop")
        has_stop = F.col("_stop")
    reason = (
        F.when(only_tabs(F.col("value")), F.lit(REASON_NO_FIELDS))
        .when(~long_enough, F.lit(REASON_TOO_FEW_TOKENS))
        .when(has_stop, F.lit(REASON_STOP_WORD))
    )
    return flagged.withColumn("reason", reason).drop("_stop")


def filter_min_tokens(records: DataFrame, n: int = MIN_TOKENS) -> DataFrame:
    """Keep records whose n-gram has at least ``n`` (>= 2) tokens; longer n-grams pass whole."""
    return records.where(token_count(F.col("ngram")) >= n)


def filter_stop_words(records: DataFrame, stop_words: StopWords) -> DataFrame:
    """Among records of at least three tokens, drop those with a stop-word token (exact match)."""
    return _drop_stop_word_records(filter_min_tokens(records), stop_words)


def kept_records(records: DataFrame, stop_words: StopWords) -> DataFrame:
    """Records with at least three tokens and no stop word, columns unchanged."""
    return filter_stop_words(records, stop_words)


def fold_of(record_id_col: Column, seed: int = DEFAULT_SEED) -> Column:
    """Fold 0 or 1 of a record: md5 of ``seed:record_id``, first 8 hex digits, mod 2."""
    return md5_bucket(F.concat(F.lit(f"{seed}:"), record_id_col), 2)


def assign_folds(records: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold`` to each record; it depends on the record id only, never on the n-gram."""
    return records.withColumn("fold", fold_of(F.col("record_id"), seed))


def folded_records(raw: DataFrame, stop_words: StopWords, seed: int = DEFAULT_SEED) -> DataFrame:
    """Raw ``(shard, key, value)`` records to kept (record_id, ngram, fold)."""
    return assign_folds(kept_records(parse_ngram_records(raw), stop_words), seed)


# Texts longer than this many characters are split into blocks of token
# positions, so one very large document is spread over many tasks.
LONG_TEXT_CHARS = 1_000_000
TOKEN_BLOCK = 100_000


# Stored size of the documents whose n-grams one task counts. Each token starts an
# n-gram that the count keeps in memory, which takes some twenty times this size.
TEXT_PART_BYTES = 8 << 20


def in_small_parts(documents: DataFrame, part_bytes: int | None = None) -> DataFrame:
    """Deal out stored documents so that a task gets about ``part_bytes`` of them.

    A scan gives a task a whole row group at least, whose distinct n-grams may
    not fit its memory; they are then sorted and spilled, though they take many
    times the space of the text. The text is sent instead. Tables that hold less
    than that size for each core are returned unchanged.
    """
    stored = documents._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    parts = -(-stored // (part_bytes or TEXT_PART_BYTES))
    if parts <= documents.sparkSession.sparkContext.defaultParallelism:
        return documents
    return documents.repartition(parts, *documents.columns)


def _records_by_pattern(docs: DataFrame, n: int) -> DataFrame:
    """Records of whitespace-normalised texts: one look-ahead match per token start."""
    window = " ".join(["[^ ]+"] * n)
    grams = F.regexp_extract_all(F.col("_text"), F.lit(f"(?<![^ ])(?=({window}))"), 1)
    return docs.select("_doc", F.posexplode(grams).alias("_pos", "ngram"))


def _records_by_blocks(docs: DataFrame, n: int) -> DataFrame:
    """Records of very long texts, built per block of ``TOKEN_BLOCK`` token positions.

    Each token goes to its block, and the first ``n - 1`` tokens of a block
    also go to the previous one, so every n-gram lies inside one block. A
    block is a window of bounded size, ordered by position.
    """
    tokens = docs.select("_doc", F.posexplode(F.split(F.col("_text"), " ", -1)).alias("_pos", "_tok"))
    block = F.floor(F.col("_pos") / TOKEN_BLOCK)
    own = tokens.withColumn("_block", block)
    carried = tokens.where(((F.col("_pos") % TOKEN_BLOCK) < n - 1) & (F.col("_pos") >= TOKEN_BLOCK)).withColumn(
        "_block", block - 1
    )
    w = Window.partitionBy("_doc", "_block").orderBy("_pos")
    following = [F.lead("_tok", k).over(w) for k in range(1, n)]
    grams = own.unionByName(carried).select(
        "_doc", "_pos", "_block", F.concat_ws(" ", F.col("_tok"), *following).alias("ngram"),
        following[-1].isNotNull().alias("_complete"),
    )
    return grams.where(F.col("_complete") & (F.floor(F.col("_pos") / TOKEN_BLOCK) == F.col("_block"))).select(
        "_doc", "_pos", "ngram"
    )


def ngram_records_from_text(documents: DataFrame, n: int = 3, id_col: str = "doc_id", text_col: str = "text",
                            split_long_texts: bool = False) -> DataFrame:
    """One record per ``n`` consecutive tokens of each document.

    Tokens are maximal runs of characters other than space, tab, carriage
    return and newline, read across line breaks. ``record_id`` is
    ``doc_id:p`` for the record starting at token ``p``. White space is first
    collapsed to single spaces; one regular expression then captures, at
    every token start, the ``n`` tokens from there. This is a narrow per-row
    step, so a document's records are made in the task that reads it.

    With ``split_long_texts``, texts longer than ``LONG_TEXT_CHARS`` are
    instead cut into blocks of token positions spread over tasks, for
    corpora where single documents are very large; this reads the documents
    in two branches, so it is off by default.
    """
    def normalized(rows: DataFrame) -> DataFrame:
        text = F.btrim(F.regexp_replace(F.col(text_col), "[ \\t\\r\\n]+", " "), F.lit(" "))
        return rows.select(F.col(id_col).alias("_doc"), text.alias("_text"))

    present = documents.where(F.col(text_col).isNotNull())
    if not split_long_texts:
        records = _records_by_pattern(normalized(present), n)
        return records.select(
            F.concat_ws(":", F.col("_doc").cast("string"), F.col("_pos").cast("string")).alias("record_id"),
            "ngram",
        )
    long_text = F.length(text_col) > LONG_TEXT_CHARS
    long_docs = normalized(present.where(long_text)).where(F.length("_text") > 0)
    records = _records_by_pattern(normalized(present.where(~long_text)), n).unionByName(
        _records_by_blocks(long_docs, n)
    )
    return records.select(
        F.concat_ws(":", F.col("_doc").cast("string"), F.col("_pos").cast("string")).alias("record_id"),
        "ngram",
    )
