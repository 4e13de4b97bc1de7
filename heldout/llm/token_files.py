"""Token files: all documents' ids in document order, entropy-coded in independent blocks.

A folder holds ``frequencies`` (one count per id, shared by every block) and
``blocks``, a Parquet table of coded blocks. Block rows carry the ids and
lengths of their documents, so a reader can take any block, or part of one,
without the others. Spark's writer commits the files, so a lost executor leaves
no half-written block behind.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.llm.byte_bpe import byte_characters
from heldout.llm.piece_cache import SLICE_BYTES, encode_apart, worker_cache
from heldout.llm.range_coder import Block, RangeCoder
from heldout.llm.words import WordHashes, text_slices, total
from heldout.session import fresh_folder

BLOCK_TOKENS = 1 << 20
_BLOCKS = ("part INT, at BIGINT, n INT, doc_ids ARRAY<BIGINT>, lengths ARRAY<INT>, stream BINARY, states BINARY, "
           "positions ARRAY<BIGINT>, crc32 BIGINT")


def _id_type(n_ids: int) -> str:
    """The narrowest little-endian number that holds every id of a vocabulary."""
    return "<u2" if n_ids <= 1 << 16 else "<u4"


class WordEncoder:
    """Encodes words with a tokenizer that drops white space and never joins what it separates.

    One text of many words takes half the time of as many texts. Where its tokens
    spell the words, as they are or in lower case, their lengths show which belong
    to which word. Otherwise each word is encoded by itself. ``lower`` says that the
    tokenizer lower-cases A-Z itself, so words may come that way.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        suffix, byte_of = getattr(tokenizer.model, "end_of_word_suffix", None) or "", {c: i for i, c in enumerate(byte_characters())}
        names = {i: t.removesuffix(suffix) for t, i in tokenizer.get_vocab().items()}
        self.spelling = [bytes(byte_of.get(c, 32) for c in names.get(i, "")) for i in range(max(names) + 1)]  # no word has a space
        self.sizes = np.array([len(s) for s in self.spelling])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words ``data[offsets[i]:offsets[i + 1]]`` in order, and how many each has."""
        text = np.insert(data, offsets[1:-1], 32).tobytes().decode()
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        spelled, text = b"".join(map(self.spelling.__getitem__, ids)), unicodedata.normalize("NFC", text)
        for form in (text.lower().encode(), text.encode()):
            if form.replace(b" ", b"") == spelled:
                ids = np.array(ids, np.uint32)
                ends = np.cumsum(self.sizes[ids])
                wanted = np.append(np.flatnonzero(np.frombuffer(form, np.uint8) == 32), len(form)) - np.arange(len(offsets) - 1)
                last = np.searchsorted(ends, wanted)
                if self.sizes[ids].all() and (ends[last] == wanted).all():
                    return ids, np.diff(last, prepend=-1)
        return encode_apart(self.tokenizer, data, offsets)


def tokenize_words(docs: DataFrame, tokenizer_file: str, n_ids: int, end_id: int | None = None) -> DataFrame:
    """``(doc_id, ids, counts)`` of each document, for ``write_token_files``.

    ids is binary: little-endian unsigned numbers of 16 bits where the ``n_ids``
    ids of the vocabulary fit them, else of 32. counts is null; each task ends
    with one more row, in which only counts is set: how often each id occurs in it.

    For tokenizers that drop white space and never join what it separates, so
    each distinct word of a task is encoded once. ``end_id`` is appended to every
    document. A null text counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    definition, key = docs.sparkSession.sparkContext.broadcast(text), hashlib.sha256(text.encode()).hexdigest()

    def encoder():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        made = Tokenizer.from_str(definition.value)
        made.encode_special_tokens = True
        return WordEncoder(made)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(key, encoder)
        kind, counts = np.dtype(_id_type(n_ids)), np.zeros(n_ids, np.int64)
        tail = np.array([] if end_id is None else [end_id], kind)
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            words = WordHashes(part.column("text"), lower=cache.encode.lower)
            ids, lengths = cache(words.data, words.starts, words.ends)
            counts += np.bincount(ids, minlength=n_ids)
            counts[tail] += part.num_rows
            raw, end = ids.astype(kind).tobytes(), tail.tobytes()
            cuts = (kind.itemsize * np.concatenate([[0], np.cumsum(lengths)])[words.rows]).tolist()
            yield pa.record_batch({"doc_id": part.column("doc_id"),
                                   "ids": pa.array([raw[a:b] + end for a, b in zip(cuts, cuts[1:])], pa.binary()),
                                   "counts": pa.nulls(part.num_rows, pa.binary())})
        yield pa.record_batch({"doc_id": pa.nulls(1, pa.int64()), "ids": pa.nulls(1, pa.binary()),
                               "counts": pa.array([counts.astype("<i8").tobytes()], pa.binary())})

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(encode, "doc_id BIGINT, ids BINARY, counts BINARY")


def write_token_files(tokens: DataFrame, folder: str, n_ids: int, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the rows of ``tokenize_words`` to a new ``folder`` in ascending doc_id order.

    ``n_ids`` is the size of the vocabulary, the same as there. Rows with a null id come first;
    rows with the same id are ordered by their ids' bytes. A document is never
    cut: a block ends with the first document that fills it.
    """
    spark = tokens.sparkSession
    saved = fresh_folder(spark, "tokens")
    tokens.write.option("compression", "zstd").parquet(saved)
    tokens = spark.read.parquet(saved)

    def add(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((np.frombuffer(c, "<i8") for batch in batches for c in batch.column("counts").to_pylist()), np.zeros(n_ids, np.int64))

    counts = total(tokens.where("counts IS NOT NULL").select("counts"), add, n_ids)
    tokens, kind = tokens.where("counts IS NULL").select("doc_id", "ids"), np.dtype(_id_type(n_ids))
    spark.createDataFrame([(counts.astype("<i8").tobytes(),)], "counts BINARY").coalesce(1).write.parquet(f"{folder}/frequencies")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, at, held, size = RangeCoder(counts), 0, [], 0

        def block(rows: list[tuple]) -> pa.RecordBatch:
            coded = coder.encode(np.frombuffer(b"".join(r[1] for r in rows), kind).astype("<u4"))
            return pa.RecordBatch.from_pylist([{
                "part": rows[0][2], "at": at, "n": coded.n, "doc_ids": [r[0] for r in rows], "lengths": [len(r[1]) // kind.itemsize for r in rows],
                "stream": coded.stream, "states": coded.states, "positions": coded.positions, "crc32": coded.crc32}], schema)

        schema = pa.schema([("part", pa.int32()), ("at", pa.int64()), ("n", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                            ("lengths", pa.list_(pa.int32())), ("stream", pa.binary()), ("states", pa.binary()),
                            ("positions", pa.list_(pa.int64())), ("crc32", pa.int64())])
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "part"))):
                held.append(row)
                size += len(row[1]) // kind.itemsize
                if size >= block_tokens:
                    yield block(held)
                    at, held, size = at + size, [], 0
        if held:
            yield block(held)

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(encode, _BLOCKS).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` per document; start counts the ids of all documents before it.

    ids is binary, little-endian unsigned 32-bit numbers.
    """
    counts = np.frombuffer(spark.read.parquet(f"{folder}/frequencies").first()[0], "<i8")
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    sizes = blocks.groupBy("part").agg(F.sum("n").alias("size"))  # one row per file
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(counts)
        for batch in batches:
            for row in range(batch.num_rows):
                b = batch.slice(row, 1).to_pylist()[0]
                ids = coder.decode(Block(b["n"], b["stream"], b["states"], b["positions"], b["crc32"])).astype("<u4").tobytes()
                cuts = np.concatenate([[0], np.cumsum(b["lengths"])]).astype(np.int64)
                yield pa.record_batch({
                    "doc_id": pa.array(b["doc_ids"], pa.int64()), "start": pa.array(cuts[:-1] + b["before"] + b["at"]),
                    "ids": pa.array([ids[4 * i:4 * j] for i, j in zip(cuts.tolist(), cuts[1:].tolist())], pa.binary())})

    return blocks.join(F.broadcast(before), "part").mapInArrow(decode, "doc_id BIGINT, start BIGINT, ids BINARY")
