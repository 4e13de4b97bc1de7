"""Byte-level BPE encoding and decoding of documents with the tokenizers library.

The vocabulary comes as a table of byte strings and ranks. Byte-level BPE writes
every byte as one printable character; the tokenizer is built over those
characters, and decoding maps them back, so a character whose bytes fall into
several tokens comes back whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.llm.piece_cache import SLICE_BYTES, encode_apart, ragged, worker_cache
from heldout.llm.words import text_bytes, text_slices

# Contractions, words, numbers and other signs, each with at most one space before it, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line) in rank order."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    tokens = [base64.b64decode(t) for t, _ in sorted(pairs, key=lambda p: int(p[1]))]
    if sorted(int(r) for _, r in pairs) != list(range(len(tokens))):
        raise ValueError("ranks must be 0, 1, 2 ... without a gap")
    return tokens


def build_tokenizer(tokens: list[bytes], pattern: str = SPLIT_PATTERN):
    """A tokenizer that merges, in each match of ``pattern``, the pair whose joined token ranks lowest."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    char = byte_characters()
    names = ["".join(char[b] for b in token) for token in tokens]
    known = set(names)
    merges = [(n[:i], n[i:]) for n in names for i in range(1, len(n)) if n[:i] in known and n[i:] in known]
    tokenizer = Tokenizer(models.BPE(vocab={n: i for i, n in enumerate(names)}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def independent_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts before each single space between two characters that are no white space.

    ``SPLIT_PATTERN`` always ends a match there, so the pieces can be encoded
    one by one. Next to a character that might be white space outside ASCII the
    text is left whole.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    before, after = padded[2:-2], padded[4:]
    spaced = np.isin(padded, [0xC2, 0xE1, 0xE2, 0xE3])  # first bytes of all white space beyond ASCII
    solid = lambda b: (b > 32) & (b != 127)
    cut = (data == 32) & solid(before) & solid(after) & ~spaced[4:] & ~((before > 127) & (spaced[1:-3] | spaced[:-4]))
    starts = np.union1d(np.flatnonzero(cut), offsets[:-1][np.diff(offsets) > 0])
    return starts, np.append(starts[1:], len(data))


def character_offsets(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first character of each token in its text, and the one after its last.

    ``lengths`` are the tokens' bytes; text i is ``data[offsets[i]:offsets[i + 1]]``
    and has tokens ``cuts[i]`` to ``cuts[i + 1]``.
    """
    ends = np.cumsum(lengths)
    if lengths.sum() != len(data):
        raise ValueError("the vocabulary lacks a byte of the text, so its tokens have no place there")
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # begun before each byte
    before = np.repeat(characters[offsets[:-1]], np.diff(cuts))
    return characters[ends - lengths + 1] - 1 - before, characters[ends] - before


def encode_documents(docs: DataFrame, ranks_file: str, with_offsets: bool = False) -> DataFrame:
    """``(doc_id, ids ARRAY<INT>)`` of each document's whole text, without special tokens.

    A null or empty text has no ids. Columns other than doc_id and text are
    ignored; repeated rows and null ids stay as they are. ``with_offsets`` adds
    the arrays ``starts`` and ``ends``: token i comes from the characters
    ``text[starts[i]:ends[i]]``, counted in code points. Tokens that share a
    character all cover it.
    """
    ranks = read_ranks(ranks_file)
    tokens, key = docs.sparkSession.sparkContext.broadcast(ranks), hashlib.sha256(b"\n".join(map(base64.b64encode, ranks))).hexdigest()

    columns = ["ids", "starts", "ends"] if with_offsets else ["ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = np.array([len(t) for t in tokens.value]) if with_offsets else None
        cache = worker_cache(key, lambda: partial(encode_apart, build_tokenizer(tokens.value)))
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            data, offsets = text_bytes(part.column("text"))
            starts, ends = independent_pieces(data, offsets)
            ids, lengths = cache(data, starts, ends)
            cuts = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
            values = [ids, *character_offsets(data, offsets, cuts, token_bytes[ids])] if with_offsets else [ids]
            yield pa.record_batch({"doc_id": part.column("doc_id"), **{
                c: pa.ListArray.from_arrays(cuts.astype(np.int32), pa.array(v.astype(np.int32))) for c, v in zip(columns, values)}})

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(encode, ", ".join(["doc_id BIGINT", *[f"{c} ARRAY<INT>" for c in columns]]))


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded BINARY``, the bytes that ``ids`` stand for, to ``(doc_id, ids)``; null ids give none."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(t) for t in tokens.value])
        table, starts = np.frombuffer(b"".join(tokens.value), np.uint8), np.cumsum(lengths) - lengths
        for batch in batches:
            decoded = []
            for ids in batch.column("ids"):
                ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                decoded.append(table[ragged(starts[ids], lengths[ids])].tobytes())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "decoded": pa.array(decoded, pa.binary())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id BIGINT, ids ARRAY<INT>, decoded BINARY")
