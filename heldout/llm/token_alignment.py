"""Which tokens of one tokenizer stand for which tokens of another, learned from a corpus.

Two tokenizations of a text agree wherever a token of each ends at the same
byte. The tokens that end there are linked. Links are kept as inverted bitmaps:
for each pair of ids and each block of documents, plane k has the documents in
which the pair is linked a number of times whose bit k is set. The planes'
sizes add up to a pair's links, their union's size to its documents, and each
pair's totals go back to its documents along the same bitmaps.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.llm.byte_bpe import byte_characters
from heldout.llm.words import text_slices
from heldout.session import cut_lineage

BLOCK_BYTES = 16 << 20
BLOCK_ROWS = 1 << 16
# Aligned pieces that a Python worker remembers.
MAX_PIECES = 500_000

_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No token of either kind reaches over a space that follows something other than white space.
_PIECE = re.compile(f" (?:[^ ]+|(?<=[{_WHITE_SPACE}]) )*")
_ROWS = ("block BIGINT, row INT, doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups_sha256 STRING, "
         "a INT, b INT, planes ARRAY<BINARY>, docs BIGINT, links BIGINT")


def bitmap(rows: np.ndarray, size: int) -> bytes:
    """A set of row numbers below ``size``: a list where that is shorter than one bit a row."""
    if 16 * len(rows) < size:
        return b"L" + rows.astype("<u2").tobytes()
    bits = np.zeros(size, bool)
    bits[rows] = True
    return b"B" + np.packbits(bits).tobytes()


def bitmap_rows(data: bytes) -> np.ndarray:
    """The row numbers in a bitmap."""
    if data[:1] == b"L":
        return np.frombuffer(data, "<u2", offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=1)))


class Aligner:
    """Aligns pieces of text: the ids of both tokenizers, cut where both end a token.

    ``byte_level`` is the definition of a byte-level BPE tokenizer, ``pieces`` a
    sentencepiece model that puts a space before a text.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        self.a_bytes = {i: bytes(map(byte_of.__getitem__, t)) for t, i in self.a.get_vocab().items() if all(c in byte_of for c in t)}
        names = (self.b.id_to_piece(i) for i in range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.a_lengths = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_lengths[list(self.a_bytes)] = [len(t) for t in self.a_bytes.values()]
        self.b_lengths = np.array([len(t) for t in self.b_bytes])
        # each id as text, with the sign that follows it within a group, after its last token of A, and after that of B
        self.numbers, self.last_a, self.last_b = (
            np.array([f"{i}{sign}" for i in range(max(len(self.a_lengths), len(self.b_lengths)))], object) for sign in ",|;")
        self.space = self.b.piece_to_id("▁")
        self.known: dict[str, tuple | None] = {}

    def _is_text(self, raw: bytes, a: list[int], b: list[int]) -> bool:
        """Whether the tokens of both tokenizers have just these bytes."""
        return b"".join([self.a_bytes[t] for t in a]) == raw == b"".join([self.b_bytes[t] for t in b])

    def _align(self, pieces: list[str], a_ids: list[list[int]], b_ids: list[list[int]]) -> list[tuple | None]:
        """What ``_cut`` gives for each piece, or None if the bytes of its ids aren't the piece's."""
        sound = [self._is_text(p.encode(), a, b) for p, a, b in zip(pieces, a_ids, b_ids)]
        cut = iter(self._cut(list(compress(pieces, sound)), *(list(chain.from_iterable(compress(ids, sound))) for ids in (a_ids, b_ids))))
        return [next(cut) if s else None for s in sound]

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces of one text, in their order.

        They are encoded as one text, in which they are the same pieces again.
        If a tokenizer changes that text, each is encoded by itself, to tell which it changes.
        """
        line = "".join(pieces)
        a = self.a.encode_batch_fast([line], add_special_tokens=False)[0].ids
        b = self.b.encode(line[1:]) if line != " " else [self.space]
        if self._is_text(line.encode(), a, b):
            aligned = self._cut(pieces, a, b)
        else:
            each_a = [e.ids for e in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
            each_b = [ids if p != " " else [self.space] for p, ids in zip(pieces, self.b.encode([p[1:] for p in pieces], num_threads=1))]
            aligned = self._align(pieces, each_a, each_b)
        self.known.update(zip(pieces, aligned))

    def _cut(self, pieces: list[str], a: list[int], b: list[int]) -> list[tuple]:
        """(tokens of A, tokens of B, groups, groups as text, linked pairs) per piece, from the ids of all pieces.

        All pieces lie one after the other on one line of bytes, so the common
        ends of all of them are found at once.
        """
        if not pieces:
            return []
        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        at = np.searchsorted(b_ends, a_ends)
        common = b_ends[at] == a_ends
        i, j = np.flatnonzero(common), at[common]
        # a group's tokens of A stand before its tokens of B; a sign follows each token
        text = np.empty(len(a) + len(b), object)
        a_place = np.arange(len(a)) + np.append(0, j + 1)[np.cumsum(common) - common]
        free = np.ones(len(text), bool)
        free[a_place] = False
        b_place = np.flatnonzero(free)
        text[a_place], text[b_place] = self.numbers[a], self.numbers[b]
        text[a_place[i]], text[b_place[j]] = self.last_a[a[i]], self.last_b[b[j]]
        text, pairs = text.tolist(), np.stack([b[j], a[i]], 1).astype("<u4").tobytes()
        ends = np.cumsum(np.fromiter(map(len, map(str.encode, pieces)), np.int64, len(pieces)))
        groups = np.searchsorted(a_ends[i], ends) + 1
        cuts = i[groups - 1] + 1, j[groups - 1] + 1
        # no lists in it, so Python's garbage collector needn't go through what is remembered
        aligned, at, done = [], 0, 0
        for n_a, n_b, end, upto in zip(*(np.diff(c, prepend=0).tolist() for c in cuts), sum(cuts).tolist(), groups.tolist()):
            aligned.append((n_a, n_b, upto - done, "".join(text[at:end])[:-1], pairs[8 * done:8 * upto]))
            at, done = end, upto
        return aligned

    def __call__(self, text: str) -> list[tuple] | None:
        """The aligned pieces of a text, in order; None if a tokenizer doesn't give the text back."""
        pieces = _PIECE.findall(" " + text)
        aligned = list(map(self.known.get, pieces))
        if None in aligned:
            new = [p for p in dict.fromkeys(pieces) if p not in self.known]
            if len(self.known) + len(new) > MAX_PIECES:
                self.known, new = {}, list(dict.fromkeys(pieces))
            if new:
                self._learn(new)
            aligned = list(map(self.known.__getitem__, pieces))
        return None if None in aligned else aligned


_aligners: dict[str, Aligner] = {}


def _postings(pairs: np.ndarray, rows: np.ndarray, times: np.ndarray, size: int) -> Iterator[tuple]:
    """(a, b, planes, docs, links) of each pair; row i links its pair i so many ``times``."""
    order = np.argsort(pairs, kind="stable")
    pairs, rows, times = pairs[order], rows[order], times[order]
    cuts = np.flatnonzero(np.diff(pairs, prepend=-1, append=-1))
    if not len(pairs):
        return
    most, links = np.maximum.reduceat(times, cuts[:-1]).tolist(), np.add.reduceat(times, cuts[:-1]).tolist()
    for pair, lo, hi, top, n in zip(pairs[cuts[:-1]].tolist(), cuts[:-1].tolist(), cuts[1:].tolist(), most, links):
        docs, m = rows[lo:hi], times[lo:hi]
        planes = [bitmap(docs, size)] if top == 1 else [bitmap(docs[(m >> k & 1) == 1], size) for k in range(top.bit_length())]
        yield pair >> 32, pair & 0xFFFFFFFF, planes, hi - lo, n


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """Each document's alignment and the postings of all linked pairs, both saved.

    The first table is ``(block, row, doc_id, n_a, n_b, n_groups, n_links,
    groups_sha256)``, one row per document, repeated and null ids included; the
    second ``(block, a, b, planes, docs, links)``. A text that is null or
    empty, or that a tokenizer changes, has no tokens: zeros and an empty digest.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = (f.read(), g.read())
    key, files = hashlib.sha256(files[0].encode() + files[1]).hexdigest(), context.broadcast(files)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _aligners:
            _aligners[key] = Aligner(*files.value)
        aligner, number = _aligners[key], 0
        for part in text_slices(batches, max_bytes=BLOCK_BYTES):
            for at in range(0, part.num_rows, BLOCK_ROWS):
                block = part.slice(at, BLOCK_ROWS)
                made, linked = [], [(np.zeros(0, np.int64),) * 3]
                name = TaskContext.get().partitionId() << 32 | number
                number += 1
                for row, (doc_id, text) in enumerate(zip(block.column("doc_id").to_pylist(), block.column("text"))):
                    aligned = aligner(text.as_py()) if text.is_valid and text.as_py() else None
                    counts, digest = [0, 0, 0, 0], ""
                    if aligned:
                        *sizes, groups, links = zip(*aligned)
                        pairs, times = np.unique(np.frombuffer(b"".join(links), "<i8"), return_counts=True)
                        linked.append((pairs, np.full(len(pairs), row), times))
                        counts = [*map(sum, sizes), int(times.sum())]
                        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
                    made.append((row, doc_id, *counts, digest))
                yield _batch({"block": [name] * len(made), **dict(zip(("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), zip(*made)))})
                postings = list(_postings(*map(np.concatenate, zip(*linked)), block.num_rows))
                for i in range(0, len(postings), 50_000):
                    some = postings[i:i + 50_000]
                    yield _batch({"block": [name] * len(some), **dict(zip(("a", "b", "planes", "docs", "links"), zip(*some)))})

    rows = cut_lineage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, _ROWS), "alignment")
    documents = rows.where(F.col("row").isNotNull()).select("block", "row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return documents, rows.where(F.col("a").isNotNull()).select("block", "a", "b", "planes", "docs", "links")


_SCHEMA = pa.schema([("block", pa.int64()), ("row", pa.int32()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                     ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("planes", pa.list_(pa.binary())),
                     ("docs", pa.int64()), ("links", pa.int64())])


def _batch(columns: dict[str, list]) -> pa.RecordBatch:
    """A record batch of all columns of ``_SCHEMA``; those not given are null."""
    n = len(columns["block"])
    return pa.record_batch([pa.array(list(columns[f.name]), f.type) if f.name in columns else pa.nulls(n, f.type) for f in _SCHEMA], schema=_SCHEMA)


def pair_totals(postings: DataFrame) -> DataFrame:
    """``(a, b, docs, links, best)``: each linked pair's documents and links, and whether none of its b's pairs has more links.

    Blocks have no document in common, so the sizes of their bitmaps add up.
    """
    totals = cut_lineage(postings.groupBy("a", "b").agg(F.sum("docs").alias("docs"), F.sum("links").alias("links")), "pairs")
    most = totals.groupBy("b").agg(F.max("links").alias("_most"))
    return totals.join(most, "b").select("a", "b", "docs", "links", (F.col("links") == F.col("_most")).alias("best"))


def score_documents(documents: DataFrame, postings: DataFrame) -> DataFrame:
    """Add to ``documents`` how usual their links are in the corpus.

    ``count_sum`` adds up, over a document's links, the pair's links in the
    whole corpus; ``n_best`` counts the links whose pair is the most frequent
    of its token b, ties included.
    """

    def score(key: tuple, table: pa.Table) -> pa.Table:
        planes, links, best = (table.column(c).to_pylist() for c in ("planes", "links", "best"))
        sums = np.zeros((2, BLOCK_ROWS), np.int64)
        for bitmaps, n, top in zip(planes, links, best):
            for k, data in enumerate(bitmaps):
                rows = bitmap_rows(data)
                sums[0, rows] += n << k
                if top:
                    sums[1, rows] += 1 << k
        rows = np.flatnonzero(sums[0])
        return pa.table({"block": pa.array(np.full(len(rows), key[0].as_py())), "row": pa.array(rows, pa.int32()),
                         "count_sum": pa.array(sums[0, rows]), "n_best": pa.array(sums[1, rows])})

    found = postings.select("block", "a", "b", "planes").join(pair_totals(postings).select("a", "b", "links", "best"), ["a", "b"])
    scores = found.select("block", "planes", "links", "best").groupBy("block").applyInArrow(
        score, "block BIGINT, row INT, count_sum BIGINT, n_best BIGINT")
    return documents.join(scores, ["block", "row"], "left").fillna(0, ["count_sum", "n_best"]).drop("block", "row")
