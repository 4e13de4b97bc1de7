"""Removal of long word spans that repeat an earlier document, over a compacted De Bruijn graph.

Every window of ``WINDOW`` words is an edge of the graph of word sequences. The
number of edges equals the number of words, so they are first compacted: in each
window the ``SEED``-word sequence with the smallest hash is its seed, and the
consecutive windows of one seed form a path. Equal windows have equal seeds, so
equal texts are cut into equal paths, wherever they stand.

1. One row per path, with its seed and a hash of all its words.
2. A seed that always continues in the same way does not branch: its path is
   resolved as a whole by the first document that holds it.
3. Where a seed branches into different paths, the first document of each of
   them expands it into its windows, and those are compared.
4. Each document looks up its own paths and windows by their place in the text
   and removes the words that they cover.

Different words can have the same 64-bit hash. Paths and windows are therefore
known by a key that also holds a cryptographic digest of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.llm.piece_cache import ragged
from heldout.llm.words import WordHashes, text_slices
from heldout.session import cut_lineage

WINDOW = 50
SEED = 20
KEY = np.dtype([("hash", np.int64), ("digest", "V16")])


class Paths:
    """The paths of a text column: windows ``first[i]`` to ``last[i]`` of one row have seed ``seed[i]``."""

    def __init__(self, texts: pa.Array, window: int, seed: int):
        self.words = words = WordHashes(texts)
        self.starts = words.window_starts(window)
        self.window = window
        lengths = words.ends - words.starts + 1
        self.at = np.concatenate([[0], np.cumsum(lengths)])  # where each word begins in ``text``
        text = np.append(words.data, np.uint8(32))[ragged(words.starts, lengths)]
        text[self.at[1:] - 1] = 32
        self.text = text.tobytes()
        if not len(self.starts):
            self.first = self.last = self.seed = self.hash = self.row = np.zeros(0, np.int64)
            return
        at = np.arange(len(words.hashes) - seed + 1)
        seeds = words.sequences(at, at + seed)
        view = np.lib.stride_tricks.sliding_window_view(seeds, window - seed + 1)
        seed_at = np.concatenate([part + view[part].argmin(1) for part in np.array_split(self.starts, len(self.starts) // 200_000 + 1)])
        new = np.ones(len(self.starts), bool)
        new[1:] = (np.diff(seed_at) != 0) | (np.diff(self.starts) != 1)
        begin = np.flatnonzero(new)
        self.first, self.last = self.starts[begin], self.starts[np.append(begin[1:], len(self.starts)) - 1]
        self.seed = seeds[seed_at[begin]].view(np.int64)
        self.hash = words.sequences(self.first, self.last + window).view(np.int64)
        self.row = words.row_of(self.first)

    def windows(self) -> np.ndarray:
        """A hash of each window, in the order of ``starts``."""
        return words_as_keys(self.words.sequences(self.starts, self.starts + self.window))

    def keys(self, hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        """The key of the words in windows ``first[i]`` to ``last[i]``, whose hash is ``hashes[i]``."""
        spans = zip(hashes.tolist(), self.at[first].tolist(), self.at[last + self.window].tolist())
        return [h.to_bytes(8, "little", signed=True) + blake2b(self.text[a:b], digest_size=16).digest() for h, a, b in spans]

    def among(self, keys: pa.Array, hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which of the word ranges have one of ``keys``; only those with a known hash need a digest."""
        known = set(keys.to_pylist())
        hit = np.isin(hashes, np.frombuffer(b"".join(known), KEY)["hash"])
        at = np.flatnonzero(hit)
        hit[at] = [key in known for key in self.keys(hashes[at], first[at], last[at])]
        return hit


def _distinct(docs: pa.Array, rows: np.ndarray, keys: list[bytes]) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Where each row has a key first, with the row's document and the key."""
    once = {}
    for i, pair in enumerate(zip(rows.tolist(), keys)):
        once.setdefault(pair, i)
    at = np.fromiter(once.values(), np.int64, len(once))
    return at, docs.take(pa.array(rows[at])), pa.array([key for _, key in once], pa.binary())


def words_as_keys(hashes: np.ndarray) -> np.ndarray:
    """Window hashes, kept apart from path hashes of the same words."""
    return (~hashes).view(np.int64)


def _path_rows(docs: DataFrame, window: int, seed: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            paths = Paths(part.column("text"), window, seed)
            at, doc_ids, keys = _distinct(part.column("doc_id"), paths.row, paths.keys(paths.hash, paths.first, paths.last))
            yield pa.record_batch({"doc_id": doc_ids, "seed": pa.array(paths.seed[at]), "path": keys})

    return docs.mapInArrow(rows, "doc_id BIGINT, seed BIGINT, path BINARY")


def _branching_windows(docs: DataFrame, firsts: DataFrame, window: int, seed: int) -> DataFrame:
    """``(doc_id, key)``: the windows of branching paths that an earlier document has too."""
    branching = firsts.groupBy("seed").agg(F.min("path").alias("a"), F.max("path").alias("b"), F.min("doc_id").alias("c"), F.max("doc_id").alias("d"))
    branching = cut_lineage(branching.where("a <> b AND c <> d").select("seed"), "branching-seeds")
    wanted = firsts.join(branching, "seed").groupBy("doc_id").agg(F.collect_set("path").alias("wanted"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            paths = Paths(part.column("text"), window, seed)
            lists = part.column("wanted")
            wanted = np.zeros(len(paths.row), bool)
            for row in range(part.num_rows):
                own = slice(*np.searchsorted(paths.row, [row, row + 1]))
                wanted[own] = paths.among(lists[row].values, paths.hash[own], paths.first[own], paths.last[own])
            taken = np.repeat(wanted, paths.last - paths.first + 1)
            starts = paths.starts[taken]
            _, doc_ids, keys = _distinct(part.column("doc_id"), paths.words.row_of(starts), paths.keys(paths.windows()[taken], starts, starts))
            yield pa.record_batch({"doc_id": doc_ids, "key": keys})

    windows = cut_lineage(docs.join(wanted, "doc_id").mapInArrow(rows, "doc_id BIGINT, key BINARY"), "windows")
    shared = windows.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return windows.join(cut_lineage(shared.select("key", "first"), "shared-windows"), "key").where("first < doc_id").select("doc_id", "key")


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Remove each word inside a run of ``window`` words that also starts in a document with a smaller id.

    ``docs`` has doc_id and text; other columns are ignored. Words are runs of
    anything but ASCII white space. Returns one row per input row: doc_id,
    n_words, n_removed and kept, the remaining words joined by single spaces.
    Repeats are looked for in the whole input, not in what is left of it. A null
    text has no words. Rows with a null id are kept whole and remove nothing;
    rows with the same id don't remove each other's words.
    """
    if not 0 < seed < window:
        raise ValueError("a seed must be shorter than a window")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = docs.where("doc_id IS NOT NULL")
    paths = cut_lineage(_path_rows(known, window, seed), "paths")
    firsts = cut_lineage(paths.groupBy("seed", "path").agg(F.min("doc_id").alias("doc_id")), "first-paths")
    repeated = paths.join(firsts.select("path", F.col("doc_id").alias("first")), "path").where("first < doc_id")
    keys = repeated.select("doc_id", F.col("path").alias("key")).union(_branching_windows(known, firsts, window, seed))
    keys = keys.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            lists, texts = part.column("keys"), part.column("text").to_pylist()
            paths = Paths(part.column("text"), window, seed) if lists.null_count < len(lists) else None
            windows = paths.windows() if paths else None
            n_words, n_removed, kept = [], [], []
            for row, text in enumerate(texts):
                words = (text or "").encode().split()
                n_words.append(len(words))
                if lists[row].is_valid and len(words) >= window:
                    own = slice(*np.searchsorted(paths.row, [row, row + 1]))
                    keys = lists[row].values
                    start = paths.words.rows[row]
                    at = slice(*np.searchsorted(paths.starts, [start, start + len(words)]))
                    hit = paths.among(keys, windows[at], paths.starts[at], paths.starts[at])
                    whole = paths.among(keys, paths.hash[own], paths.first[own], paths.last[own])
                    hit |= np.repeat(whole, paths.last[own] - paths.first[own] + 1)
                    edges = np.zeros(len(words) + 1, np.int64)
                    edges[:len(hit)] += hit
                    edges[window:window + len(hit)] -= hit
                    words = list(compress(words, np.cumsum(edges[:-1]) == 0))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                                   "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return docs.join(keys, "doc_id", "left").mapInArrow(remove, "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, kept STRING")
