"""Vectorised word and word-sequence hashes over Arrow text columns.

Words are the runs of characters other than ASCII white space. A slice of a
record batch is treated as one byte buffer, so the cost per word is a few numpy
operations and no Python object is made for it. Hashes have 64 bits; equal words
and sequences always hash alike, in any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20  # some 20 times as much memory is needed for a slice, and a worker keeps it
# Numbers of a piece of a long array, and tasks whose pieces are added up together.
PIECE = 1 << 14
TASKS = 64

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NOT_A_WORD = np.zeros(256, bool)
_NOT_A_WORD[[b for b in range(128) if not chr(b).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# What is kept of 8 bytes when only the first 0 to 8 count.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
LONG_WORD = 64
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(direction: str, n: int) -> np.ndarray:
    """``_BASE ** i`` (or its inverse modulo 2**64) for i below ``n``."""
    if len(_powers[direction]) < n:
        factor = _BASE if direction == "up" else pow(_BASE, -1, 1 << 64)
        values = np.full(max(n, SLICE_BYTES + 1), factor, np.uint64)
        values[0] = 1
        _powers[direction] = np.multiply.accumulate(values)
    return _powers[direction][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``max_bytes`` of text, or one row if that is longer."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and each row's offsets; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte range of ``data``.

    Eight bytes at a time are mixed into the hash of those before them, so
    ranges of up to eight bytes never share one with another range of their
    length. Ranges of more than ``LONG_WORD`` bytes get a digest instead.
    """
    length = ends - starts
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    hashes = mix(length.astype(np.uint64) + np.uint64(_BASE))
    for at in range(0, LONG_WORD, 8):
        some = np.flatnonzero((length > at) & (length <= LONG_WORD)) if at else slice(None)
        hashes[some] = mix(hashes[some] ^ (eights[starts[some] + at] & _FIRST[np.minimum(length[some] - at, 8)]))
    for i in np.flatnonzero(length > LONG_WORD).tolist():
        hashes[i] = int.from_bytes(blake2b(data[starts[i]:ends[i]], digest_size=8).digest(), "little")
    return hashes


class WordHashes:
    """The words of a text column: ``hashes`` in text order, those of row i in ``rows[i]:rows[i + 1]``.

    ``bare`` words also end at ASCII punctuation. Word i is ``data[starts[i]:ends[i]]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, bare: bool = False):
        data, offsets = text_bytes(texts)
        self.data = data = _LOWER[data] if lower else data
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = (_NOT_A_WORD if bare else _SPACE)[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(~gap[1:-1] & (gap[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(~gap[1:-1] & (gap[2:] | edge[1:])) + 1
        self.rows = np.searchsorted(self.starts, offsets)
        self.hashes = segment_hashes(data, self.starts, self.ends)
        self._sums = None

    def row_of(self, words: np.ndarray) -> np.ndarray:
        """The row that each word position belongs to."""
        return np.searchsorted(self.rows, words, "right") - 1

    def sequences(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the words in each range of word positions."""
        if self._sums is None:
            self._sums = np.zeros(len(self.hashes) + 1, np.uint64)
            np.cumsum(self.hashes * _power("up", len(self.hashes)), out=self._sums[1:])
        scale = _power("down", len(self.hashes) + 1)[starts]
        return mix((self._sums[ends] - self._sums[starts]) * scale + (ends - starts).astype(np.uint64))

    def window_starts(self, size: int) -> np.ndarray:
        """The word positions at which ``size`` words of one row begin."""
        counts = np.maximum(np.diff(self.rows) - size + 1, 0)
        first = np.repeat(self.rows[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        return first + np.arange(counts.sum())

    def shingle_sets(self, size: int) -> list[np.ndarray]:
        """Each row's distinct ``size``-word shingles, sorted; a shorter text is one shingle."""
        counts = np.diff(self.rows)
        at = self.window_starts(size)
        values = self.sequences(at, at + size)
        cuts = np.cumsum(np.maximum(counts - size + 1, 0))
        sets = [np.unique(v) for v in np.split(values, cuts[:-1])] if len(counts) else []
        for row in np.flatnonzero((counts > 0) & (counts < size)):
            sets[row] = self.sequences(self.rows[row:row + 1], self.rows[row + 1:row + 2])
        return sets


def total(docs: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int) -> np.ndarray:
    """The sum of the integer arrays that ``count`` makes of each task's batches.

    ``count`` gets an iterator of record batches and returns ``length``
    numbers. They are added up on the executors piece by piece, those of
    ``TASKS`` tasks at a time, so no task holds more than a few MB of them.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, task = count(batches).astype(np.int64), TaskContext.get().partitionId()
        pieces = [counts[at:at + PIECE].tobytes() for at in range(0, length, PIECE)]
        yield pa.record_batch({"piece": pa.array(range(len(pieces)), pa.int32()), "tasks": pa.array([task // TASKS] * len(pieces), pa.int32()),
                               "counts": pa.array(pieces, pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(c.as_buffer(), np.int64) for c in rows.column("counts"))
        return rows.slice(0, 1).set_column(2, "counts", pa.array([counts.tobytes()], pa.binary()))

    schema = "piece INT, tasks INT, counts BINARY"
    sums = docs.mapInArrow(of_task, schema).groupBy("piece", "tasks").applyInArrow(add, schema)
    rows = sums.groupBy("piece").applyInArrow(add, schema).collect()
    return np.frombuffer(b"".join(r.counts for r in sorted(rows)), np.int64) if rows else np.zeros(length, np.int64)
