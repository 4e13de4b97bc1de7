"""Encode the distinct pieces of a text once and put the ids together by position."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pandas as pd

from heldout.llm.words import segment_hashes

MAX_BYTES = 32 << 20
SLICE_BYTES = 1 << 20  # text to look up at once
LOT = 256
Encoder = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] ... starts[i] + lengths[i] - 1`` of all i, one after the other."""
    before = np.concatenate([[0], np.cumsum(lengths)])
    return np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])


class PieceCache:
    """Token ids of text pieces that a tokenizer treats independently of what is around them.

    ``encode`` gets pieces as one row of bytes and their offsets in it, and gives all
    their ids and how many each has. Texts repeat most of their words, so few reach
    the tokenizer, ``LOT`` at a time. The cache starts afresh beyond ``MAX_BYTES``, so
    its memory is bounded.
    """

    def __init__(self, encode: Encoder):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
        ids, lengths = zip(*(self.encode(data[o[0]:o[-1]], o - o[0]) for o in (offsets[at:at + LOT + 1] for at in range(0, len(hashes), LOT))))
        lengths = np.concatenate(lengths).astype(np.int32)
        starts = (len(self.ids) + np.cumsum(lengths) - lengths).astype(np.int32)
        self.ids = np.concatenate([self.ids, *ids])
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, at, hashes[order])
        self.starts = np.insert(self.starts, at, starts[order])
        self.lengths = np.insert(self.lengths, at, lengths[order])

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.flatnonzero(self.known[at] != hashes)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces ``data[starts[i]:ends[i]]`` in order, and how many each piece has."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        of, distinct = pd.factorize(segment_hashes(data, starts, ends), sort=True)  # hashes in order are found faster
        first = np.zeros(len(distinct), np.int64)
        first[of[::-1]] = np.arange(len(of))[::-1]
        new = self._unknown(distinct)
        if len(new) and self.known.nbytes + self.starts.nbytes + self.lengths.nbytes + self.ids.nbytes > MAX_BYTES:
            self._clear()
            new = self._unknown(distinct)
        if len(new):
            at = first[new]
            sizes = ends[at] - starts[at]
            self._learn(distinct[new], data[ragged(starts[at], sizes)], np.append(0, np.cumsum(sizes)))
        at = np.searchsorted(self.known, distinct)[of]
        lengths = self.lengths[at]
        return self.ids[ragged(self.starts[at], lengths)], lengths


def encode_apart(tokenizer, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the pieces ``data[offsets[i]:offsets[i + 1]]``, each encoded by itself, and how many each has."""
    raw = data.tobytes()
    new = [e.ids for e in tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in pairwise(offsets.tolist())], add_special_tokens=False)]
    return np.fromiter(chain.from_iterable(new), np.uint32), np.fromiter(map(len, new), np.int64, len(new))


_caches: dict[str, PieceCache] = {}


def worker_cache(key: str, encoder: Callable[[], Encoder]) -> PieceCache:
    """The cache of what ``encoder`` makes, named by ``key``, that all tasks of a Python worker share."""
    if key not in _caches:
        _caches.clear()
        _caches[key] = PieceCache(encoder())
    return _caches[key]
