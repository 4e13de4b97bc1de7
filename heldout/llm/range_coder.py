"""Static range asymmetric numeral system coder for token ids, in numpy.

One frequency table is shared by all blocks. Token i of a block belongs to lane
``i % LANES``; every lane has a coder state of its own and all lanes write to one
stream, so a step codes ``LANES`` tokens at once. Blocks do not depend on each
other. Each keeps the lane states at regular checkpoints, from which decoding
can start, and a checksum of the stream.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LANES = 4096
SCALE_BITS = 20
CHECKPOINT_ROWS = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


@dataclass
class Block:
    """A coded block: the stream, and states and stream positions at each checkpoint."""

    n: int
    stream: bytes
    states: bytes
    positions: list[int]
    crc32: int


class RangeCoder:
    """Codes ids below ``len(counts)``; ids that were never counted cost more, but can be coded."""

    def __init__(self, counts: np.ndarray):
        if not 0 < len(counts) <= 1 << (SCALE_BITS - 1):
            raise ValueError(f"the table must have 1 to {1 << (SCALE_BITS - 1)} ids")
        scale = 1 << SCALE_BITS
        share = counts / max(1, counts.sum())
        table = 1 + np.floor(share * (scale - len(counts))).astype(np.int64)
        table[int(np.argmax(counts))] += scale - table.sum()
        self.frequency = table.astype(np.uint64)
        self.start = (np.cumsum(table) - table).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.uint16 if len(counts) <= 1 << 16 else np.uint32), table)

    def encode(self, ids: np.ndarray) -> Block:
        rows = -(-len(ids) // LANES)
        state = np.full(LANES, _LOW, np.uint64)
        words, states = [], []
        for row in range(rows - 1, -1, -1):
            now = ids[row * LANES:(row + 1) * LANES]
            frequency, x = self.frequency[now], state[:len(now)]
            full = x >= frequency << np.uint64(63 - SCALE_BITS)
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _WORD, x)
            whole = x // frequency
            state[:len(now)] = (whole << np.uint64(SCALE_BITS)) + (x - whole * frequency) + self.start[now]
            if row % CHECKPOINT_ROWS == 0:
                states.append(state.copy())
        words.reverse()
        before = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        stream = np.concatenate([*words, np.zeros(0, np.uint32)]).astype("<u4").tobytes()
        return Block(len(ids), stream, np.concatenate([*states[::-1], np.zeros(0, np.uint64)]).astype("<u8").tobytes(),
                     before[:-1:CHECKPOINT_ROWS].tolist(), zlib.crc32(stream))

    def decode(self, block: Block, start: int = 0, end: int | None = None) -> np.ndarray:
        """The ids ``start:end`` of a block, decoded from the nearest checkpoint before them."""
        if zlib.crc32(block.stream) != block.crc32:
            raise ValueError("the checksum of a token block does not match its stream")
        end = block.n if end is None else min(end, block.n)
        if start >= end:
            return np.zeros(0, np.uint32)
        checkpoint = start // (LANES * CHECKPOINT_ROWS)
        first, last = checkpoint * CHECKPOINT_ROWS, -(-end // LANES)
        state = np.frombuffer(block.states, "<u8")[checkpoint * LANES:(checkpoint + 1) * LANES].copy()
        stream, at = np.frombuffer(block.stream, "<u4").astype(np.uint64), block.positions[checkpoint]
        out = np.zeros(min(last * LANES, block.n) - first * LANES, np.uint32)
        mask = np.uint64((1 << SCALE_BITS) - 1)
        for row in range(last - first):
            now = out[row * LANES:(row + 1) * LANES]
            x = state[:len(now)]
            slot = x & mask
            now[:] = self.symbol[slot]
            x = self.frequency[now] * (x >> np.uint64(SCALE_BITS)) + slot - self.start[now]
            short = np.flatnonzero(x < _LOW)
            x[short] = (x[short] << _WORD) | stream[at:at + len(short)]
            at += len(short)
            state[:len(now)] = x
        return out[start - first * LANES:end - first * LANES]
