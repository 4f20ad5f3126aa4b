"""Words of whole texts as numpy arrays: byte positions, 64-bit hashes and n-gram hashes.

A word is a run of bytes other than ASCII white space (space and \\t to \\r). Texts come as
Arrow string columns and are handled in blocks of bounded size; one text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.size = base, 0

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.size:
            self.size = ((n >> 20) + 1) << 20
            self.up, self.down = (self._table(b) for b in (self.base, pow(self.base, -1, 1 << 64)))
        return self.up, self.down

    def _table(self, base: int) -> np.ndarray:
        steps = np.full(self.size, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_WORD_BASE)


def segment_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers = _word_powers) -> np.ndarray:
    """Hash of each segment values[start:end]; equal contents give equal hashes anywhere."""
    up, down = powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values.astype(np.uint64) * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block of texts, in order. ``first[d]:first[d + 1]`` are those of text d."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def letters(data: np.ndarray) -> np.ndarray:
    """Bytes without white space: those of all words, end to end."""
    return data[~_SPACE[data]]


def text_hashes(texts: pa.Array) -> np.ndarray:
    """64-bit hashes of whole strings."""
    data, offsets = text_bytes(texts)
    return segment_hash(data, offsets[:-1], offsets[1:], _byte_powers)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of every text, hashed; ``lower`` first lower-cases A to Z and nothing else."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    touching = edges[inside[edges] & inside[edges + 1]]  # a text ends where the next begins, without a space
    starts[touching] = ends[touching] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), segment_hash(data, start, end, _byte_powers))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n consecutive words from each position on (len(words) - n + 1 values)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out, width, part, size = None, 0, words, 1
    while True:
        if n & size:
            if out is None:
                out, width = part, size
            else:
                m = len(out) - size
                out = out[:m] * np.uint64(pow(_BASE, size, 1 << 64)) + part[width : width + m]
                width += size
        if size * 2 > n:
            return mix(out)
        m = len(part) - size
        part = part[:m] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size : size + m]
        size *= 2


def blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``limit`` bytes, or a single longer text."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
