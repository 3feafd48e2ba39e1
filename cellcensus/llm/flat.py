"""Words of many texts at once, as flat numpy arrays over the joined UTF-8 bytes.

Every word rule of this package is a set of ASCII bytes that separate words, so
UTF-8 texts can be cut at byte level. The functions take one Arrow string column
and return arrays over all its words, so the cost per word is a few array steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

#: Array steps hold about 60 bytes for each byte of text.
BATCH_BYTES = 2 << 20

_RNG = np.random.Generator(np.random.PCG64(20_240_917))
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = int(_RNG.integers(1, 1 << 62)) * 2 + 1


@dataclass
class Words:
    """Words of a batch: byte range of each, and the first word and word count of each text."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def texts(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.count)), self.count)


def batches(batch: pa.RecordBatch, text: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes of text each, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0))
    ends = np.cumsum(sizes, dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts with one zero byte after each, and where each text starts (one more at the end)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    joined = pc.binary_join_element_wise(column, pa.scalar(b"\0", pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, breaks: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Words between the ``breaks`` bytes; null texts have none; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    inside = ~breaks[data]
    inside[offsets[1:] - 1] = False
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    bounds = np.searchsorted(start, offsets)
    return Words(data, start, end, bounds[:-1], np.diff(bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums of them are as good as random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2**64; the longest list so far is kept."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(known)
    return known[:n]


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = _BASE) -> np.ndarray:
    """64-bit polynomial hash of codes[start:end] for many ranges, from one running sum."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(base, len(codes)), dtype=np.uint64)])
    back = _powers(pow(base, -1, 1 << 64), len(codes) + 1)
    return mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    """64-bit hash of each word; equal words have equal hashes in every batch and process."""
    return range_hashes(_BYTE_CODES[words.data], words.start, words.end)


def without_words(column: pa.Array, words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words; each goes with the separators after it."""
    if not removed.any():
        return column
    _, offsets = text_bytes(column)
    last = np.repeat(offsets[1:] - 1, words.count)
    following = np.append(words.start[1:], len(words.data))
    until = np.minimum(following, last)
    steps = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(steps, words.start[removed], 1)
    np.add.at(steps, until[removed], -1)
    keep = np.cumsum(steps[:-1], dtype=np.int8) == 0
    keep[offsets[1:] - 1] = False
    kept = np.concatenate([np.zeros(1, np.int64), np.cumsum(keep)])[offsets]
    data, _ = text_bytes(column)
    texts = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(kept), pa.py_buffer(data[keep]))
    return pc.if_else(pc.is_valid(column), texts.cast(column.type), column)
