"""Words of a batch of texts as flat arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. One Arrow batch of texts becomes a few numpy
arrays (where each word starts and ends, its hash, the first word of each
text), so per-word work costs nanoseconds and no Python string is built.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Turns A-Z into a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
SLICE_BYTES = 4 << 20


@dataclass
class Words:
    """Words of some texts: byte spans in ``data``, 64-bit hashes, and the first word of each text."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result."""
    h = (h ^ (h >> _SHIFT)) * _MULTIPLIER
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = end - start
    h = length.astype(np.uint64) * _MULTIPLIER
    todo, at = np.arange(len(start)), start
    left = length
    while len(todo):
        chunk = eights[at]
        unused = np.maximum(8 - left, 0).astype(np.uint64) * np.uint64(8)
        h[todo] = mixed((h[todo] ^ ((chunk << unused) >> unused)) * _MULTIPLIER)
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and the offsets where each begins and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def flat_words(texts: pa.Array, table: np.ndarray | None = None, space: np.ndarray = SPACE) -> Words:
    """Find the words of every text, after replacing each byte by its entry in ``table`` if given.

    ``space`` tells for each byte whether it separates words.
    """
    data, offsets = text_bytes(texts)
    if table is not None:
        data = table[data]
    inside = ~space[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    head, tail = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[head] = inside[head]
    ends[tail] = inside[tail]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def run_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values; the result has ``n - 1`` fewer entries."""
    if len(h) < n:
        return h[:0]
    out, covered, power, width = None, 0, h, 1
    while True:
        if n & width:
            tail = power[covered:] if covered else power
            if out is None:
                out = tail
            else:
                size = min(len(out), len(tail))
                out = mixed(out[:size] * _MULTIPLIER + tail[:size])
            covered += width
        width *= 2
        if width > n:
            return out[: len(h) - n + 1]
        half = width // 2
        power = mixed(power[:-half] * _MULTIPLIER + power[half:])


def run_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Positions where ``n`` consecutive words begin that all belong to one text."""
    total = int(first[-1])
    inside = np.ones(max(total - n + 1, 0), dtype=bool)
    for back in range(1, n):
        cut = first[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    # a text shorter than n words has no run of its own, nor may a run of the text before reach over it
    return np.flatnonzero(inside)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each part holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def counted(per_item: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``per_item`` between successive bounds; empty stretches give 0."""
    total = np.concatenate([[0], np.cumsum(per_item, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated(keys: np.ndarray) -> np.ndarray:
    """For each key whether it occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a stretch of ``length`` beginning at one of ``starts``."""
    change = np.zeros(total + 1, dtype=np.int32)
    change[starts] += 1
    np.subtract.at(change, starts + length, 1)
    return np.cumsum(change[:-1]) > 0
