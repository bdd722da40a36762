"""Word and shingle hashes of whole texts, computed for many texts at once with NumPy.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; the letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled in one NumPy pass; a longer text forms a pass of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)
_WHITESPACE = np.zeros(256, bool)
_WHITESPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions below ``n``."""
    if not _powers or len(_powers[0]) < n:
        size, tables = max(n, SLICE_BYTES + 1), []
        for b in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers


@dataclass
class Words:
    """Words of several texts: ``hashes`` in text order, text ``i`` owning ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null as empty) and the offsets of each text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def words_of(raw: np.ndarray, offsets: np.ndarray) -> Words:
    n = len(raw)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    gap = _WHITESPACE[raw]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    opens, closes = ~gap, ~gap
    opens[1:] &= gap[:-1] | edge[1:n]
    closes[:-1] &= gap[1:] | edge[1:n]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    power, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_byte_codes()[raw] * power[:n], out=total[1:])
    return Words(mixed((total[end] - total[start]) * inverse[start]), np.searchsorted(start, offsets), start, end)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the text each belongs to.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    h, counts, owners = words.hashes, words.counts(), words.owners()
    short = np.flatnonzero((counts > 0) & (counts < size))
    n = max(0, len(h) - size + 1)
    run = h[:n].copy()
    for k in range(1, size):
        run = run * _SHINGLE_BASE + h[k : k + n]
    inside = owners[:n] == owners[size - 1 :] if n else np.zeros(0, bool)
    run, owner = run[inside], owners[:n][inside]
    if len(short):
        extra = []
        for i in short:
            value = np.uint64(counts[i])
            for x in h[words.first[i] : words.first[i + 1]]:
                value = mixed(np.array([value * _SHINGLE_BASE + x]))[0]
            extra.append(value)
        run, owner = np.concatenate((run, np.array(extra, np.uint64))), np.concatenate((owner, short))
        order = np.argsort(owner, kind="stable")
        run, owner = run[order], owner[order]
    return mixed(run), owner


def distinct_in_owner(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each owner, sorted by owner, then value."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[keep], owner[keep]


def sliced(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts fill about ``SLICE_BYTES``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def by_slice(column: str, rows: Callable[[pa.RecordBatch], pa.RecordBatch | None]):
    """A ``mapInArrow`` function that applies ``rows`` to slices of bounded text size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in sliced(batches, column):
                out = rows(batch)
                if out is not None and out.num_rows:
                    yield out

    return run


def lists(values: np.ndarray, owner: np.ndarray, n: int, kind: pa.DataType) -> pa.ListArray:
    """One list per owner from values sorted by owner."""
    offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))
