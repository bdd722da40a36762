"""Fingerprints of texts by locally consistent parsing.

Deterministic coin tossing compares each symbol with its left neighbour and
keeps only where they first differ.  A few such steps leave tiny labels, whose
local maxima cut the text into phrases of a few symbols.  A phrase is named by
its content and becomes a symbol of the next level.  Every cut depends on a few
symbols around it, so equal substrings are cut alike and share all phrase names
but those near their ends, wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.text import by_slice, distinct_in_owner, mixed, text_bytes

# Phrases from this level up are compared; they span about ten bytes, then thirty, and so on.
FIRST_LEVEL = 2
LEVELS = 8
# Least phrase names that a fingerprint keeps.
KEPT = 64

_NAME = np.uint64(0x9E3779B97F4A7C15)
_BIT_HASH = np.uint64(0x03F79D71B4CB0A89)
# No phrase is longer than this many symbols: the labels rise and fall once in it.
_LONGEST = 32


@lru_cache(maxsize=None)
def _bit_places() -> np.ndarray:
    table = np.zeros(64, np.uint8)
    for bit in range(64):
        table[((1 << bit) * int(_BIT_HASH) & (1 << 64) - 1) >> 58] = bit
    return table


@lru_cache(maxsize=None)
def _toss_table(bits: int) -> np.ndarray:
    """The label of each pair of different symbols (left * 2**bits + own) of ``bits`` bits."""
    own, left = np.meshgrid(np.arange(1 << bits), np.arange(1 << bits))
    differ = own ^ left
    place = np.log2(np.maximum(differ & -differ, 1)).astype(np.int64)
    return (2 * place + ((own >> place) & 1)).astype(np.uint8).ravel()


@lru_cache(maxsize=None)
def _place_factors() -> np.ndarray:
    return mixed(np.arange(1, _LONGEST + 1, dtype=np.uint64)) | np.uint64(1)


def _left(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The left neighbour of each symbol; a text's first one gets a neighbour made from itself."""
    out = np.empty_like(x)
    out[1:] = x[:-1]
    out[first] = x[first] ^ x.dtype.type(1)
    return out


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels below 6; adjacent ones differ if the symbols do."""
    if symbols.dtype == np.uint8:
        label, bits = symbols, 8
    else:
        differ = symbols ^ _left(symbols, first)
        place = _bit_places()[((differ & (~differ + np.uint64(1))) * _BIT_HASH) >> np.uint64(58)]
        label, bits = 2 * place + ((symbols >> place.astype(np.uint64)) & np.uint64(1)).astype(np.uint8), 7
    for bits in (bits, 4, 3, 3):
        left = _left(label, first)
        label = _toss_table(bits)[(left.astype(np.uint16) << np.uint16(bits)) | label]
    return label


def _next_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase names and the place of each text's first one; ``first`` has the texts' places, and the end."""
    n = len(symbols)
    opening = np.zeros(n + 1, bool)
    opening[first] = True
    # A run of equal symbols counts as one symbol.
    fresh = opening[:n].copy()
    fresh[1:] |= symbols[1:] != symbols[:-1]
    at = np.flatnonzero(fresh)
    length = np.diff(at, append=n)
    names = symbols[at].astype(np.uint64) * _NAME + length.astype(np.uint64)
    edges = opening[at]
    label, peak = _labels(symbols[at], np.flatnonzero(edges)), edges.copy()
    rise, fall = label[1:] > label[:-1], label[:-1] > label[1:]
    peak[1:-1] |= rise[:-1] & fall[1:] & ~edges[2:]
    starts = np.flatnonzero(peak)
    place = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    phrases = np.add.reduceat(mixed(names) * _place_factors()[place % _LONGEST], starts)
    return mixed(phrases), np.searchsorted(at[starts], first)


def fingerprint_arrays(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept phrase names of each text, ascending, and the text each belongs to."""
    n = len(offsets) - 1
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    symbols, first = raw, np.append(offsets[filled], len(raw))
    values, owners = [], []
    for level in range(1, LEVELS + 1):
        symbols, first = _next_level(symbols, first)
        if level >= FIRST_LEVEL:
            values.append((mixed(symbols + np.uint64(level)) >> np.uint64(32)).astype(np.uint32))
            owners.append(np.repeat(filled, np.diff(first)))
    names, owners = np.concatenate(values), np.concatenate(owners)
    # Sorting the lowest names is enough for a long text, unless it repeats itself and too few of them differ.
    count = np.bincount(owners, minlength=n)
    long = count > 8 * KEPT
    least = np.where(long, 8 * KEPT / np.maximum(count, 1), 1.0) * 2.0**32
    low = names <= least[owners]
    values, owner = distinct_in_owner(names[low], owners[low])
    few = long & (np.bincount(owner, minlength=n) < KEPT)
    if few.any():
        low |= few[owners]
        values, owner = distinct_in_owner(names[low], owners[low])
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    return values[rank < KEPT], owner[rank < KEPT]


def _hex(texts: pa.Array) -> list[str]:
    raw, offsets = text_bytes(texts)
    values, owner = fingerprint_arrays(raw, offsets)
    text, at = values.astype(">u4").tobytes().hex(), np.searchsorted(owner, np.arange(len(offsets))) * 8
    return [text[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def fingerprints(texts: pd.Series) -> pd.Series:
    """Up to 64 phrase names of 8 hexadecimal digits, ascending; empty for a null or empty text."""
    parts: list[str] = []
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])
    list(by_slice("text", lambda part: parts.extend(_hex(part.column("text"))))([batch]))
    return pd.Series(parts, dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common phrases, from 0 to 1; 1 for two empty fingerprints, null for a null one.

    Of the least names of both together, it is the share that both hold.
    """

    def names(x: Column) -> Column:
        return F.filter(F.regexp_extract_all(x, F.lit("[0-9a-f]{8}"), 0), lambda name: name != "")

    # Beyond the last name of a full fingerprint nothing is known of its text.
    union = F.slice(F.array_sort(F.array_union(names(a), names(b))), 1, KEPT)
    shared = F.size(F.array_intersect(F.array_intersect(union, names(a)), names(b)))
    return F.when(a == b, 1.0).when(a.isNotNull() & b.isNotNull(), shared / F.size(union))


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column of ``columns`` (new name to text column)."""
    fingerprint = F.pandas_udf(fingerprints, "string")
    return docs.withColumns({name: fingerprint(F.coalesce(F.col(text), F.lit(""))) for name, text in columns.items()})
