"""Benchmark items inside long documents, by size-partitioned MinHash containment search.

An item of 40 words in a document of 20,000 has next to no Jaccard similarity
with it, so whole-document signatures cannot find it.  Items are therefore
partitioned by size, and each partition searches the documents in windows of
about its own size: any passage as long as an item lies whole inside one window,
where a contained item has a similarity of about 0.2 or more.  A window that shares a MinHash
value with an item makes a candidate, and every candidate is verified by the
exact share of the item's shingles that the document holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.text import by_slice, distinct_in_owner, mixed, shingles_of, text_bytes, words_of

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# At the least similarity of a contained item and its window (0.19), all 48 values differ once in 25,000 cases.
HASHES = 48
# Items searched for in one pass over the documents; their shingles are what each task holds.
ITEMS_PER_PASS = 20_000

_MULTIPLIERS = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


@dataclass
class SizeClass:
    """Items of ``block / 2 < shingles <= block``; ``values[j]`` is sorted, ``items[j]`` goes with it."""

    block: int
    values: np.ndarray
    items: np.ndarray


@dataclass
class ItemIndex:
    ids: list
    shingles: list[np.ndarray]
    classes: list[SizeClass]


def index_items(ids: list, texts: list[str | None], hashes: int = HASHES) -> ItemIndex | None:
    """Signatures of the items by size class; items of fewer than five words are left out."""
    with np.errstate(over="ignore"):
        words = words_of(*text_bytes(pa.array(texts, pa.string())))
        values, owner = distinct_in_owner(*shingles_of(words, SHINGLE_WORDS))
        counts = words.counts()
        shingles = [values[owner == i] for i in range(len(ids))]
        known = [i for i in range(len(ids)) if counts[i] >= SHINGLE_WORDS]
        if not known:
            return None
        # A passage of n words has n - 4 shingles, repeated ones included, so the words set the window.
        block = {i: 1 << int(np.ceil(np.log2(max(8, counts[i] - SHINGLE_WORDS + 1)))) for i in known}
        classes = []
        for size in sorted(set(block.values())):
            own = np.array([i for i in known if block[i] == size])
            least = np.array([[(shingles[i] * m).min() for i in own] for m in _MULTIPLIERS[:hashes]])
            order = np.argsort(least, axis=1, kind="stable")
            classes.append(SizeClass(size, np.take_along_axis(least, order, 1), own[order]))
    return ItemIndex(list(ids), shingles, classes)


def _candidates(shingles: np.ndarray, owner: np.ndarray, index: ItemIndex) -> set[tuple[int, int]]:
    """``(text, item)`` pairs that share a MinHash value in a window of the item's size class."""
    found: set[tuple[int, int]] = set()
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    base = index.classes[0].block
    starts = np.flatnonzero(place % base == 0)
    levels = []
    for c in index.classes:
        own = np.flatnonzero(place[starts] % c.block == 0)
        levels.append((c, own, owner[starts[own]]))
    for j, m in enumerate(_MULTIPLIERS[: len(index.classes[0].values)]):
        fine = np.minimum.reduceat(shingles * m, starts)
        for c, own, text in levels:
            least = np.minimum.reduceat(fine, own)
            window = least.copy()
            same = text[1:] == text[:-1]
            window[:-1][same] = np.minimum(least[:-1], least[1:])[same]
            left = np.searchsorted(c.values[j], window)
            hit = np.flatnonzero(c.values[j][np.minimum(left, len(c.values[j]) - 1)] == window)
            for w in hit.tolist():
                k = left[w]
                while k < len(c.values[j]) and c.values[j][k] == window[w]:
                    found.add((int(text[w]), int(c.items[j][k])))
                    k += 1
    return found


def _blocks(items: DataFrame, size: int) -> Iterator[tuple[list, list]]:
    ids, texts = [], []
    for row in items.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == size:
            yield ids, texts
            ids, texts = [], []
    if ids:
        yield ids, texts


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    containment: float = CONTAINMENT,
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """``(id_column, item_column, containment)`` for every document holding an item.

    A document holds an item if it has at least ``containment`` of the item's
    distinct five-word shingles, wherever they stand.  Letters A-Z match in either case.  Items
    that are null, empty or of fewer than five words say too little to be
    traced and match nothing.  Repeated rows of either table give repeated results.
    The items are read in blocks of ``items_per_pass``, one pass over the documents each.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    item_type = items.schema[item_column].dataType
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {id_type}, item int, containment double"
    parts = []
    for ids, texts in _blocks(items.select(item_column, text_column), items_per_pass):
        index = index_items(ids, texts)
        if index is None:
            continue
        shared = spark.sparkContext.broadcast(index)

        def search(batch: pa.RecordBatch, shared=shared) -> pa.RecordBatch | None:
            index = shared.value
            shingles, owner = shingles_of(words_of(*text_bytes(batch.column("text"))), SHINGLE_WORDS)
            if not len(shingles):
                return None
            out = []
            for text, item in sorted(_candidates(shingles, owner, index)):
                own = shingles[np.searchsorted(owner, text) : np.searchsorted(owner, text, "right")]
                share = np.isin(index.shingles[item], own).mean()
                if share >= containment:
                    out.append((text, item, float(share)))
            if not out:
                return None
            text, item, share = zip(*out)
            return pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text)), pa.array(item, pa.int32()), pa.array(share)],
                names=["id", "item", "containment"],
            )

        names = spark.createDataFrame(list(enumerate(ids)), f"item int, name {item_type.simpleString()}")
        found = rows.mapInArrow(by_slice("text", search), schema).join(F.broadcast(names), "item")
        parts.append(found.select(F.col("id").alias(id_column), F.col("name").alias(item_column), "containment"))
    if not parts:
        empty = spark.createDataFrame([], f"id {id_type}, name {item_type.simpleString()}, containment double")
        return empty.toDF(id_column, item_column, "containment")
    return reduce(DataFrame.unionAll, parts)


def without_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = find_leaks(docs, items, id_column, text_column).select(F.col(id_column).alias("leaked_id")).distinct()
    return docs.join(leaked, docs[id_column].eqNullSafe(leaked["leaked_id"]), "left_anti")
