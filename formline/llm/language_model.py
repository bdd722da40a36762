"""Perplexity of documents under a bigram model over learnt word classes.

Exchange clustering puts words into classes so that a word's class says as much
as possible about the next one.  A text's probability is the product of class
transitions and of each word's share of its class, both smoothed.  The most
frequent words are clustered one by one, all others by their ending.

Word counts cover the whole corpus.  Words that make up at least one
``FREQUENT``-th of all tokens number at most ``FREQUENT``, so they go to every
task; the counts and classes of rarer words meet the documents in a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.storage import written
from formline.llm.text import Words, by_slice, lists, mixed, sliced, text_bytes, words_of

FREQUENT = 500_000
CLUSTERED_WORDS = 1_000
ENDINGS = 256
CLASSES = 48
SWEEPS = 12
# Added to every word's count within its class.
ADDED = 0.5
# Weight, in tokens, of a class's overall share in its transition probabilities.
TRANSITION_PRIOR = 20.0
# Words gathered before they are counted together.
_COUNTED = 1_000_000
END = np.uint64(0)
# Marks a word in a text's classes whose own class is still to come from the join.
_RARE = 128
_LABELLED = "held_out boolean, n_tokens bigint, n_known bigint, base double, score double, labels binary"
_PARTIAL = f"row bigint, {_LABELLED}, rare array<bigint>"


def _endings(raw: np.ndarray, words: Words) -> np.ndarray:
    """A group for each word by its last three bytes."""
    lower = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint64)
    code = np.zeros(len(words.start), np.uint64)
    for back in (1, 2, 3):
        at = words.end - back
        code = code * np.uint64(257) + np.where(at >= words.start, lower[np.maximum(at, 0)] + np.uint64(1), np.uint64(0))
    return (mixed(code) % np.uint64(ENDINGS)).astype(np.int64)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending and owner of each word, with the end token after each text."""
    raw, offsets = text_bytes(batch.column("text"))
    words = words_of(raw, offsets)
    ends = words.first[1:]
    hashes = np.insert(words.hashes, ends, END)
    endings = np.insert(_endings(raw, words) if len(words.start) else np.zeros(0, np.int64), ends, 0)
    return hashes, endings, np.repeat(np.arange(batch.num_rows), words.counts() + 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(parts: list) -> pa.RecordBatch:
        hashes, endings, known = (np.concatenate(x) for x in zip(*parts))
        word, at, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        train = np.bincount(inverse, known, len(word)).astype(np.int64)
        everywhere = np.bincount(inverse, minlength=len(word)).astype(np.int64)
        arrays = [pa.array(word.view(np.int64)), pa.array(endings[at].astype(np.int32)), pa.array(train), pa.array(everywhere)]
        return pa.RecordBatch.from_arrays(arrays, names=["word", "ending", "train", "everywhere"])

    with np.errstate(over="ignore"):
        parts, size = [], 0
        for batch in sliced(batches, "text"):
            hashes, endings, owner = _tokens(batch)
            parts.append((hashes, endings, ~batch.column("held_out").to_numpy(zero_copy_only=False)[owner]))
            size += len(hashes)
            if size >= _COUNTED:
                yield counted(parts)
                parts, size = [], 0
        if parts:
            yield counted(parts)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each item from the counts of item pairs, by moving one item at a time.

    Each move raises the mutual information of adjacent classes as far as it can;
    it ends when a sweep moves nothing.
    """

    def xlogx(x):
        return x * np.log(np.maximum(x, 1e-12))

    n = len(pairs)
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    label = np.empty(n, np.int64)
    label[order] = np.arange(n) % classes
    member = np.zeros((n, classes))
    member[np.arange(n), label] = 1
    after, before = pairs @ member, pairs.T @ member  # counts of an item with the class after and before it
    joint = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for w in order:
            old, twice = label[w], pairs[w, w]
            out, into = after[w].copy(), before[w].copy()
            out[old] -= twice
            into[old] -= twice
            joint[old] -= out
            joint[:, old] -= into
            joint[old, old] -= twice
            # The item's neighbours keep their tokens wherever it goes.
            base, rows, columns = xlogx(joint), joint.sum(1) + into, joint.sum(0) + out
            gain = (xlogx(joint + out) - base).sum(1) + (xlogx(joint.T + into) - base.T).sum(1)
            own = np.diag(joint)
            gain += xlogx(own + out + into + twice) - xlogx(own + out) - xlogx(own + into) + xlogx(own)
            gain -= xlogx(rows + out.sum() + twice) - xlogx(rows) + xlogx(columns + into.sum() + twice) - xlogx(columns)
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            joint[new] += out
            joint[:, new] += into
            joint[new, new] += twice
            if new != old:
                moved += 1
                label[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return label


@dataclass
class WordClasses:
    """``words`` are sorted hashes of the frequent words; items are clustered words, then endings."""

    words: np.ndarray
    counts: np.ndarray
    items: np.ndarray
    own: np.ndarray  # class of each frequent word, -1 if it has none of its own
    endings: np.ndarray  # class of each ending

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def item(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at, frequent = self._places(hashes)
        item = np.where(frequent, self.items[at], -1)
        return np.where(item >= 0, item, CLUSTERED_WORDS + endings)

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is frequent, its training count if so, and its class as far as known here."""
        at, frequent = self._places(hashes)
        own = np.where(frequent, self.own[at], -1)
        return frequent, np.where(frequent, self.counts[at], 0), np.where(own >= 0, own, self.endings[endings])


def _pair_counts(shared) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = CLUSTERED_WORDS + ENDINGS
        total = np.zeros(n * n, np.int64)
        with np.errstate(over="ignore"):
            for batch in sliced(batches, "text"):
                hashes, endings, _ = _tokens(batch)
                item = shared.value.item(hashes, endings)
                # The end token of one text starts the next one.
                previous = np.concatenate((item[-1:], item[:-1]))
                total += np.bincount(previous * n + item, minlength=n * n)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(total[cells])], names=["cell", "n"])

    return count


def _transitions(joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed probabilities of the next class after each class, and of each class overall."""
    overall = (joint.sum(0) + 1e-3) / (joint.sum() + 1e-3 * CLASSES)
    return (joint + TRANSITION_PRIOR * overall) / (joint.sum(1, keepdims=True) + TRANSITION_PRIOR), overall


def _contexts(shared) -> Callable:
    """Counts of the classes before and after each word that is not clustered."""

    def counted(parts: list) -> pa.RecordBatch:
        words, cells = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((cells, words))
        words, cells = words[order], cells[order]
        fresh = np.ones(len(words), bool)
        fresh[1:] = (words[1:] != words[:-1]) | (cells[1:] != cells[:-1])
        at = np.flatnonzero(fresh)
        arrays = [pa.array(words[at].view(np.int64)), pa.array(cells[at].astype(np.int32)), pa.array(np.diff(at, append=len(words)))]
        return pa.RecordBatch.from_arrays(arrays, names=["word", "cell", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            parts, size = [], 0
            for batch in sliced(batches, "text"):
                hashes, endings, _ = _tokens(batch)
                label = shared.value.look_up(hashes, endings)[2]
                cell = np.concatenate((label[-1:], label[:-1])) * CLASSES + np.concatenate((label[1:], label[:1]))
                free = (shared.value.item(hashes, endings) >= CLUSTERED_WORDS) & (hashes != END)
                parts.append((hashes[free], cell[free].astype(np.int16)))
                size += len(parts[-1][0])
                if size >= _COUNTED:
                    yield counted(parts)
                    parts, size = [], 0
            if size:
                yield counted(parts)

    return count


def best_classes(before: np.ndarray, after: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """The likeliest class of each word, given how often each class stands before and after it."""
    transition, overall = _transitions(joint)
    fit = before @ np.log(transition / overall) + after @ np.log(transition).T
    return np.argmax(fit, axis=1)


def _joined_classes(joint: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, contexts = batch.num_rows, batch.column("contexts")
            owner = np.repeat(np.arange(n), np.diff(contexts.offsets.to_numpy())) * CLASSES
            cell, count = (x.to_numpy() for x in contexts.flatten().flatten())
            before = np.bincount(owner + cell // CLASSES, count, n * CLASSES).reshape(n, CLASSES)
            after = np.bincount(owner + cell % CLASSES, count, n * CLASSES).reshape(n, CLASSES)
            label = pa.array(best_classes(before, after, joint).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("word"), label], names=["word", "label"])

    return assign


def _learn_classes(docs: DataFrame, counts: DataFrame, tokens: int) -> tuple[WordClasses, DataFrame, np.ndarray]:
    """The classes of frequent words, ``counts`` of all others with their ``label``, and log10 of each class's smoothed tokens."""
    spark = docs.sparkSession
    is_frequent = F.col("everywhere") * FREQUENT >= tokens
    table = counts.where(is_frequent).select("word", "train").toPandas()
    words, train = table["word"].to_numpy().view(np.uint64), table["train"].to_numpy()
    order = np.argsort(words)
    words, train = words[order], train[order]
    items = np.full(len(words), -1)
    top = np.lexsort((words, -train))[: CLUSTERED_WORDS - 1]
    top = top[(words[top] != END) & (train[top] > 0)]
    items[top] = np.arange(1, len(top) + 1)
    items[words == END] = 0
    n = CLUSTERED_WORDS + ENDINGS
    model = WordClasses(words, train, items, items, np.zeros(ENDINGS, np.int64))
    training = docs.where("not held_out").select("text")
    cells = training.mapInArrow(_pair_counts(spark.sparkContext.broadcast(model)), "cell int, n bigint")
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(n * n)
    pairs[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    pairs = pairs.reshape(n, n)
    label = exchange_classes(pairs)
    member = np.eye(CLASSES)[label]
    clustered = items >= 0
    own = np.where(clustered, label[items], -1)
    model = WordClasses(words, train, items, own, label[CLUSTERED_WORDS:])

    contexts = training.mapInArrow(_contexts(spark.sparkContext.broadcast(model)), "word bigint, cell int, n bigint")
    # Dealt by word once, for both groupings.
    contexts = contexts.repartition("word").groupBy("word", "cell").agg(F.sum("n").alias("n"))
    contexts = contexts.groupBy("word").agg(F.collect_list(F.struct("cell", "n")).alias("contexts"))
    joined = contexts.mapInArrow(_joined_classes(member.T @ pairs @ member), "word bigint, label int")
    classed = written(counts.join(joined, "word", "left").select("word", "train", "everywhere", "label"), "word-classes")

    table = classed.where(is_frequent & F.col("label").isNotNull()).select("word", "label").toPandas()
    own[np.searchsorted(words, table["word"].to_numpy().view(np.uint64))] = table["label"].to_numpy()
    sizes = classed.where("label is not null").groupBy("label").agg(F.sum("train").alias("n"), F.count("*").alias("words")).toPandas()
    size = np.bincount(own[clustered], train[clustered], CLASSES) + np.bincount(sizes["label"], sizes["n"], CLASSES)
    distinct = np.bincount(own[clustered], minlength=CLASSES) + np.bincount(sizes["label"], sizes["words"], CLASSES)
    model = WordClasses(words, train, items, own, label[CLUSTERED_WORDS:])
    return model, classed.where(~is_frequent), np.log10(size + ADDED * (distinct + 1))


def _binary(raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _label_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _partly_labelled(shared):
    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, endings, owner = _tokens(batch)
        frequent, count, label = shared.value.look_up(hashes, endings)
        n, rare = batch.num_rows, ~frequent
        places = np.arange(n + 1)
        arrays = [
            *(batch.column(c) for c in ("id", "row", "held_out")),
            pa.array(np.bincount(owner, minlength=n)),
            pa.array(np.bincount(owner, frequent & (count > 0), n).astype(np.int64)),
            pa.array(np.bincount(owner, np.where(frequent, np.log10(count + 1.0), 0.0), n)),
            pa.array(np.bincount(owner, np.where(frequent, np.log10(count + ADDED), 0.0), n)),
            _binary((label + _RARE * rare).astype(np.uint8), np.searchsorted(owner, places)),
            lists(hashes[rare].view(np.int64), owner[rare], n, pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(arrays, names=["id", *(c.split()[0] for c in _PARTIAL.split(", "))])

    return by_slice("text", label)


def _fully_labelled(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Put the classes of rare words, each given as place among them * CLASSES + class, into their texts."""
    raw, offsets = _label_bytes(batch.column("labels"))
    rare, raw = np.flatnonzero(raw >= _RARE), raw % _RARE
    found = batch.column("found")
    value = found.flatten().to_numpy()
    first = np.repeat(np.searchsorted(rare, offsets[:-1]), np.diff(found.offsets.to_numpy()))
    raw[rare[first + value // CLASSES]] = value % CLASSES
    names = ["id", *(c.split()[0] for c in _LABELLED.split(", "))]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:-1]), _binary(raw, offsets)], names=names)


def _class_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES * CLASSES, np.int64)
    for batch in sliced(batches, "labels"):
        label = _label_bytes(batch.column("labels"))[0].astype(np.int64)
        total += np.bincount(np.concatenate((label[-1:], label[:-1])) * CLASSES + label, minlength=len(total))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["cell", "n"])


def _class_scores(transition: np.ndarray, share: np.ndarray):
    """Add the part of each score that depends on classes."""

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        label, offsets = _label_bytes(batch.column("labels"))
        value = transition[np.concatenate((label[-1:], label[:-1])), label] - share[label]
        total = np.add.reduceat(value, offsets[:-1]) + batch.column("score").to_numpy()
        names = ["id", "held_out", "n_tokens", "n_known", "base"]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(total)], names=[*names, "score"])

    return by_slice("labels", score)


def text_scores(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its tokens, and the log10 probability of its text.

    The model learns from all rows where ``held_out`` is not true.  A text's tokens are its
    words, with A-Z as a-z, and one end; a null text counts as an empty one.  ``n_known``
    tokens occur in training.  ``base_score`` is that of single-word frequencies with one added to
    each count.  Repeated rows are scored each on its own.  Without training rows all scores are null.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    counts = rows.mapInArrow(_count_words, "word bigint, ending int, train bigint, everywhere bigint")
    counts = counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("train").alias("train"), F.sum("everywhere").alias("everywhere"))
    counts = written(counts, "word-counts")
    sums = counts.agg(F.sum("train"), F.sum((F.col("train") > 0).cast("bigint")), F.sum("everywhere")).first()
    if not sums[0]:
        names = {"n_tokens": "bigint", "n_known": "bigint", "train_tokens": "bigint", "base_score": "double", "score": "double"}
        return rows.select(F.col("id").alias(id_column), "held_out", *(F.lit(None).cast(t).alias(c) for c, t in names.items()))
    classes, rarer, share = _learn_classes(rows, counts, sums[2])

    rows = rows.withColumn("row", F.monotonically_increasing_id())
    id_type = rows.schema["id"].dataType.simpleString()
    label = _partly_labelled(spark.sparkContext.broadcast(classes))
    partial = written(rows.mapInArrow(label, f"id {id_type}, {_PARTIAL}"), "partial-scores")
    rest = partial.select("row", F.posexplode("rare").alias("place", "word")).join(rarer, "word").groupBy("row")
    rest = rest.agg(
        F.sum((F.col("train") > 0).cast("bigint")).alias("more_known"),
        F.sum(F.log10(F.col("train") + 1)).alias("more_base"),
        F.sum(F.log10(F.col("train") + ADDED)).alias("more_score"),
        F.collect_list(F.col("place").cast("bigint") * CLASSES + F.col("label")).alias("found"),
    )
    zero = F.lit(0)
    whole = partial.join(rest, "row", "left").select(
        "id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", zero)).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", zero)).alias("base"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"),
        "labels",
        F.coalesce("found", F.expr("cast(array() as array<bigint>)")).alias("found"),
    )
    whole = written(whole.mapInArrow(by_slice("labels", _fully_labelled), f"id {id_type}, {_LABELLED}"), "labelled")
    pairs = whole.where("not held_out").select("labels").mapInArrow(_class_pairs, "cell int, n bigint")
    pairs = pairs.groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toPandas()
    transition = _transitions(pairs["n"].to_numpy().reshape(CLASSES, CLASSES))[0]
    schema = f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base double, score double"
    return whole.mapInArrow(_class_scores(np.log10(transition), share), schema).select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(sums[0]).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(sums[0] + sums[1] + 1)).alias("base_score"),
        "score",
    )
