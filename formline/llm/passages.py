"""Passages that repeat across documents, found paragraph by paragraph.

A paragraph is a line of text.  Equal paragraphs share a key; different ones are
compared if their MinHash signatures agree in a band, and linked if their
five-word shingles are similar enough.  Linked paragraphs form classes, of
which one occurrence stays.

A passage can also start or end inside a paragraph, or be wrapped into other
lines.  Such runs of equal words are found by anchors: from every 50 words in a row at
least one run of 32 is chosen by its hash alone, so a shared passage has a
shared anchor wherever it stands.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formline.llm.near_duplicates import SHINGLE_WORDS, SIMILARITY, bucket_members, candidate_pairs, shingle_sets, text_classes
from formline.llm.storage import written
from formline.llm.text import by_slice, lists, mixed, shingles_of, text_bytes, words_of

# Shorter paragraphs are boilerplate or fragments, not passages.
PARAGRAPH_WORDS = 20
# Neighbouring repeated paragraphs count as a passage from this many words on.
PASSAGE_WORDS = 50
# Words of an anchor, a power of two.
ANCHOR_WORDS = 32
RECALL = 0.999


def tuned_bands(similarity: float = SIMILARITY, recall: float = RECALL, most_hashes: int = 40) -> tuple[int, int]:
    """Bands and rows that find a pair at ``similarity`` with ``recall`` and the fewest chance meetings."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        bands = next((b for b in range(1, most_hashes // rows + 1) if 1 - (1 - similarity**rows) ** b >= recall), None)
        if bands:
            best = (bands, rows)
    return best


def _paragraphs(bands: int, rows: int, least: int):
    multipliers = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def split(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        raw, offsets = text_bytes(batch.column("text"))
        breaks = np.unique(np.concatenate((offsets, np.flatnonzero(raw == 10) + 1)))
        words = words_of(raw, breaks)
        count = words.counts()
        long = np.flatnonzero(count >= least)
        if not len(long):
            return None
        shingles, owner = shingles_of(words, SHINGLE_WORDS)
        used = (count >= least)[owner]
        shingles, owner = shingles[used], owner[used]
        starts = np.searchsorted(owner, long)
        keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(long), bands)).copy()
        for j, m in enumerate(multipliers):
            keys[:, j % bands] = mixed(keys[:, j % bands] * m + np.minimum.reduceat(shingles * m, starts))
        place = np.arange(len(shingles)) - np.repeat(starts, np.diff(starts, append=len(shingles)))
        # Shingles in order, each multiplied by a factor of its place, name the whole paragraph.
        key = mixed(np.add.reduceat(shingles * (mixed(place.astype(np.uint64)) | np.uint64(1)), starts))
        points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
        text = np.searchsorted(offsets, breaks[long], "right") - 1
        before = points[offsets[text]]
        first, last = words.start[words.first[long]], words.end[words.first[long + 1] - 1]
        line = long - np.searchsorted(breaks, offsets[text])
        arrays = [
            batch.column("id").take(pa.array(text)),
            pa.array(line.astype(np.int32)),
            pa.array((points[first] - before).astype(np.int32)),
            pa.array((points[last] - before).astype(np.int32)),
            pa.array(count[long].astype(np.int32)),
            pa.array(key.view(np.int64)),
            lists(keys.view(np.int64).ravel(), np.repeat(np.arange(len(long)), bands), len(long), pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(arrays, names=["id", "line", "start", "end", "words", "copy_key", "bands"])

    return by_slice("text", split)


def _sliding(pick: np.ufunc, x: np.ndarray, span: int) -> np.ndarray:
    """The least or greatest of every ``span`` neighbours."""
    size = 1
    while size * 2 <= span:
        x, size = pick(x[:-size], x[size:]), size * 2
    rest = span - size
    return pick(x[: len(x) - rest], x[rest:]) if rest else x


def _anchors(passage_words: int):
    span = passage_words - ANCHOR_WORDS + 1

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        raw, offsets = text_bytes(batch.column("text"))
        words = words_of(raw, offsets)
        if len(words.hashes) < passage_words:
            return None
        runs, size, owner = words.hashes, 1, words.owners()
        while size < ANCHOR_WORDS:
            runs, size = mixed(runs[:-size] * np.uint64(3) + runs[size:]), size * 2
        least = _sliding(np.minimum, runs, span)
        least[owner[: len(least)] != owner[passage_words - 1 :]] = 0  # these windows cross into the next text
        edge = np.zeros(span - 1, np.uint64)
        at = np.flatnonzero(_sliding(np.maximum, np.concatenate((edge, least, edge)), span) == runs)
        at = at[owner[at] == owner[at + ANCHOR_WORDS - 1]]
        points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
        text = owner[at]
        before = points[offsets[text]]
        arrays = [
            batch.column("id").take(pa.array(text)),
            pa.array((at - words.first[text]).astype(np.int32)),
            pa.array((points[words.start[at]] - before).astype(np.int32)),
            pa.array((points[words.end[at + ANCHOR_WORDS - 1]] - before).astype(np.int32)),
            pa.array(runs[at].view(np.int64)),
        ]
        return pa.RecordBatch.from_arrays(arrays, names=["id", "word", "start", "end", "anchor"])

    return by_slice("text", choose)


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """One row for each run of words that stands in another document too, wherever lines break.

    Finds every run of at least ``passage_words`` equal words, and some of the shorter
    ones from ``ANCHOR_WORDS`` on.  Columns and odd rows are those of :func:`repeated_paragraphs`;
    ``kept`` marks a run whose words stand in no document with a smaller id.  A passage whose parts
    first stand in different documents gives a run for each part.
    """
    if passage_words < ANCHOR_WORDS:
        raise ValueError(f"passage_words must be at least {ANCHOR_WORDS}")
    source = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, word int, start int, end int, anchor bigint"
    anchors = written(source.mapInArrow(_anchors(passage_words), schema), "anchors")
    holding = anchors.groupBy("anchor", "id").agg(F.lit(1).alias("one")).groupBy("anchor")
    holding = holding.agg(F.count("*").alias("documents"), F.min("id").alias("first")).where("documents > 1")
    shared = anchors.join(holding, "anchor")
    in_order = Window.partitionBy("id").orderBy("word", "anchor")
    # Where the first holder changes a new run starts, so that each part of a passage keeps a copy.
    apart = (F.col("word") > F.lag("word").over(in_order) + ANCHOR_WORDS) | (F.col("first") != F.lag("first").over(in_order))
    shared = shared.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    runs = shared.withColumn("run", F.sum("apart").over(in_order)).groupBy("id", "run")
    return runs.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        (F.max("word") - F.min("word") + ANCHOR_WORDS).alias("n_words"),
        F.min_by("anchor", "word").alias("passage_id"),
        F.max("documents").alias("documents"),
        F.bool_and(F.col("first") == F.col("id")).alias("kept"),
    ).select(F.col("id").alias(id_column), "start", "end", "n_words", "passage_id", "documents", F.lit(0).cast("bigint").alias("links"), "kept")


def repeated_paragraphs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """One row for each paragraph that repeats in another document and belongs to a long enough passage.

    ``start`` and ``end`` are its code points in the text (end exclusive) and
    ``passage_id`` names its class.  ``documents`` counts the documents that hold the class, ``links`` the
    different paragraphs that this one was found similar to.  ``kept`` marks the class's first
    occurrence by id, then place.  Adjacent repeated paragraphs make one passage.  Case of A-Z
    and the kind of white space do not matter.  Null and empty texts, and rows with a null id,
    have no passages; repeated rows of one id count as one document.
    """
    bands, rows = tuned_bands(similarity)
    source = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, line int, start int, end int, words int, copy_key bigint, bands array<bigint>"
    found = written(source.mapInArrow(_paragraphs(bands, rows, PARAGRAPH_WORDS), schema), "paragraphs")
    members = bucket_members(found)
    pairs = written(candidate_pairs(members), "paragraph-pairs")

    needed = pairs.select(F.explode(F.array("a", "b")).alias("copy_key")).distinct()
    holders = found.groupBy("copy_key").agg(F.min(F.struct("id", "start", "end")).alias("at")).join(needed, "copy_key")
    cuts = holders.groupBy("at.id").agg(F.collect_list(F.struct("copy_key", "at.start", "at.end")).alias("cuts"))
    texts = source.join(cuts, "id").select("text", F.explode("cuts").alias("cut"))
    texts = texts.select("cut.copy_key", F.substring("text", F.col("cut.start") + 1, F.col("cut.end") - F.col("cut.start")).alias("text"))
    sets = written(shingle_sets(texts).dropDuplicates(["copy_key"]), "paragraph-shingles")
    classes = text_classes(members, pairs, sets, similarity)

    places = found.drop("bands").join(classes, F.col("copy_key") == F.col("node"), "left")
    places = places.withColumn("passage_id", F.coalesce("component", "copy_key")).drop("node", "component", "copy_key")
    holding = places.groupBy("passage_id", "id").agg(F.min("start").alias("start"))
    holding = holding.groupBy("passage_id").agg(F.count("*").alias("documents"), F.min(F.struct("id", "start")).alias("first"))
    places = places.distinct().join(holding.where("documents > 1"), "passage_id")
    # Lines in a row less their rank are equal, which tells one run of repeated paragraphs from the next.
    run = F.col("line") - F.row_number().over(Window.partitionBy("id").orderBy("line"))
    together = F.sum("words").over(Window.partitionBy("id", "run"))
    places = places.withColumn("run", run).withColumn("together", together).where(F.col("together") >= passage_words)
    return places.select(
        F.col("id").alias(id_column),
        "start",
        "end",
        F.col("words").alias("n_words"),
        "passage_id",
        "documents",
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        (F.struct("id", "start") == F.col("first")).alias("kept"),
    )


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Both kinds of repeated passages, told apart by ``kind``.

    ``paragraph`` rows are whole paragraphs, edited ones included; ``run`` rows are equal words that may start, end
    and break anywhere.  A passage can have rows of both kinds.
    """
    paragraphs = repeated_paragraphs(docs, id_column, text_column).withColumn("kind", F.lit("paragraph"))
    return paragraphs.unionByName(repeated_runs(docs, id_column, text_column).withColumn("kind", F.lit("run")))
