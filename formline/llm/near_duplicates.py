"""Near-duplicate documents from weighted MinHash signatures made of hashed darts.

Every distinct five-word shingle of a document owns a region of the plane: its
weight on one axis, time on the other.  Darts fall on that plane as a Poisson
process drawn from hashes, so equal shingles receive equal darts in every
document.  Each dart also names one signature coordinate, and a coordinate
keeps its earliest dart.  A document only throws as many darts as its signature
needs, whatever its length: the cost is its length plus the signature size,
not their product.  Two signatures agree at a coordinate with a probability
equal to the weighted Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formline.llm.components import connected_components
from formline.llm.storage import written
from formline.llm.text import by_slice, distinct_in_owner, lists, mixed, shingles_of, text_bytes, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 20 bands of 4 coordinates meet at least once for 99.997% of pairs at similarity 0.8.
BANDS = 20
BAND_ROWS = 4
# Texts of a bucket that its others are compared with first.
HUBS = 6

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1]."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0**-53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """An ``n`` by ``size`` table: for each owner and coordinate, the earliest dart's hash.

    ``elements`` are distinct within an owner and ``weights`` positive.
    An owner without elements has zeros.
    """
    out = np.zeros((n, size), np.uint64)
    total = np.bincount(owner, weights, n)
    darts = size * (math.log(size) + 3.0)
    todo = total > 0
    # Elements heavier than 1 own one region for each started unit of weight.
    units = np.ceil(weights).astype(np.int64)
    which = np.repeat(np.arange(len(elements)), units)
    unit = np.arange(len(which)) - np.repeat(np.cumsum(units) - units, units)
    region = mixed(elements[which] + unit.astype(np.uint64) * _STEP)
    width, doc = (weights[which] - unit), owner[which]
    while todo.any():
        limit = np.divide(darts, total, out=np.zeros(n), where=total > 0)[doc]
        live = np.flatnonzero(todo[doc])
        key, when, limit = region[live], np.zeros(len(live)), limit[live]
        at, times, names = [], [], []
        while len(live):
            key = mixed(key + _STEP)
            when = when - np.log(_uniform(key))
            stay = when <= limit
            live, key, when, limit = live[stay], key[stay], when[stay], limit[stay]
            dart = mixed(key ^ _STEP)
            hit = _uniform(mixed(dart + _STEP)) <= width[live]
            coordinate = (dart[hit] % np.uint64(size)).astype(np.int64)
            at.append(doc[live[hit]] * size + coordinate)
            times.append(when[hit])
            names.append(dart[hit])
        at, times, names = np.concatenate(at), np.concatenate(times), np.concatenate(names)
        order = np.argsort(-times, kind="stable")
        found = np.zeros(n * size, np.uint64)
        found[at[order]] = names[order]  # the last of equal places is the earliest dart
        found = found.reshape(n, size)
        full = todo & (found != 0).all(axis=1)
        out[full] = found[full]
        todo &= ~full
        darts *= 2
    return out


def _band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    n, size = signatures.shape
    parts = signatures.reshape(n, bands, size // bands)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands)).copy()
    for k in range(size // bands):
        keys = mixed(keys * _STEP + parts[:, :, k])
    return keys


def sketches(docs: DataFrame, id_column: str, text_column: str, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """``(id, copy_key, bands)``: one key for equal texts, one bucket for each band.

    A null text counts as an empty one; a text without words has no buckets.
    """

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(*text_bytes(batch.column("text")))
        n = batch.num_rows
        shingles, owner = distinct_in_owner(*shingles_of(words, SHINGLE_WORDS))
        keys = _band_keys(dart_signatures(shingles, np.ones(len(shingles)), owner, n, bands * rows), bands)
        keys = keys[words.counts() > 0].view(np.int64)
        has = np.repeat(np.flatnonzero(words.counts() > 0), bands)
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("copy_key"), lists(keys.ravel(), has, n, pa.int64())],
            names=["id", "copy_key", "bands"],
        )

    rows_in = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).withColumn("copy_key", F.unhex(F.md5("text")))
    id_type = rows_in.schema["id"].dataType.simpleString()
    return rows_in.mapInArrow(by_slice("text", sketch), f"id {id_type}, copy_key binary, bands array<bigint>")


def bucket_members(sketched: DataFrame) -> DataFrame:
    """``(copy_key, bucket, size)`` of the buckets that hold several different texts."""
    members = sketched.select("copy_key", F.explode("bands").alias("bucket")).distinct()
    crowded = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return written(members.join(crowded, "bucket").select("copy_key", "bucket", "size"), "bucket-members")


def candidate_pairs(members: DataFrame, hubs: int = HUBS) -> DataFrame:
    """Distinct pairs ``(a, b)`` of a bucket's texts with its best connected ones.

    Within a bucket every text meets the ``hubs`` best connected ones, so a
    bucket of any size gives a number of pairs in proportion to its members.  A
    text is as well connected as its buckets are full.  Among copies that
    were each edited in their own way this picks the original, which all of them
    resemble more than they resemble each other.  :func:`unsettled_pairs` finds the rest.
    """
    reach = members.groupBy("copy_key").agg(F.sum("size").alias("reach"))
    members = members.join(reach, "copy_key")
    order = Window.partitionBy("bucket").orderBy(F.desc("reach"), "copy_key")
    best = members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= hubs)
    best = best.select("bucket", F.col("copy_key").alias("hub"))
    met = members.select("bucket", "copy_key").join(best, "bucket").where("copy_key != hub")
    return met.select(F.least("copy_key", "hub").alias("a"), F.greatest("copy_key", "hub").alias("b")).distinct()


def unsettled_texts(members: DataFrame, classes: DataFrame, hubs: int = HUBS) -> DataFrame:
    """``(copy_key, class, hub, hub_class)``: texts of large buckets that hold several classes, each with a hub to compare with.

    The hub is the best connected text of the class that the bucket's best connected
    text belongs to, so the buckets of a large group share one.
    """
    reach = members.groupBy("copy_key").agg(F.sum("size").alias("reach"))
    large = members.where(F.col("size") > hubs + 1).join(reach, "copy_key")
    large = large.join(classes, F.col("copy_key") == F.col("node"), "left")
    large = written(large.select("copy_key", "bucket", "reach", F.coalesce("component", "copy_key").alias("class")), "large")
    order = F.struct(-F.col("reach"), "copy_key")
    best = large.groupBy("class").agg(F.min_by("copy_key", order).alias("hub")).withColumnRenamed("class", "hub_class")
    several = large.groupBy("bucket").agg(F.min("class").alias("x"), F.max("class").alias("y"), F.min_by("class", order).alias("hub_class"))
    met = large.join(several.where("x != y"), "bucket").select("copy_key", "class", "hub_class").distinct()
    return met.join(best, "hub_class").select("copy_key", "class", "hub", "hub_class")


def unsettled_marks(texts: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(hub, mark, copy_key, class, size, apart, shared, far, near_side)``: what sets a text apart from its hub, as far as needed.

    Let D be the shingles that either a text or its hub has alone: ``apart`` of
    them, of which other texts of the hub have ``shared`` in their D too.  Two texts
    differ by what only one of their D holds, so similar ones share much of D.  Those
    both similar to the hub are in its class already.  If one is ``far`` from it,
    the other shares more than half of its own D with that one.  With all D in one
    order, the first shared shingle then stands early in both: only the
    beginnings are returned, and ``near_side`` marks the shorter one that suffices
    for the partner of a far text.  Rare shingles come first, so that few texts meet.
    """
    hubs = sets.select(F.col("copy_key").alias("hub"), F.col("shingles").alias("known"))
    texts = texts.join(sets, "copy_key").join(hubs, "hub").select(
        "hub", "copy_key", "class", F.size("shingles").alias("size"), F.size("known").alias("hub_size"),
        F.array_except("shingles", "known").alias("added"), F.array_except("known", "shingles").alias("missing"),
    )
    texts = written(texts, "apart")
    held = texts.select("hub", "copy_key", F.explode(F.concat("added", "missing")).alias("mark")).groupBy("hub", "mark")
    held = held.agg(F.count("*").alias("n"), F.min("copy_key").alias("copy_key"))
    own = held.where("n = 1").groupBy("hub", "copy_key").agg(F.count("*").alias("own"))
    # Shingles that an eighth of a hub's texts have in D are at most eight times as many as the mean D has.
    common = held.join(texts.groupBy("hub").agg(F.count("*").alias("texts")), "hub").where("n > 1 and n * 8 > texts")
    common = common.groupBy("hub").agg(F.array_sort(F.collect_list(F.struct("n", "mark"))).alias("common"))
    texts = texts.join(own, ["hub", "copy_key"], "left").join(common, "hub", "left")
    common = F.coalesce(F.col("common.mark"), F.expr("cast(array() as array<bigint>)"))
    marks = F.concat("added", "missing")
    rare_first = F.concat(F.array_sort(F.array_except("added", common)), F.array_sort(F.array_except("missing", common)), F.array_intersect(common, marks))
    in_both = F.col("size") - F.size("added")
    apart = F.size("added") + F.size("missing")
    # Similar sets of a and b elements differ by at most (a + b) * (1 - s) / (1 + s), and b is at most a / s.
    least = F.greatest(F.lit(1), F.ceil(apart - F.col("size") * ((1 - similarity) / similarity) - 1e-6))
    half = F.floor((apart + (F.col("hub_size") - F.col("size")) * ((1 - similarity) / (1 + similarity))) / 2) + 1
    texts = texts.select(
        "hub", "copy_key", "class", "size", apart.alias("apart"), (apart - F.coalesce("own", F.lit(0))).alias("shared"),
        (in_both < similarity * (F.col("size") + F.col("hub_size") - in_both)).alias("far"),
        least.alias("least"), F.greatest(least, half).alias("least_near"), rare_first.alias("marks"),
    ).where("shared >= if(far, least, least_near)")
    length = F.col("apart") + 1 - F.when(F.col("far"), F.col("least")).otherwise(F.col("least_near"))
    marks = texts.select("*", F.posexplode(F.slice("marks", F.lit(1), length.cast("int"))).alias("place", "mark"))
    near_side = (F.col("place") <= F.col("apart") - F.col("least_near")).alias("near_side")
    return marks.select("hub", "mark", "copy_key", "class", "size", "apart", "shared", "far", near_side)


def unsettled_pairs(
    members: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float = SIMILARITY, hubs: int = HUBS
) -> DataFrame:
    """Distinct pairs ``(a, b)`` that meet in a large bucket, are not in one class yet and may be similar.

    Texts are compared only if they were changed alike, so neither many loners nor a
    few strangers in a large group make many pairs.
    """
    texts = written(unsettled_texts(members, classes, hubs), "unsettled-texts")
    marks = written(unsettled_marks(texts, sets, similarity), "marks")
    several = marks.groupBy("hub", "mark").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x != y")
    marks = written(marks.join(several, ["hub", "mark"], "left_semi"), "shared-marks")
    partner = marks.where("near_side").select("hub", "mark", *(F.col(c).alias(f"{c}_b") for c in ("copy_key", "class", "size", "apart", "shared")))
    alike = F.least("size", "size_b") >= similarity * F.greatest("size", "size_b")
    differ = (F.col("size") + F.col("size_b")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    enough = 2 * F.least("shared", "shared_b") >= F.col("apart") + F.col("apart_b") - differ
    pairs = marks.where("far").join(partner, ["hub", "mark"]).where((F.col("class") != F.col("class_b")) & alike & enough)
    pairs = pairs.select(F.least("copy_key", "copy_key_b").alias("a"), F.greatest("copy_key", "copy_key_b").alias("b"))
    # A text may be similar to the hub of a bucket that it was not in.
    hub = texts.where("class != hub_class").select(F.least("copy_key", "hub").alias("a"), F.greatest("copy_key", "hub").alias("b"))
    return pairs.union(hub).distinct()


def text_classes(members: DataFrame, pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(node, component, links)`` of every text similar to another one of its buckets."""
    links = written(similar_pairs(pairs, sets, similarity), "similar")
    classes = connected_components(links)
    more = written(similar_pairs(unsettled_pairs(members, classes, sets, similarity), sets, similarity), "similar")
    if not more.isEmpty():
        links = links.union(more).distinct()
        classes = connected_components(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    return written(classes.join(degree, "node"), "classes")


def shingle_sets(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(copy_key, shingles)`` of ``(copy_key, text)`` rows."""

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, owner = distinct_in_owner(*shingles_of(words_of(*text_bytes(batch.column("text"))), size))
        values = lists(shingles.view(np.int64), owner, batch.num_rows, pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("copy_key"), values], names=["copy_key", "shingles"])

    key_type = docs.schema["copy_key"].dataType.simpleString()
    return docs.select("copy_key", "text").mapInArrow(by_slice("text", sets), f"copy_key {key_type}, shingles array<bigint>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose shingle sets have an exact Jaccard similarity of at least ``similarity``."""
    a = sets.select(F.col("copy_key").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("copy_key").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    smaller, larger = F.least(F.size("x"), F.size("y")), F.greatest(F.size("x"), F.size("y"))
    return (
        pairs.join(a, "a")
        .join(b, "b")
        .where(smaller >= similarity * larger)
        .withColumn("shared", shared)
        .where(F.col("shared") >= similarity * (F.size("x") + F.size("y") - F.col("shared")))
        .select("a", "b")
    )


def duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per input row: ``(id_column, group_id, links, kept)``.

    Documents with equal texts, and those joined by a chain of pairs with a
    shingle similarity of at least ``similarity``, form a group, named by its
    least id.  ``links`` counts the different texts that a document's text was
    found similar to.  ``kept`` marks the document with the least id.  Rows with a
    null id take part and are kept only in groups without any id, whose group_id
    is null.  Empty and null texts are copies of each other.  Other columns of
    ``docs`` are ignored.
    """
    sketched = written(sketches(docs, id_column, text_column), "sketches")
    members = bucket_members(sketched)
    pairs = written(candidate_pairs(members), "pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("copy_key")).distinct()
    firsts = written(sketched.groupBy("copy_key").agg(F.min("id").alias("first")), "texts")
    holders = firsts.join(needed, "copy_key")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.join(holders, F.col("id").eqNullSafe(F.col("first"))).select("copy_key", "text")
    texts = texts.where(F.unhex(F.md5("text")) == F.col("copy_key"))
    sets = written(shingle_sets(texts).dropDuplicates(["copy_key"]), "shingles")
    classes = text_classes(members, pairs, sets, similarity)
    # Groups are settled between texts, so the rows of a text with many copies meet them in one join.
    groups = firsts.join(classes, F.col("copy_key") == F.col("node"), "left")
    groups = groups.select("copy_key", "first", F.coalesce("component", "copy_key").alias("class"), F.coalesce("links", F.lit(0)).alias("links"))
    least = groups.groupBy("class").agg(F.min("first").alias("group_id"))
    groups = written(groups.join(least, "class").select("copy_key", "group_id", "links"), "groups")
    return sketched.select("id", "copy_key").join(groups, "copy_key").select(
        F.col("id").alias(id_column),
        "group_id",
        F.col("links").cast("bigint").alias("links"),
        F.col("id").eqNullSafe(F.col("group_id")).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group.

    Rows repeated under one id stay once; rows with a null id cannot be told apart and all stay.
    """
    named = docs.where(F.col(id_column).isNotNull())
    keep = duplicate_groups(named, id_column, text_column).where("kept").select(id_column)
    kept = named.join(keep, id_column, "left_semi").dropDuplicates([id_column])
    return kept.unionAll(docs.where(F.col(id_column).isNull()))
