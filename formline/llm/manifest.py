"""Merkle manifest of a dataset: one digest that vouches for every row, with a proof for each.

A group's rows are leaves in ascending order of id, and every 16 neighbours
become one parent until a single node is left.  A leaf's place is found by
rank, without sorting the rows: each group keeps a bitmap of its ids, of which
only words with a set bit are stored, and a directory with the number of rows
before each word.  A rank is a directory entry plus the set bits below an id in
its word.  Places then key every later step, so a group of any size is spread
over all tasks at every level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.llm.storage import new_folder, written
from formline.operators.ranking import global_positions
from formline.sources.store import TableStore

FAN_OUT_BITS = 4  # 16 children
WORD_BITS = 6  # ids of a bitmap word
# A directory level orders at most 2**12 entries of a group in one task.
DIRECTORY_BITS = 12


def row_digest(*columns: str) -> Column:
    """SHA-256 of the columns: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _rows_before(counts: DataFrame, span: int) -> DataFrame:
    """``(group, word, before)`` from ``(group, word, n)``: rows of the group in earlier words.

    ``span`` bounds the distance between two words.  Words are summed in blocks,
    and blocks in larger blocks, so no group is ordered in one task.
    """
    earlier = Window.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    if span < 1 << DIRECTORY_BITS:
        total = F.sum("n").over(earlier.partitionBy("group"))
        return counts.select("group", "word", F.coalesce(total, F.lit(0)).alias("before"))
    block = F.shiftright("word", DIRECTORY_BITS)
    blocks = counts.groupBy("group", block.alias("word")).agg(F.sum("n").alias("n"))
    blocks = _rows_before(blocks, (span >> DIRECTORY_BITS) + 1).select(
        F.col("group").alias("block_group"), F.col("word").alias("block"), F.col("before").alias("block_before")
    )
    inside = F.sum("n").over(earlier.partitionBy("group", "block"))
    counts = counts.withColumn("block", block).withColumn("inside", F.coalesce(inside, F.lit(0)))
    joined = counts.alias("c").join(
        blocks, F.col("group").eqNullSafe(F.col("block_group")) & F.col("c.block").eqNullSafe(blocks["block"])
    )
    return joined.select("group", "word", (F.col("inside") + F.col("block_before")).alias("before"))


def with_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``place``, the number of rows of its ``group`` before it in order of ``id``.

    Null ids come first.  Rows that share an id are ordered by ``digest``, equal ones arbitrarily.
    """
    leaves = leaves.withColumn("word", F.shiftright("id", WORD_BITS))
    bit = F.col("id").bitwiseAND((1 << WORD_BITS) - 1).cast("int")
    words = leaves.groupBy("group", "word").agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(id & {(1 << WORD_BITS) - 1} as int))")).alias("mask"), F.count("*").alias("n")
    )
    words = written(words, "manifest-bitmaps")
    low, high = words.agg(F.min("word"), F.max("word")).first()
    before = _rows_before(words, (high or 0) - (low or 0)).withColumnsRenamed({"group": "g", "word": "w"})
    directory = words.join(before, F.col("group").eqNullSafe(F.col("g")) & F.col("word").eqNullSafe(F.col("w")))
    # A word with more rows than set bits holds repeated ids, whose rows are told apart by their digests.
    repeated = F.coalesce(F.col("n") > F.bit_count("mask"), F.lit(True))
    directory = directory.select("g", "w", "mask", "before", repeated.alias("repeated"))
    placed = leaves.join(directory, F.col("group").eqNullSafe(F.col("g")) & F.col("word").eqNullSafe(F.col("w")))
    below = F.bit_count(F.col("mask").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit))))
    single = placed.where("not repeated").withColumn("place", F.col("before") + below)
    order = Window.partitionBy("group", "word").orderBy("id", "digest")
    several = placed.where("repeated").withColumn("place", F.col("before") + F.row_number().over(order) - 1)
    return single.unionByName(several).drop("g", "w", "word", "mask", "before", "repeated")


def _climbed(nodes: DataFrame, size: int) -> DataFrame:
    """``nodes`` with their ``run``, ``top``, the digest of their tree's last node, and ``siblings`` on the way there.

    ``nodes`` has ``tree``, ``place``, ``size`` (the nodes of the tree), ``digest``
    and ``carried``; ``size`` bounds the largest tree.
    """
    if size <= 1:
        none = F.array().cast("array<struct<left: string, right: string>>")
        return nodes.select("tree", F.lit(0).cast("bigint").alias("run"), "carried", F.col("digest").alias("top"), none.alias("siblings"))
    slots = F.array_sort(F.collect_list(F.struct((F.col("place") % (1 << FAN_OUT_BITS)).alias("slot"), "digest", "carried")))
    runs = nodes.groupBy("tree", F.shiftright("place", FAN_OUT_BITS).alias("run"), "size").agg(slots.alias("slots"))
    runs = written(runs, "manifest-runs")
    digests = F.array_join("slots.digest", "")
    parents = runs.select(
        "tree",
        F.col("run").alias("place"),
        F.shiftright(F.col("size") + (1 << FAN_OUT_BITS) - 1, FAN_OUT_BITS).alias("size"),
        F.when(F.col("size") == 1, digests).otherwise(F.sha2(digests, 256)).alias("digest"),
        F.struct(F.col("run").alias("parent")).alias("carried"),
    )
    above = _climbed(parents, (size + (1 << FAN_OUT_BITS) - 1) >> FAN_OUT_BITS)
    above = above.select(F.col("tree").alias("t"), F.col("carried.parent").alias("r"), "top", F.col("siblings").alias("higher"))
    joined = runs.join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.col("run") == F.col("r")))
    joined = joined.select("tree", "run", "size", "top", "higher", digests.alias("run_digests"), F.inline("slots"))
    length = F.length("digest")
    here = F.struct(
        F.substring("run_digests", F.lit(1), F.col("slot").cast("int") * length).alias("left"),
        F.substring("run_digests", (F.col("slot").cast("int") + 1) * length + 1, F.length("run_digests")).alias("right"),
    )
    siblings = F.when(F.col("size") == 1, F.col("higher")).otherwise(F.concat(F.array(here), "higher"))
    return joined.select("tree", "run", "carried", "top", siblings.alias("siblings"))


def merkle_manifest(rows: DataFrame, group_column: str, id_column: str, digest_column: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``siblings``.

    ``subroot`` is the last node of the row's group; the subroots, in order of
    their groups' names (null first, then by UTF-8 bytes), form one more tree that
    ends in ``root``.  ``siblings`` lists, from the leaf upwards, the digests to
    the ``left`` and to the ``right`` of the path, each joined into one string;
    :func:`folded` turns them and a leaf into a root.  A run of one node has
    two empty strings, a level that a tree doesn't need has no entry.

    Other columns are kept and travel with the leaf, so long ones should be
    dropped before; columns named like the three new ones are replaced.  Null groups and null ids are
    ordinary values, repeated rows are leaves of their own, and an
    empty table gives an empty result.
    """
    spark = rows.sparkSession
    kept = [rows[c] for c in rows.columns if c not in ("subroot", "root", "siblings")]
    leaves = rows.select(
        F.col(group_column).alias("group"), F.col(id_column).cast("bigint").alias("id"),
        F.col(digest_column).alias("digest"), F.struct(*kept).alias("carried"),
    )
    leaves = written(leaves, "manifest-leaves")
    sizes = written(leaves.groupBy("group").agg(F.count("*").alias("size")), "manifest-groups")
    largest, groups = sizes.agg(F.max("size"), F.count("*")).first()
    sizes = sizes.withColumnRenamed("group", "tree")
    placed = with_places(leaves).withColumnRenamed("group", "tree")
    placed = placed.join(sizes.withColumnRenamed("tree", "t"), F.col("tree").eqNullSafe(F.col("t"))).drop("t")
    lower = _climbed(placed, largest or 0)
    store = TableStore(spark, new_folder(sizes, "manifest-order"))
    order = global_positions(sizes, "tree", store, "groups").withColumnsRenamed({"tree": "t", "size": "s"})
    # All rows of a tree have its top, so those of its first run suffice.
    tops = lower.where("run = 0").groupBy("tree").agg(F.min("top").alias("digest")).join(order, F.col("tree").eqNullSafe(F.col("t")))
    tops = tops.select(
        F.lit(0).alias("tree"), (F.col("position") - 1).cast("bigint").alias("place"), F.lit(groups).cast("bigint").alias("size"),
        "digest", F.struct(F.col("tree").alias("name")).alias("carried"),
    )
    upper = _climbed(tops, groups).select(F.col("carried.name").alias("t"), F.col("top").alias("root"), F.col("siblings").alias("higher"))
    proven = lower.join(upper, F.col("tree").eqNullSafe(F.col("t")))
    return proven.select(
        "carried.*", F.col("top").alias("subroot"), "root", F.concat("siblings", "higher").alias("siblings")
    )


def folded(digest: Column, siblings: Column) -> Column:
    """The root that a leaf's ``digest`` leads to along ``siblings``."""
    return F.aggregate(siblings, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_text(siblings: Column) -> Column:
    """All sibling digests from the leaf upwards, left to right, as one string."""
    return F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), "")
