"""A trie of conversations: which openings are shared, by how many, and what sharing them saves.

Nodes are sequences of turns.  The trie is kept compacted as a z-fast trie: a run
of nodes without a branch is one edge, stored in a hash table under the depth in
its range that is divisible by the largest power of two.  A conversation finds
the edge where it leaves the trie by a binary search over depths that tries
those numbers first, so it makes as many lookups as its length has binary digits.

Conversations are inserted in batches.  Those that leave the trie with the same
next turn elect one of them, whose remaining turns become new edges; the others
leave the trie further down and elect again.  Elections are random, so the
number of rounds grows with the logarithm of a batch.  The new edges of one
conversation form its limb, and everything that hangs below a node is a sum over
the places where conversations leave limbs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.llm.storage import written

BATCHES = 2
# Ids joined into one piece of text before a digest reads them in order.
ID_BLOCK_BITS = 13

# The depth in ``lo + 1 .. hi`` that is divisible by the largest power of two.
_FATTEST = "(({hi}) & shiftleft(-1, cast(length(bin(({lo}) ^ ({hi}))) as int) - 1))"
_PLACE = "struct<limb: bigint, depth: int>"


def turn_keys(turns: DataFrame) -> DataFrame:
    """``(conv, depth, key, n_bytes)``: ``key`` stands for all turns of the conversation up to ``depth``."""
    digest = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    rows = turns.select("conv", "turn", digest.alias("digest"), F.octet_length("text").alias("n_bytes"))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "digest")
    rows = rows.withColumn("depth", F.row_number().over(order))
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    halves = (F.xxhash64("depth", "digest"), F.xxhash64("digest", "depth"))
    key = F.struct(*(F.bit_xor(h).over(so_far).alias(f"h{i}") for i, h in enumerate(halves)))
    return rows.select("conv", "depth", key.alias("key"), F.col("n_bytes").cast("bigint").alias("n_bytes"))


def _sequences(keys: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct sequences ``(conv, length, keys, copies)``, named by their least conversation, and ``(conv, other)`` of all."""
    whole = keys.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("depth", "key"))).alias("k"))
    whole = conversations.join(whole, "conv", "left").select("conv", F.coalesce("k.key", F.array()).alias("keys"))
    whole = whole.withColumn("last", F.try_element_at("keys", F.lit(-1))).withColumn("length", F.size("keys"))
    whole = written(whole, "conversation-keys")
    names = written(whole.groupBy("last", "length").agg(F.min("conv").alias("name"), F.count("*").alias("copies")), "conversation-names")
    sequences = whole.join(names, F.col("conv") == F.col("name")).select("conv", names["length"], "keys", "copies")
    same = whole["last"].eqNullSafe(names["last"]) & (whole["length"] == names["length"])
    members = whole.join(names, same).select("conv", F.col("name"))
    return sequences, members


def _shared(a: str, b: str, first: str) -> Column:
    """The number of leading elements that array ``a`` from index ``first`` on has in common with ``b``."""
    end = f"least(size({a}) - {first} + 1, size({b}))"
    return F.expr(f"size(filter(sequence(0, {end}), i -> i > 0 and get({a}, i + {first} - 2) = get({b}, i - 1)))")


def _edges(limbs: DataFrame) -> DataFrame:
    """The compacted trie: one row per edge, with the key it is stored under and the key of its first node."""
    cuts = limbs.where("parent.limb is not null").select("parent.limb", F.col("parent.depth").alias("end"))
    cuts = cuts.union(limbs.select("conv", "length")).distinct()
    rows = cuts.join(limbs, F.col("limb") == F.col("conv"))
    before = F.lag("end").over(Window.partitionBy("limb").orderBy("end"))
    rows = rows.withColumn("start", F.coalesce(before, "parent.depth"))
    return rows.select(
        F.expr(f"keys[{_FATTEST.format(lo='start', hi='end')} - 1]").alias("handle"),
        F.expr("keys[start]").alias("first"),
        F.struct("limb", "start", "end", F.expr("slice(keys, start + 1, end - start)").alias("keys"), "trail").alias("edge"),
    )


def _located(batch: DataFrame, edges: DataFrame, longest: int) -> DataFrame:
    """``batch`` with the place where each sequence leaves the trie, found by fat binary search."""
    found = batch.withColumns({"lo": F.lit(0), "hi": F.col("length"), "edge": F.lit(None).cast(edges.schema["edge"].dataType)})
    handles = edges.select("handle", F.col("edge").alias("hit"))
    for _ in range(longest.bit_length()):
        found = found.withColumn("probe", F.expr(f"case when lo < hi then {_FATTEST.format(lo='lo', hi='hi')} end"))
        found = found.join(handles, F.expr("get(keys, probe - 1)") == F.col("handle"), "left").select(
            *batch.columns,
            F.expr("case when hit is null then lo else least(hit.end, hi) end").alias("lo"),
            F.expr("case when hit is null and probe is not null then probe - 1 else hi end").alias("hi"),
            F.coalesce("hit", "edge").alias("edge"),
        )

    def left_at(edge: str) -> Column:
        return F.col(f"{edge}.start") + _shared("keys", f"{edge}.keys", f"({edge}.start + 1)")

    found = found.withColumn("depth", F.when(F.col("edge").isNull(), 0).otherwise(left_at("edge")))
    # The last turns may reach into one more edge, but not as far as its handle.
    whole = "edge is null or depth = edge.end"
    openings = edges.select("first", F.col("edge").alias("next"))
    found = found.join(openings, F.expr(f"case when {whole} then get(keys, depth) end") == F.col("first"), "left")
    found = found.withColumn("depth", F.when(F.col("next").isNull(), F.col("depth")).otherwise(left_at("next")))
    edge = F.coalesce("next", "edge")
    return found.select(
        "conv", "length", "keys", "copies",
        F.struct(edge["limb"].alias("limb"), F.col("depth").cast("int").alias("depth")).alias("parent"),
        F.coalesce(edge["trail"], F.array().cast(f"array<{_PLACE}>")).alias("trail"),
    )


def _inserted(pending: DataFrame) -> list[DataFrame]:
    """Elect limbs until every sequence has one or ends inside another's.

    ``parent`` is the place where a sequence leaves the trie, ``trail`` those where the limbs above leave theirs.
    """
    rounds = []
    while True:
        pending = pending.withColumn("next", F.expr("get(keys, parent.depth)"))
        elected = pending.where("next is not null").groupBy(F.col("next").alias("voted"))
        elected = elected.agg(F.min_by(F.struct("conv", "keys"), F.struct(F.xxhash64("conv"), "conv")).alias("chosen"))
        voted = pending.join(elected, F.col("next") == F.col("voted"), "left")
        state = F.when(F.col("next").isNull(), "ended").when(F.col("conv") == F.col("chosen.conv"), "limb").otherwise("moved")
        placed = voted.withColumn("trail", F.expr("case when parent.limb is null then trail else array_append(trail, parent) end"))
        further = F.struct(F.col("chosen.conv").alias("limb"), _shared("keys", "chosen.keys", "1").alias("depth"))
        placed = placed.withColumn("state", state).select(
            "conv", "length", "keys", "copies", F.when(F.col("state") == "moved", further).otherwise(F.col("parent")).alias("parent"), "trail", "state"
        )
        placed = written(placed, "trie-round")
        rounds.append(placed.where("state != 'moved'"))
        pending = placed.where("state = 'moved'").drop("state")
        if pending.isEmpty():
            return rounds


def _id_digests(members: DataFrame) -> DataFrame:
    """``(name, digest)``: SHA-256 of the comma-joined ids of each sequence's conversations, in ascending order."""
    ids = F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",")
    blocks = members.groupBy("name", F.shiftright("conv", ID_BLOCK_BITS).alias("block")).agg(ids.alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, None
        for batch in batches:
            done = []
            for n, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
                if n != name:
                    if digest:
                        done.append((name, digest.hexdigest()))
                    name, digest = n, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["name", "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], ["name", "digest"])

    # One pass in order holds one block at a time, however many conversations are equal.
    ordered = blocks.repartition("name").sortWithinPartitions("name", "block").select("name", "ids")
    return ordered.mapInArrow(digests, "name bigint, digest string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, batches: int = BATCHES) -> DataFrame:
    """One row per distinct opening: every sequence of first turns of some conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name conversations without any turn.  Turns are ordered by ``turn``, null
    first, equal numbers by a digest of role and text.  A null role or text counts
    as an empty one, rows without ``conv_id`` are ignored, other columns too, and
    without conversations there are no nodes.

    ``conv_id`` is the least conversation that opens with the node's turns and
    ``n_convs`` their number, ``depth`` the number of turns, ``parent_conv_id`` the
    parent's ``conv_id``.  ``n_leaves`` counts the childless nodes at or below the
    node, and ``saved_tokens`` adds up, at or below it, the bytes of each node's last
    text for every conversation but one.  ``ends_sha256`` is the digest of the ids of
    the conversations that end there.  Texts are only read; a conversation's keys,
    16 bytes a turn, travel in one row.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    keys = written(turn_keys(rows), "turn-keys")
    named = keys.select("conv")
    if conversations is not None:
        named = named.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    sequences, members = _sequences(keys, named.distinct())
    sequences = written(sequences, "conversation-sequences")
    longest = sequences.agg(F.max("length")).first()[0]
    root = F.struct(F.lit(None).cast("bigint").alias("limb"), F.lit(0).alias("depth"))
    rounds: list[DataFrame] = []
    for k in range(batches):
        batch = sequences.where(F.pmod(F.xxhash64("conv", F.lit("batch")), F.lit(batches)) == k)
        if rounds:
            limbs = reduce(DataFrame.unionByName, rounds).where("state = 'limb'")
            pending = _located(batch, written(_edges(limbs), "trie-edges"), longest or 0)
        else:
            pending = batch.withColumns({"parent": root, "trail": F.array().cast(f"array<{_PLACE}>")})
        rounds += _inserted(pending)
    placed = reduce(DataFrame.unionByName, rounds).drop("keys")
    return _expanded(placed, keys, _id_digests(members))


def _expanded(placed: DataFrame, keys: DataFrame, digests: DataFrame) -> DataFrame:
    """Every node of the trie, from the places of its sequences."""
    limbs = placed.where("state = 'limb'")
    children = limbs.groupBy(F.col("parent.limb").alias("limb"), F.col("parent.depth").alias("depth"))
    children = written(children.agg(F.count("*").alias("branches")), "trie-branches")
    end = F.when(F.col("state") == "limb", F.struct(F.col("conv").alias("limb"), F.col("length").alias("depth"))).otherwise(F.col("parent"))
    placed = placed.withColumn("end", end).join(digests, F.col("conv") == F.col("name"))
    tips = children.select(F.struct("limb", "depth").alias("tip"))
    placed = placed.join(tips, F.col("end") == F.col("tip"), "left")
    leaf = ((F.col("state") == "limb") & F.col("tip").isNull()).cast("bigint")
    placed = written(placed.select("conv", "copies", "state", "parent", "trail", "end", "digest", "length", leaf.alias("leaf")), "trie-places")

    # Every sequence passes all nodes of the limbs on its way, down to where it leaves them.
    way = F.when(F.col("state") == "limb", F.array_append("trail", F.col("end"))).otherwise(F.col("trail"))
    passing = placed.select("conv", "copies", "leaf", F.inline(way)).groupBy("limb", "depth")
    passing = passing.agg(F.sum("copies").alias("copies"), F.min("conv").alias("least"), F.sum("leaf").alias("leaves"))
    ends = placed.select("end.limb", "end.depth", "digest")
    limbs = placed.where("state = 'limb'").select(F.col("conv").alias("limb"), "parent", "length", "trail")
    nodes = keys.join(limbs, (F.col("conv") == F.col("limb")) & (keys["depth"] > F.col("parent.depth")))
    nodes = nodes.select("limb", keys["depth"], "n_bytes", "parent", "length")
    nodes = nodes.join(passing, ["limb", "depth"], "left").join(children, ["limb", "depth"], "left").join(ends, ["limb", "depth"], "left")
    below = Window.partitionBy("limb").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.select(
        "limb", "depth", "parent", "digest",
        F.min("least").over(below).alias("conv_id"),
        F.sum("copies").over(below).alias("n_convs"),
        F.sum("leaves").over(below).alias("n_leaves"),
        (F.coalesce("branches", F.lit(0)) + (F.col("depth") < F.col("length")).cast("bigint")).alias("n_children"),
        "n_bytes",
    )
    nodes = written(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes")), "trie-nodes")

    limb_saves = nodes.groupBy("limb").agg(F.sum("saved").alias("limb_saves"))
    lower = limbs.join(limb_saves, "limb").select("limb_saves", F.inline("trail")).groupBy("limb", "depth")
    nodes = nodes.join(lower.agg(F.sum("limb_saves").alias("lower")), ["limb", "depth"], "left")
    saved = F.sum(F.col("saved") + F.coalesce("lower", F.lit(0))).over(below)
    above = F.lag("conv_id").over(Window.partitionBy("limb").orderBy("depth"))
    nodes = nodes.withColumn("saved_tokens", saved).withColumn("above", above)

    roots = placed.agg(
        F.min("conv").alias("conv_id"), F.sum("copies").alias("n_convs"), F.greatest(F.sum("leaf"), F.lit(1)).alias("n_leaves"),
        F.count_if((F.col("state") == "limb") & F.col("parent.limb").isNull()).alias("n_children"),
        F.coalesce(F.max(F.when(F.col("length") == 0, F.col("digest"))), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    ).where("n_convs > 0")
    total = limb_saves.agg(F.coalesce(F.sum("limb_saves"), F.lit(0)).alias("saved_tokens"))
    parents = nodes.select(F.col("limb").alias("l"), F.col("depth").alias("d"), F.col("conv_id").alias("branch_of"))
    joined = nodes.join(parents, F.col("above").isNull() & (F.col("parent.limb") == F.col("l")) & (F.col("parent.depth") == F.col("d")), "left")
    top = roots.select(F.col("conv_id").alias("top"))
    numbers = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    found = joined.join(F.broadcast(top)).select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), F.coalesce("above", "branch_of", "top").alias("parent_conv_id"),
        *numbers, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    roots = roots.join(F.broadcast(total)).select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"), *numbers, "ends_sha256"
    )
    return found.unionByName(roots)
