"""Mix documents to target weights along a tree such as domain, language, source.

A token budget runs down the tree in proportion to the weights of siblings.  A
branch that cannot use its share, even when every document is read
``max_epochs`` times, passes the rest to its siblings; only what a whole family
cannot use goes up to the siblings of its parent.  Each leaf then reads its
documents in seeded random order, epoch after epoch, until its budget is spent.
Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formline.llm.storage import written

MAX_EPOCHS = 4
# A leaf's random order is cut into this many stretches; only the one where its budget ends is sorted.
_STRETCH_BITS = 12
UNKNOWN = "unknown"


def token_count(text: Column) -> Column:
    """Words of a text; 0 for a null or empty one."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], budget: Column, max_epochs: int
) -> DataFrame:
    """``leaves`` (the ``levels`` and ``tokens``) with the tokens each may spend.

    ``weights`` maps a path from the root, of any length, to its weight among
    its siblings; other branches weigh 1.  ``budget`` is an aggregate over ``leaves``.
    """
    spark = leaves.sparkSession
    sized = leaves.withColumn("room", F.col("tokens").cast("double") * max_epochs)
    parents = sized.agg(F.least(budget.cast("double"), F.sum("room")).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        known = [(*key, float(weight)) for key, weight in weights.items() if len(key) == depth]
        schema = ", ".join([*(f"`{c}` string" for c in path), "weight double"])
        nodes = sized.groupBy(*path).agg(F.sum("room").alias("room"))
        nodes = nodes.join(F.broadcast(spark.createDataFrame(known, schema)), path, "left")
        nodes = nodes.withColumn("weight", F.coalesce("weight", F.lit(1.0))).where("weight > 0 and room > 0")
        nodes = nodes.join(parents, parent) if parent else nodes.join(F.broadcast(parents))
        # Siblings fill up in the order of room / weight.  The common level, in tokens per unit of weight,
        # is the largest that any of them would set with those before it full.
        family = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), path[-1])
        full = F.coalesce(F.sum("room").over(family.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(family.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("budget") - full) / open_weight)
        level = F.max("level").over(Window.partitionBy(*parent))
        parents = nodes.withColumn("level", level).select(*path, F.least("room", F.col("level") * F.col("weight")).alias("budget"))
    return leaves.join(parents, list(levels))


def mixture(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    budget_tokens: int | None = None,
    seed: int = 0,
    max_epochs: int = MAX_EPOCHS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The selected documents, with ``copies``: how many epochs read each.

    ``levels`` names the tree's levels, from the root, and gives each as a column of
    ``docs``; null counts as ``unknown``.  Without ``budget_tokens`` the mix is as
    large as the corpus.  A leaf never exceeds its budget and stops at the
    first document that would.  Texts without words cost nothing and follow their leaf's
    order.  Rows repeated under one id are selected together.  A branch of
    weight 0 gives nothing.  A column ``copies`` of ``docs`` is replaced.
    """
    names = list(levels)
    inner = {name: f"__level_{k}" for k, name in enumerate(names)}
    leaf = [F.coalesce(c.cast("string"), F.lit(UNKNOWN)).alias(inner[name]) for name, c in levels.items()]
    paths = list(inner.values())

    def order(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch.cast("bigint"), F.col(id_column))

    measured = written(docs.select(id_column, *leaf, token_count(F.col(text_column)).alias("tokens")), "measured")
    leaves = measured.groupBy(*paths).agg(F.sum("tokens").alias("tokens"))
    total = F.sum("tokens") if budget_tokens is None else F.lit(budget_tokens)
    budgets = leaf_budgets(leaves, paths, weights, total, max_epochs).where("tokens > 0")
    budgets = budgets.withColumn("epochs", F.least(F.floor(F.col("budget") / F.col("tokens") + 1e-9), F.lit(max_epochs)))
    rest = F.greatest(F.floor(F.col("budget") - F.col("epochs") * F.col("tokens") + 1e-6), F.lit(0))
    budgets = written(budgets.select(*paths, "epochs", rest.alias("rest")), "budgets")

    placed = measured.join(budgets, paths).withColumn("place", order(F.col("epochs")))
    placed = placed.withColumn("stretch", F.shiftright("place", 64 - _STRETCH_BITS))
    stretches = placed.groupBy(*paths, "stretch", "rest").agg(F.sum("tokens").alias("tokens"))
    along = Window.partitionBy(*paths).orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    stretches = stretches.withColumn("spent", F.sum("tokens").over(along))
    last = stretches.where("spent > rest").groupBy(*paths).agg(
        F.min_by(F.struct("stretch", (F.col("rest") - F.col("spent") + F.col("tokens")).alias("left")), "stretch").alias("last")
    )
    last = last.select(*paths, "last.stretch", "last.left")
    edge = placed.select(*paths, "stretch", "place", "tokens").join(last, [*paths, "stretch"])
    so_far = F.sum("tokens").over(Window.partitionBy(*paths).orderBy("place"))
    cut = edge.withColumn("spent", so_far).where("spent <= left").groupBy(*paths).agg(F.max("place").alias("cut"))
    before = F.shiftleft(F.col("stretch"), 64 - _STRETCH_BITS) - 1
    plan = budgets.join(last, paths, "left").join(cut, paths, "left")
    # Without a last stretch the whole partial epoch fits, which a full epoch has already counted.
    plan = plan.select(*paths, "epochs", F.coalesce("cut", F.when(F.col("stretch") > -(1 << (_STRETCH_BITS - 1)), before)).alias("cut"))
    plan = written(plan.select(*paths, F.col("epochs").alias("__epochs"), F.col("cut").alias("__cut")), "plan")

    chosen = docs.select("*", *leaf).join(plan, paths)
    partial = F.coalesce((order(F.col("__epochs")) <= F.col("__cut")).cast("int"), F.lit(0))
    chosen = chosen.withColumn("copies", (F.col("__epochs") + partial).cast("int")).where("copies > 0")
    fresh = [F.col(inner[name]).alias(name) for name in names if name not in docs.columns]
    return chosen.select(*(c for c in docs.columns if c != "copies"), *fresh, "copies")
