"""The manifest against a tree built with hashlib; all rows here are made up for the tests."""

import hashlib

from formline.llm.manifest import folded, merkle_manifest, proof_text, row_digest
from pyspark.sql import functions as F


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The last node above ``leaves`` and, for each, the others of its runs from below."""
    proofs, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, k in enumerate(places):
            run = nodes[k // 16 * 16 : k // 16 * 16 + 16]
            proofs[i] += run[: k % 16] + run[k % 16 + 1 :]
            places[i] = k // 16
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for group, key, digest in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, digest))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([d for *_, d in sorted(groups[g])]) for g in names}
    root, upper = tree([trees[g][0] for g in names])
    found = []
    for g, above in zip(names, upper):
        for (named, key, digest), proof in zip(sorted(groups[g]), trees[g][1]):
            found.append((g, key if named else None, digest, trees[g][0], root, "".join(proof + above)))
    return sorted(found, key=str)


def manifest_rows(spark, rows):
    # ``place`` and ``root`` are extra columns whose names the manifest uses.
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], "word string, id long, digest string, place int, root string")
    proven = merkle_manifest(table.repartition(3), "word", "id", "digest")
    assert proven.columns == ["word", "id", "digest", "place", "subroot", "root", "siblings"]
    assert proven.where(folded(F.col("digest"), F.col("siblings")) != F.col("root")).count() == 0
    assert proven.where(folded(F.lit(sha("other")), F.col("siblings")) == F.col("root")).count() == 0
    proven = proven.select("word", "id", "digest", "subroot", "root", proof_text(F.col("siblings")))
    return sorted((tuple(r) for r in proven.collect()), key=str)


def test_manifest_equals_hashed_tree(spark):
    rows = [("large", i * 3, sha(str(i))) for i in range(600)]
    rows += [("Ä", i, sha("b", str(i))) for i in range(17)] + [("z", 5, sha("single"))]
    rows += [(None, i, sha("n", str(i))) for i in (-70, -64, -1, 0, 63, 64)]
    rows += [("sparse", i, sha("s", str(i))) for i in (-(2**63), -5, 2**31, 2**62, 2**63 - 1)]
    assert manifest_rows(spark, rows) == expected(rows)


def test_repeated_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [("a", i, sha(str(i))) for i in range(40)]
    rows += [("a", 7, sha("other version")), ("a", 7, sha("7")), ("a", None, sha("x")), ("a", None, sha("y"))]
    assert manifest_rows(spark, rows) == expected(rows)


def test_a_single_row_is_its_own_root_and_no_rows_give_none(spark):
    assert manifest_rows(spark, [("a", 1, sha("1"))]) == [("a", 1, sha("1"), sha("1"), sha("1"), "")]
    assert manifest_rows(spark, []) == []


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(12, None, "é-", "")], "a long, b string, c string, d string")
    assert row.select(row_digest("a", "b", "c", "d")).first()[0] == sha("2:12", "-", "3:é-", "0:")
