"""The trie of conversations against one built turn by turn; all conversations here are made up for the tests."""

import hashlib
import random

import pytest

from formline.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, keys string"


def nodes_of(conversations):
    members, children = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def trie_rows(spark, conversations, **options):
    # ``depth`` and ``keys`` are extra columns whose names the trie uses.
    rows = [(c, i * 2, *turn, 0, "") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA), named, **options).collect()), key=str)


@pytest.mark.parametrize("batches", [1, 3])
def test_trie_equals_one_built_turn_by_turn(spark, batches):
    pick = random.Random(batches)
    turn = [("user", "é"), ("user", "yes"), ("assistant", "yes"), ("assistant", "")]
    found = {k: [pick.choice(turn[: pick.randint(1, 4)]) for _ in range(pick.choice([0, 1, 3, 7, 19]))] for k in range(400)}
    found |= {k: found[0] + [turn[1]] * 40 for k in range(20_000, 20_040)}  # copies whose ids lie in several blocks
    found |= {k: [turn[1]] * k for k in range(1000, 1100)}
    assert trie_rows(spark, found, batches=batches) == nodes_of(found)


def test_missing_values_ties_and_no_conversations(spark):
    rows = [(1, None, "user", None), (1, 3, None, "b"), (2, 0, "user", ""), (2, 1, "", "b"), (None, 0, "user", "x")]
    rows += [(3, 1, "a", "x"), (3, 1, "b", "y"), (4, 1, "b", "y"), (4, 1, "a", "x")]
    table = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    found = {(r.conv_id, r.depth): r.n_convs for r in conversation_trie(table).collect()}
    assert found == {(1, 0): 4, (1, 1): 2, (1, 2): 2, (3, 1): 2, (3, 2): 2}
    assert conversation_trie(table.limit(0)).count() == 0
