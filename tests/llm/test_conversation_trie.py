"""The conversation tree against one built from all beginnings, with components small enough to be split."""

from __future__ import annotations

import hashlib
import random

import pytest

from stockrecon.llm import conversation_trie


def brute_force(turns, more=()):
    convs = {c: [] for c in more if c is not None}
    for c, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        convs.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, said in convs.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaf = lambda m: not any(len(k) == len(m) + 1 and k[:-1] == m for k in below)
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(k) == len(node) + 1 and k[:-1] == node for k in below),
                     sum(map(leaf, below)), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


# Made-up conversations: few distinct turns, so that beginnings are shared; one is long and one text common.
rng = random.Random(4)
TURNS = [(c, t, rng.choice(["user", None]), rng.choice(["a", "été", "", None])) for c in range(40) for t in range(rng.randint(1, 5))]
TURNS += [(c, t, "user", "same") for c in range(40, 60) for t in range(3)] + [(-7, t, "user", "a" * (t % 3)) for t in range(60)]
TURNS += [(3, None, "x", "first"), (3, None, "x", "first"), (None, 1, "user", "nowhere")]


@pytest.mark.parametrize("most_nodes", [4, 20_000])
def test_equals_brute_force(spark, monkeypatch, most_nodes):
    monkeypatch.setattr(conversation_trie, "COMPONENT_NODES", most_nodes)
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    more = spark.createDataFrame([(100,), (3,), (None,)], "conv_id long")
    got = conversation_trie.prefix_tree(df, more).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(TURNS, [100, 3])


def test_no_conversations(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_tree(df).count() == 0
