"""Repeat removal against looking up every 50-byte string."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from stockrecon.llm import repeated_substrings as rs


def brute_force(rows):
    first = {}
    key = lambda i: rs.LAST if i is None else i
    for i, t in rows:
        b = (t or "").encode()
        for s in range(len(b) - 49):
            first[b[s:s + 50]] = min(first.get(b[s:s + 50], key(i)), key(i))
    out = []
    for i, t in rows:
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - 49):
            if first[b[s:s + 50]] < key(i):
                gone[s:s + 50] = True
        out.append((key(i), len(b), int(gone.sum()), bytes(np.frombuffer(b, np.uint8)[~gone])))
    return sorted(out)


def made_up_rows():
    rng = random.Random(2)
    word = lambda: rng.choice(["the ", "of ", "été ", "and, ", "ation ", "er\n", "in"])
    text = lambda n: "".join(word() for _ in range(n))
    shared = [text(rng.randrange(12, 40)) for _ in range(6)]
    rows = [text(rng.randrange(30)) + rng.choice(shared) + text(rng.randrange(30)) + rng.choice(shared)[:rng.randrange(40, 90)] for _ in range(120)]
    rows += [None, "", "short", rows[0], rows[0], "a" * 300, "b" + "a" * 200, "a" * 49, "ab" * 100, rows[7] * 3]
    rows = list(zip(rng.sample(range(1000), len(rows)), rows))
    return [*rows, rows[5], (rows[5][0], rows[6][1]), (None, rows[8][1]), (None, text(60))]


def same(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, block string")
    got = rs.remove_repeats(docs).collect()
    assert sorted((rs.LAST if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == brute_force(rows)
    for r in got:
        assert sum(s.stop - s.start for s in r.removed) == r.n_removed
        assert all(a.stop < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_same_as_looking_up_every_string(spark):
    same(spark, made_up_rows())


def test_many_blocks_and_crowded_anchors(spark, monkeypatch):
    monkeypatch.setattr(rs, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(rs, "MANY_CONTEXTS", 20)
    same(spark, made_up_rows())


def test_maximal_repeats_of_a_small_text():
    data = np.frombuffer(b"xabcabcyabcz" + b"qabcab", np.uint8)
    got = {(bytes(data[p[0]:p[0] + n]), tuple(sorted(p.tolist()))) for p, n in rs.maximal_repeats(data, np.array([0, 12, 18]), 3, 16)}
    assert got == {(b"abc", (1, 4, 8, 13)), (b"abcab", (1, 13))}


def test_empty_table(spark):
    assert rs.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_block_takes_a_few_times_its_text():
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(2000)]
    ids = pa.array(range(len(texts)), pa.int64())
    block = pa.table({"doc_id": ids, "text": texts, "row_key": ids, "block": pa.array([0] * len(texts), pa.int32())})
    send = rs._block_anchors(3)
    send(block.slice(0, 10))  # makes what is kept for later calls
    tracemalloc.start()
    try:
        send(block)
        assert tracemalloc.get_traced_memory()[1] < 8 * 2000 * len(texts)
    finally:
        tracemalloc.stop()
