"""Ranked search against scores of every document worked out one by one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from stockrecon.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1))) for _, text in items for t in terms(text)}
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 75 + 25 * c.total() * n_docs // total if total else 0
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc, score))
        rows += [(item, rank, doc, score) for rank, (_, _, doc, score) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return rows


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE_CELLS", 300)  # several slices in a task
    rng = random.Random(2)
    words = ["Stock", "stock", "É", "é", "字", "7", "a_b", "x\x7fy"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(400)] + [(i, "stock w3 w3") for i in range(400, 700)] + [(700, None), (701, ""), (702, " -- "), (None, "stock w1"), (3, "w5 stock"), (703, "w9 " * 20000)]
    rng.shuffle(docs)
    items = [(i, text(rng.randint(1, 30))) for i in range(25)] + [(25, None), (26, "unknown"), (27, "stock STOCK w3"), (None, "w1 w1 w2")]
    df = spark.createDataFrame([(t, 0, i) for i, t in docs], "text string, item_id int, doc_id long").repartition(3)
    got = lexical_search.ranked_documents(df, spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted(brute_force(docs, items, 7), key=key)


def test_items_in_blocks_and_empty_tables(spark, monkeypatch):
    docs = [(1, "a b"), (2, "b c c"), (3, "d")]
    items = [(1, "a"), (2, "b c"), (3, "d d"), (4, "e")]
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 2)
    got = lexical_search.ranked_documents(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, items, 20)
    assert lexical_search.ranked_documents(frame([], "doc_id"), frame(items, "item_id")).count() == 0
    assert lexical_search.ranked_documents(frame(docs, "doc_id"), frame([], "item_id")).count() == 0
