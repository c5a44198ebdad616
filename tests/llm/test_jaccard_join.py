"""Similarity classes against comparing every pair."""

from __future__ import annotations

import random
import re

import pytest

from stockrecon.llm import jaccard_join
from stockrecon.llm.jaccard_join import drop_similar, with_similarity_class


def shingle_set(text):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def brute_force(rows):
    sets = [shingle_set(t) for _, t in rows]
    n, links, label = len(rows), [0] * len(rows), list(range(len(rows)))
    for i in range(n):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    first = {}
    for (i, _), x in zip(rows, label):
        first[x] = min(first.get(x, i), i)
    return sorted((rows[k][0], first[label[k]], links[k]) for k in range(n))


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    passage = [word() for _ in range(40)]
    base = [word() for _ in range(120)]
    rows = []
    for _ in range(60):
        rows.append(" ".join(passage + [word() for _ in range(rng.randrange(10, 200))]))
    for _ in range(50):
        near = list(base)
        for _ in range(rng.randrange(4)):
            near[rng.randrange(120)] = word()
        rows.append(" ".join(near))
    rows += [rows[3], rows[3].upper(), rows[70], None, None, "", "?!", "one", "one", "One two", "x " * 5000]
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("block_texts", [7, jaccard_join.BLOCK_TEXTS])
def test_same_as_all_pairs(spark, monkeypatch, block_texts):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block_texts)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "kept", "kept") for i, t in rows], "doc_id long, text string, links string, text_key string")
    got = sorted((r.doc_id, r.class_id, r.links) for r in with_similarity_class(docs).collect())
    assert got == brute_force(rows)


def test_one_of_each_class_stays(spark):
    rows = made_up_rows()
    expected = sorted({c for _, c, _ in brute_force(rows)})
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_similar(docs).collect()) == expected


def test_classes_without_own_ids_all_stay(spark):
    texts = ["a b c d e f", "g h i j k l", "m n o p q r", "s t u v w x"]
    rows = [(None, texts[0]), (None, texts[0].upper()), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3])]
    got = drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text.lower()) for r in got) == [("7", texts[2]), ("7", texts[3]), ("None", texts[0]), ("None", texts[1])]


def test_empty_table(spark):
    assert with_similarity_class(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_more_partitions_than_rows(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e f!"), (3, "g h i j k l")], "doc_id long, text string")
        got = {(r.doc_id, r.class_id, r.links) for r in with_similarity_class(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {(1, 1, 1), (2, 1, 1), (3, 3, 0)}


def test_near_copies_among_texts_of_one_template(spark, monkeypatch):
    """Made-up texts share four fifths of their words, so that buckets stay large over many splits."""
    monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", 3)
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    template, rows, pairs = [word() for _ in range(120)], [], 300
    for _ in range(pairs):
        one = template + [word() for _ in range(30)]
        other = list(one)
        for at in (5, 25, 145):  # 14 shingles of 146 differ: a similarity of 0.83
            other[at] = word()
        rows += [one, other]
    texts = [" ".join(r) for r in rows]
    alike = [len(shingle_set(a) & shingle_set(b)) / len(shingle_set(a) | shingle_set(b)) for a, b in zip(texts[::2], texts[1::2])]
    assert 0.8 <= min(alike) and max(alike) < 0.85
    got = {r.doc_id: r for r in with_similarity_class(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    met = sum(got[i].class_id == i and got[i + 1].class_id == i and got[i].links == 1 for i in range(0, 2 * pairs, 2))
    assert met >= 0.95 * pairs
    assert all(r.links <= 1 for r in got.values())


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 3, 4, 5), (2, "A b c d e f", 6, 7, 8)], "doc_id long, text string, _key long, id long, row long")
    assert sorted(tuple(r) for r in with_similarity_class(docs).collect()) == [(1, "a b c d e f", 3, 4, 5, 1, 1), (2, "A b c d e f", 6, 7, 8, 1, 1)]
    assert [tuple(r) for r in drop_similar(docs).collect()] == [(1, "a b c d e f", 3, 4, 5)]
