"""Connected components against a plain union-find, on chains in unkind orders."""

from __future__ import annotations

import random

from stockrecon.operators.components import connected_components
from stockrecon.operators.lineage import sku_code_lineage


def brute_force(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)] + [(None, 4), (5, 5), (200, 201), (200, 201)]
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in got} == brute_force(links)
    assert len(got) == len(brute_force(links))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_long_chain_of_recodings_is_one_lineage(spark):
    order = ["A"] + [f"C{i:03d}" for i in range(200, 0, -1)]
    products = spark.createDataFrame(list(zip(order[1:], order[:-1])), "cod string, old_cod string")
    rows = sku_code_lineage(products).collect()
    assert len(rows) == 201
    assert {(r.lineage, r.group_size) for r in rows} == {("A", 201)}
