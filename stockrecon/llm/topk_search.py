"""Exact top-k search by inner product with two cover trees.

Queries and vectors are dealt into blocks; every pair of a query block and a vector block is one
task that builds a cover tree over each side.  A tree node covers its points within a radius of
its centre.  For a query node Q and a data node D no product can exceed
<q, d> + r_Q |d| + r_D |q| + r_Q r_D, so the pair is pruned when that is below the worst k-th score
of the queries in Q.  Data nodes with the highest bounds come first.  The blocks' best rows are
then ranked together.  Components are integers, so scores and ties are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 96
SHRINK = 0.7  # radius of a child against its parent's
QUERY_BLOCK, DATA_BLOCK = 1024, 8192


def as_integers(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component as a long array; NULL where a component is NULL or not finite."""
    x = vector.cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~bad, F.transform(x, lambda v: F.floor(v * scale).cast("long")))


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list

    @property
    def norm(self) -> float:
        return float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None) -> Node:
    """A node over ``rows``: children are centred on points further apart than their radius."""
    rows = np.arange(len(points)) if rows is None else rows
    centre = rows[0] if centre is None else centre
    away = np.linalg.norm(points[rows] - points[centre], axis=1)
    radius = float(away.max(initial=0))
    node = Node(points[centre], radius * (1 + 1e-9) + 1e-6, rows, [])
    if len(rows) <= LEAF or radius == 0:
        return node
    left, middle = rows, centre
    while len(left):
        away = np.linalg.norm(points[left] - points[middle], axis=1)
        own = away <= radius * SHRINK
        if own.sum() < LEAF // 4:  # a few far points: take the nearest with them
            own[np.argsort(away, kind="stable")[:LEAF]] = True
        node.children.append(cover_tree(points, left[own], middle) if own.sum() < len(rows) else Node(points[middle], float(away.max()) + 1e-6, left, []))
        left = left[~own]
        middle = left[0] if len(left) else None
    return node


class Search:
    """The k best of one data block for every query of one query block."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        self.queries, self.data, self.query_ids, self.data_ids, self.k = queries, data, query_ids, data_ids, k
        # Products in doubles are exact up to 2^53.
        exact = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * queries.shape[1] < 2**53
        self.kind = np.float64 if exact else np.int64
        self.q, self.d = queries.astype(self.kind), data.astype(self.kind)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]  # scores, ids
        self.worst = np.full(len(query_ids), -np.inf)

    def run(self) -> None:
        if len(self.queries) and len(self.data):
            self.visit(cover_tree(self.queries.astype(np.float64)), [cover_tree(self.data.astype(np.float64))])

    def visit(self, q: Node, nodes: list[Node]) -> None:
        bounds = [float(q.centre @ d.centre) + q.radius * d.norm + d.radius * q.norm + q.radius * d.radius for d in nodes]
        if q.children:
            for child in q.children:
                self.visit(child, nodes)
            return
        for at in np.argsort(-np.array(bounds), kind="stable"):
            if bounds[at] * (1 + 1e-9) + 1 < self.worst[q.rows].min():
                break
            if nodes[at].children:
                self.visit(q, nodes[at].children)
            else:
                self.score(q.rows, nodes[at].rows)

    def score(self, queries: np.ndarray, rows: np.ndarray) -> None:
        products, ids = self.q[queries] @ self.d[rows].T, self.data_ids[rows]
        hopeful = np.flatnonzero((products >= self.worst[queries][:, None]).any(1))
        for i in hopeful:
            row = queries[i]
            keep = (products[i] >= self.worst[row]) & (ids != self.query_ids[row])
            scores = np.concatenate([self.best[row][0], products[i][keep].astype(np.int64)])
            found = np.concatenate([self.best[row][1], ids[keep]])
            order = np.lexsort((found, -scores))[:self.k]
            self.best[row] = scores[order], found[order]
            if len(order) == self.k:
                self.worst[row] = scores[order[-1]]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, row in enumerate(column):
        out[i, :len(row)] = row.values.to_numpy(zero_copy_only=False)
    return out


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k highest integer inner products of each query with the vectors of other ids.

    Both inputs have ``vec_id`` and ``vector`` (long array).  Returns query_id, rank from 1, vec_id,
    score; ties go to the smaller vec_id.  NULL ids and vectors take no part and repeated rows count
    once.  Vectors of different lengths are compared over the components that both have.
    """
    queries, vectors = (df.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL").distinct() for df in (queries, vectors))
    n_queries, n_vectors = queries.count(), vectors.count()
    query_blocks, data_blocks = max(1, -(-n_queries // QUERY_BLOCK)), max(1, -(-n_vectors // DATA_BLOCK))

    def dealt(df: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = {"query_id": [], "vec_id": [], "score": []}
        if len(left) and len(right):
            width = max(max(len(v) for v in t.column("vector")) for t in (left, right))
            s = Search(_matrix(left.column("vector"), width), left.column("vec_id").to_numpy(), _matrix(right.column("vector"), width), right.column("vec_id").to_numpy(), k)
            s.run()
            rows["query_id"] = np.repeat(s.query_ids, [len(b[0]) for b in s.best])
            rows["score"], rows["vec_id"] = (np.concatenate(x) for x in zip(*s.best))
        return pa.table({c: pa.array(v, pa.int64()) for c, v in rows.items()})

    blocks = ["query_block", "data_block"]
    best = (dealt(queries, "query_block", query_blocks, "data_block", data_blocks).groupBy(*blocks)
            .cogroup(dealt(vectors, "data_block", data_blocks, "query_block", query_blocks).groupBy(*blocks))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.distinct().withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
