"""Rank all documents for each item of a query set by the words they share.

The items' terms are the rows and the documents the columns of a grid whose cells hold what a term
adds to a document's score.  A task deals with one slice of documents at a time and builds a K2-treap
over its part of the grid: a quadtree that leaves out empty cells and keeps the largest impact in each
cell of every level.  For an item, the paths of its rows descend together over ranges of documents.
The largest impacts of its rows add up to a bound for a range, ranges with the highest bounds are
opened first, and those that cannot reach the best documents found so far are never opened.

A term's weight is w = floor(1000 ln((2N + 2) / (2 df + 1))) for N documents with terms and df of them
holding the term.  A document of n terms, against L in all, adds w (10^9 tf div (1000 tf + 12 m)) for a
term it holds tf times, with m = 75 + (25 n N) div L.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.llm.columns import flat, slices, spread
from stockrecon.llm.scratch import written
from stockrecon.llm.shingles import equal_runs, run_hashes, word_runs

BLOCK_BYTES = 8 << 20  # text of the items that are searched for together
SLICE_CELLS = 1 << 20
OPENED_TOGETHER = 32
CELLS = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts with A-Z in lower case, where terms start and end, and the texts' n + 1 offsets in the terms.

    A term is a run of ASCII letters, digits and characters outside ASCII.
    """
    data, offsets = flat(pc.ascii_lower(pc.fill_null(texts, "")))
    starts, ends = word_runs(data, offsets)
    return data, starts, ends, np.searchsorted(starts, offsets)


class Vocabulary:
    """Distinct terms, found by their hash and then compared byte by byte."""

    def __init__(self, texts: pa.Array):
        data, starts, ends, _ = terms(texts)
        distinct = sorted({data[i:j].tobytes() for i, j in zip(starts.tolist(), ends.tolist())})
        sizes = np.array([len(t) for t in distinct], np.int64)
        data, starts = np.frombuffer(b"".join(distinct), np.uint8), np.cumsum(sizes) - sizes
        hashes = run_hashes(data, starts, starts + sizes)
        order = np.argsort(hashes, kind="stable")
        self.data, self.hashes, self.starts, self.sizes = data, hashes[order], starts[order], sizes[order]
        self.most_alike = int(np.unique(hashes, return_counts=True)[1].max(initial=0))  # terms of one hash

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each term, or -1."""
        hashes, found = run_hashes(data, starts, ends), np.full(len(starts), -1)
        at = np.searchsorted(self.hashes, hashes)
        for _ in range(self.most_alike):
            may = np.flatnonzero((found < 0) & (np.append(self.hashes, 0)[at] == hashes) & (at < len(self)))
            n = at[may]
            same = equal_runs(data, starts[may], ends[may] - starts[may], self.data, self.starts[n], self.sizes[n])
            found[may[same]] = n[same]
            at = np.minimum(at + 1, len(self))
        return found

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms of each text in all; then its known terms, each once: n + 1 offsets, term numbers, and how often each occurs."""
        data, starts, ends, offsets = terms(texts)
        found, text = self.find(data, starts, ends), np.repeat(np.arange(len(texts)), np.diff(offsets))
        pairs, counts = np.unique(text[found >= 0] * max(len(self), 1) + found[found >= 0], return_counts=True)
        text, term = np.divmod(pairs, max(len(self), 1))
        return np.diff(offsets), np.searchsorted(text, np.arange(len(texts) + 1)), term, counts


def interleaved(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Places along the quadtree: the bits of row and column by turns, the row's before the column's."""
    def apart(x):
        x = x.astype(np.uint64)
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            x = (x | x << np.uint64(shift)) & np.uint64(mask)
        return x
    return apart(rows) << np.uint64(1) | apart(columns)


class Treap:
    """Cells of all levels in one array, level by level from single cells up to the whole grid.

    For each cell: the largest impact in it, its quarter within the cell above, and its first and
    number of non-empty quarters below.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        places = interleaved(rows, columns)
        order = np.argsort(places)
        places, best = places[order], impacts[order]
        self.height = max(1, int(max(rows.max(), columns.max())).bit_length())
        below, levels, offset = np.zeros((2, len(places)), np.int64), [], 0
        for level in range(self.height + 1):
            levels.append((best, (places & np.uint64(3)).astype(np.uint8), *below))
            if level < self.height:
                above = places >> np.uint64(2)
                first = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
                below = np.array([offset + first, np.diff(np.append(first, len(above)))])
                offset, places, best = offset + len(places), above[first], np.maximum.reduceat(best, first)
        self.best, self.quarter, self.first, self.number = map(np.concatenate, zip(*levels))

    def search(self, rows: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k columns with the highest sums of impacts in ``rows``, each counted ``times``; of equals, the first columns.

        A range of columns has a level, a place among those of its level, a bound, and entries: for
        each row with impacts in it, the cell that the row's path has reached.
        """
        top = len(self.best) - 1
        levels, places, bounds = np.array([self.height]), np.array([0]), np.array([np.inf])
        entry_range, entry_row, entry_cell = np.zeros(len(rows), np.int64), np.arange(len(rows)), np.full(len(rows), top)
        columns, scores, together = np.zeros(0, np.int64), np.zeros(0), OPENED_TOGETHER
        while len(levels):
            opened = np.zeros(len(levels), bool)
            opened[np.argpartition(-bounds, together - 1)[:together] if len(levels) > together else slice(None)] = True
            kept = ~opened
            # Step down from the cells of the opened ranges, along each row's path.
            now = opened[entry_range]
            cells, of = entry_cell[now], entry_range[now]
            number = np.where(levels[of] > 0, self.number[cells], 0)
            below, row, of = spread(self.first[cells], number), np.repeat(entry_row[now], number), np.repeat(of, number)
            on_path = self.quarter[below] >> 1 == rows[row] >> (levels[of] - 1) & 1
            below, row, of = below[on_path], row[on_path], of[on_path]
            halves, new = np.unique(2 * of + (self.quarter[below] & 1), return_inverse=True)
            sums = np.bincount(new, self.best[below] * times[row], len(halves))
            new_levels, new_places = levels[halves >> 1] - 1, 2 * places[halves >> 1] + (halves & 1)
            single = new_levels == 0
            if single.any():
                columns, scores = np.append(columns, new_places[single]), np.append(scores, sums[single])
                best = np.lexsort((columns, -scores))[:k]
                columns, scores, together = columns[best], scores[best], 2 * together
            # Keep the ranges that can still hold one of the best columns.
            levels, places, bounds = np.append(levels, new_levels), np.append(places, new_places), np.append(bounds, sums)
            kept = np.append(kept, ~single)
            if len(scores) == k:
                kept &= (bounds > scores[-1]) | (bounds == scores[-1]) & (places << levels < columns[-1])
            entry_range, entry_row, entry_cell = np.append(entry_range, len(opened) + new), np.append(entry_row, row), np.append(entry_cell, below)
            stay = kept[entry_range]
            entry_range, entry_row, entry_cell = (np.cumsum(kept) - 1)[entry_range[stay]], entry_row[stay], entry_cell[stay]
            levels, places, bounds = levels[kept], places[kept], bounds[kept]
        return columns[scores > 0], scores[scores > 0].astype(np.int64)


@dataclass
class Weights:
    """What scores need of the whole corpus: documents with terms, all terms, and each known term's weight."""

    documents: int
    all_terms: int
    of_term: np.ndarray

    def impacts(self, term: np.ndarray, count: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        m = 75 + 25 * n_terms * self.documents // self.all_terms
        return self.of_term[term] * (1_000_000_000 * count // (1000 * count + 12 * m))


def counted_terms(docs: DataFrame, vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, all its terms (n_terms), and how often it holds each term of a broadcast vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n_terms, offsets, term, counts = vocabulary.value.count(batch.column("text"))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int32())) for x in (term, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_terms, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(count, CELLS)


def corpus_weights(cells: DataFrame, n_terms: int) -> Weights:
    totals = cells.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(n_terms, np.int64)
    for row in cells.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the items
        holding[row["term"]] = row["count"]
    return Weights(totals[0], totals[1], np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64))


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of every item: item_id, rank (from 1), doc_id, score.

    Only scores above 0 count, and equal scores are ranked by document id, NULL last.  An item
    without terms, or whose terms no document holds, has no rows.  Every row of ``items`` is a query
    of its own, also if its id is NULL or repeated.  Items are taken in blocks of about 8 MB of text,
    which bounds what is sent to the tasks; each block reads the documents once.
    """
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_blocks = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64(item_id, text), F.lit(n_blocks))
    found = [_ranked(docs, items.where(block == b).select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text")).toArrow(), k, doc_id, text)
             for b in range(n_blocks)]
    return reduce(DataFrame.unionByName, found)


def _ranked(docs: DataFrame, items: pa.Table, k: int, doc_id: str, text: str) -> DataFrame:
    sc, texts = docs.sparkSession.sparkContext, pa.chunked_array(items["text"].chunks, pa.string()).combine_chunks()
    vocabulary = Vocabulary(texts)
    cells = written(counted_terms(docs, sc.broadcast(vocabulary), doc_id, text), "document-terms")
    weights = corpus_weights(cells, len(vocabulary))
    _, offsets, term, times = vocabulary.count(texts)
    # Terms of similar weight are neighbours in the grid, so that the largest impact of a cell is near those of its rows.
    row_of = np.argsort(np.argsort(-weights.of_term, kind="stable"))
    ids = items["item_id"].combine_chunks()
    shared = sc.broadcast((weights, row_of, offsets, row_of[term], times, ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_cells = [], 0
        for batch in batches:
            held.append(batch)
            n_cells += len(pc.list_flatten(batch.column("terms")))
            if n_cells >= SLICE_CELLS:
                yield best_of(pa.Table.from_batches(held).combine_chunks())
                held, n_cells = [], 0
        if n_cells:
            yield best_of(pa.Table.from_batches(held).combine_chunks())

    def best_of(part: pa.Table) -> pa.RecordBatch:
        weights, row_of, offsets, rows, times, ids = shared.value
        part = part.sort_by("doc_id")  # NULL last
        sizes = pc.list_value_length(part["terms"]).to_numpy()
        term, count = (pc.list_flatten(part[c]).to_numpy().astype(np.int64) for c in ("terms", "counts"))
        column = np.repeat(np.arange(len(part)), sizes)
        treap = Treap(row_of[term], column, weights.impacts(term, count, part["n_terms"].to_numpy()[column]))
        item, document, score = [], [], []
        for i in range(len(offsets) - 1):
            if offsets[i] < offsets[i + 1]:
                mine = slice(offsets[i], offsets[i + 1])
                columns, scores = treap.search(rows[mine], times[mine], k)
                item.append(np.full(len(columns), i)), document.append(columns), score.append(scores)
        item, document, score = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (item, document, score))
        found = [pa.array(item), ids.take(pa.array(item)), part["doc_id"].combine_chunks().take(pa.array(document)), pa.array(score)]
        return pa.RecordBatch.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in found], names=["query", "item_id", "doc_id", "score"])

    best = cells.where("size(terms) > 0").mapInArrow(search, "query long, item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
