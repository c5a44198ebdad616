"""Join documents whose sets of word runs are alike, and group them into classes.

Candidates come from chosen paths: in every run the texts are split by a sampled token (the
shingle that is least under one hash function, so that two texts agree on it with a probability
equal to their similarity), and buckets that are still large are split again by the next one.
Small buckets are compared by brute force on the sampled tokens.  The number of runs follows
from the target recall.  Texts that share only a common passage part after a few splits.  Where many
texts share a template, buckets stay large for longer, and a longer path parts more of the pairs
sought; so the texts of such buckets get further runs on fresh hash functions, as many as paths of
that length need for the same recall.  What the longest paths leave together is one group.

The candidates' connected groups are then compared exactly, on whole shingle sets and all pairs of
a group, so no link inside a group depends on luck.  Groups of any size are cut into blocks, and a
task compares two blocks.  Links are summed where they are found and never written as pairs; texts
with the same words are one text with a weight.  Tables between the steps are written under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.config import new_work_dir
from stockrecon.llm.columns import slices
from stockrecon.llm.scratch import give_back, written
from stockrecon.llm.shingles import BASE, mix, powers, shingles, words
from stockrecon.operators.components import connected_components

TOKENS = 32  # sampled from every text
SPLITS = 4  # of a run over all texts
MORE_SPLITS = (8, 12, 16)  # of the further runs over texts in buckets that are still large
SMALL_BUCKET = 1000
BLOCK_TEXTS, BLOCK_BYTES = 3000, 8 << 20


def text_key(text: Column) -> Column:
    return F.xxhash64(text)


def text_prints(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """Per row: first_id, text_key, words_key (hex, equal for equal words), bytes, tokens."""
    rows = docs.select(F.col(doc_id).alias("first_id"), text_key(F.col(text)).alias("text_key"),
                       F.octet_length(text).alias("bytes"), F.col(text).alias("text")).where("text IS NOT NULL")
    factors = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets, _, _ = words(batch.column("text"))
            keys = []
            for base in (BASE, 0xC2B2AE3D27D4EB4F):
                place = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(base)) * powers(len(hashes), base)[place], dtype=np.uint64)])
                keys.append(mix(sums[offsets[1:]] - sums[offsets[:-1]]))
            runs, at = shingles(hashes, offsets, size)
            full = np.flatnonzero(np.diff(at))
            tokens = np.empty((len(full), TOKENS), np.int32)
            for i, factor in enumerate(factors):
                if len(full):
                    tokens[:, i] = (np.minimum.reduceat(runs * factor, at[full]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            out = batch.take(pa.array(full))
            yield pa.RecordBatch.from_arrays(
                [out.column("first_id"), out.column("text_key"), pa.array([f"{a:016x}{b:016x}" for a, b in zip(keys[0][full].tolist(), keys[1][full].tolist())], pa.string()),
                 out.column("bytes"), pa.ListArray.from_arrays(pa.array(np.arange(0, tokens.size + 1, TOKENS), pa.int32()), pa.array(tokens.ravel()))],
                names=["first_id", "text_key", "words_key", "bytes", "tokens"])

    kind = dict(docs.dtypes)[doc_id]
    return rows.mapInArrow(prints, f"first_id {kind}, text_key long, words_key string, bytes int, tokens array<int>")


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For n nodes with links a-b: the smallest node of each one's component."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (before == label).all():
            break
    return label


def runs_needed(threshold: float, recall: float, splits: int) -> int:
    """Runs after which a pair as alike as ``threshold`` has shared a whole path with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**splits))


def long_paths(texts: DataFrame, splits: int, runs: int, size: int) -> DataFrame:
    """words_key and path of every text (words_key, text) in each of ``runs`` runs on hash functions of their own."""
    first = TOKENS + splits * splits * 100  # apart from the tokens of every text and of other path lengths
    factors = (mix(np.arange(first, first + runs * splits, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)).reshape(runs, splits)

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets, _, _ = words(batch.column("text"))
            tokens, at = shingles(hashes, offsets, size)
            full = np.flatnonzero(np.diff(at))
            if not len(full):
                continue
            keys = batch.column("words_key").take(pa.array(full))
            for run, own in enumerate(factors):
                path = np.full(len(full), run, np.uint64)
                for factor in own:
                    path = mix(path * np.uint64(BASE) + (np.minimum.reduceat(tokens * factor, at[full]) >> np.uint64(32)))
                yield pa.RecordBatch.from_arrays([keys, pa.array(path.view(np.int64))], names=["words_key", "path"])

    return texts.mapInArrow(paths, "words_key string, path long")


def candidate_links(texts: DataFrame, whole: DataFrame, threshold: float, recall: float, size: int) -> DataFrame:
    """Links a, b between texts that seem alike; each bucket gives at most one per text.

    ``whole`` has the texts themselves (text_key, text); only those in crowded buckets are read from it.
    """
    runs = runs_needed(threshold, recall, SPLITS)
    least = threshold - 4.2 * math.sqrt(threshold * (1 - threshold) / TOKENS)

    def paths(depth: int) -> DataFrame:
        token = lambda run, i: F.get("tokens", (run * SPLITS + i) % TOKENS)
        path = lambda run, n: F.xxhash64(run, *[token(run, i) for i in range(n)])
        return texts.select("words_key", F.explode(F.array(*[F.struct(path(F.lit(r), depth - 1).alias("parent"), path(F.lit(r), depth).alias("path")) for r in range(runs)])).alias("p")).select("words_key", "p.*")

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            parts = [x for x in (rest, batch) if x is not None and len(x)]
            if not parts:
                continue
            table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            path = table.column("path").to_numpy()
            whole = len(table) if batch is None else int(np.searchsorted(path, path[-1]))
            rest, table, path = table.slice(whole), table.slice(0, whole), path[:whole]
            tokens = table.column("tokens").flatten().to_numpy().reshape(-1, TOKENS)
            left, a, b, step = np.arange(whole), [], [], 0
            while len(left):
                step += 1
                left = left[left + step < whole]
                left = left[path[left] == path[left + step]]
                for at in range(0, len(left), 1 << 16):
                    i = left[at:at + (1 << 16)]
                    i = i[(tokens[i] == tokens[i + step]).mean(1) >= least]
                    a.append(i)
                    b.append(i + step)
            label = _forest(np.concatenate([np.zeros(0, int), *a]), np.concatenate([np.zeros(0, int), *b]), whole)
            linked = np.flatnonzero(label != np.arange(whole))
            keys = table.column("words_key")
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(linked)), keys.take(pa.array(label[linked]))], names=["a", "b"])

    def within(buckets: DataFrame, rows: DataFrame) -> DataFrame:
        """Links of texts that meet in small buckets."""
        members = rows.join(buckets.where(F.col("n") <= SMALL_BUCKET), F.col("path") == F.col("of")).select("path", "words_key")
        return (members.join(texts.select("words_key", "tokens"), "words_key").select("path", "words_key", "tokens")
                .repartition("path").sortWithinPartitions("path").mapInArrow(alike, "a string, b string"))

    def sizes_of(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("path").alias("of")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()

    found, large = [], None
    for depth in range(1, SPLITS + 1):
        rows = paths(depth)
        if large is not None:
            rows = rows.join(large, rows.parent == large.large, "left_semi")
        buckets = sizes_of(rows)
        found.append(within(buckets, rows))
        large = buckets.where(F.col("n") > SMALL_BUCKET).select(F.col("of").alias("large"))
        if large.isEmpty():
            return _all(found)
    for splits in MORE_SPLITS:
        crowded = texts.join(rows.join(large, rows.path == large.large, "left_semi").select("words_key").distinct(), "words_key", "left_semi")
        crowded = crowded.select("words_key", "text_key").join(whole, "text_key").dropDuplicates(["text_key"]).select("words_key", "text")
        rows = written(long_paths(crowded, splits, runs_needed(threshold, recall, splits), size), "paths")
        buckets = sizes_of(rows)
        found.append(within(buckets, rows))
        large = buckets.where(F.col("n") > SMALL_BUCKET).select(F.col("of").alias("large"))
        if large.isEmpty():
            return _all(found)
    together = rows.join(large, rows.path == large.large, "left_semi")
    first = together.groupBy(F.col("path").alias("of")).agg(F.min("words_key").alias("b"))
    return _all([*found, together.join(first, together.path == first.of).select(F.col("words_key").alias("a"), "b")])


def _all(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def _alike(runs: np.ndarray, at: np.ndarray, split: int, threshold: float) -> np.ndarray:
    """Whether each text of the first ``split`` is like each of the others; with ``split`` 0, all texts against all."""
    n = len(at) - 1
    code, text = np.divmod(np.unique(np.unique(runs, return_inverse=True)[1] * n + np.repeat(np.arange(n), np.diff(at))), n)
    sizes = np.bincount(text, minlength=n).astype(np.float32)
    shared = np.bincount(code) > 1
    text, code = text[shared[code]], (np.cumsum(shared) - 1)[code[shared[code]]]
    ours, theirs = slice(0, split or n), slice(split, n)
    common, width, kinds = np.zeros((split or n, n - split), np.float32), max(256, (8 << 20) // n), int(shared.sum())
    for low in range(0, kinds, width):
        a, b = np.searchsorted(code, [low, low + width])
        holds = np.zeros((n, min(width, kinds - low)), np.float32)
        holds[text[a:b], code[a:b] - low] = 1
        common += holds[ours] @ holds[theirs].T
    # common / (size + other size - common) >= threshold
    alike = np.empty(common.shape, bool)
    for i, (row, size) in enumerate(zip(common, sizes[ours])):
        alike[i] = row * (1 + threshold) >= threshold * (1 - 1e-6) * (size + sizes[theirs])
    if not split:
        np.fill_diagonal(alike, True)
    return alike


def _first_linked(alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of a table of links the first row that is connected with it, or -1."""
    rows, columns = np.full(alike.shape[0], -1), np.full(alike.shape[1], -1)
    for i in np.flatnonzero(alike.any(1)):
        new = np.array([i]) if rows[i] < 0 else np.zeros(0, int)
        while len(new):
            rows[new] = i
            reached = np.flatnonzero(alike[new].any(0) & (columns < 0))
            columns[reached] = i
            new = np.flatnonzero(alike[:, reached].any(1) & (rows < 0))
    return rows, columns


def exact_links(members: DataFrame, threshold: float, size: int) -> DataFrame:
    """Compare all texts of each group: words_key, linked (weights of the texts alike), other.

    ``members``: group, words_key, weight, bytes, text.  ``other`` is one text of the same class or NULL.
    """
    groups = members.groupBy("group").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).alias("blocks"), F.sum("bytes").alias("size")).checkpoint()
    bins = int((groups.where("blocks = 1").agg(F.sum("size")).first()[0] or 0) / (BLOCK_BYTES / 4)) + 1
    own = F.pmod(F.xxhash64("words_key"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: F.struct(F.least(x, "own").alias("low"), F.greatest(x, "own").alias("high")))
    tasks = (members.join(groups.select("group", "blocks"), "group").withColumn("own", own).withColumn("pair", F.explode(pairs))
             .withColumn("task", F.when(F.col("blocks") == 1, F.struct(F.pmod(F.xxhash64("group"), F.lit(bins)).cast("string").alias("of"), F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")))
                         .otherwise(F.struct(F.col("group").alias("of"), F.col("pair.low").alias("low"), F.col("pair.high").alias("high"))))
             .select("task.*", "group", "own", "words_key", "weight", "text"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("own", "ascending")]).combine_chunks()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        hashes, offsets, _, _ = words(table.column("text").combine_chunks())
        runs, at = shingles(hashes, offsets, size)
        group, weight = table.column("group").to_numpy(), table.column("weight").to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        split = 0 if low == high else int(np.searchsorted(table.column("own").to_numpy(), high))
        linked, label = np.zeros(len(table), np.int64), np.arange(len(table))
        for a, b in zip(edges, edges[1:]) if low == high or 0 < split < len(table) else ():
            alike = _alike(runs[at[a]:at[b]], at[a:b + 1] - at[a], split, threshold)
            rows, columns = _first_linked(alike)
            first = np.concatenate([rows, columns]) if split else rows
            label[a:b] = np.where(first < 0, label[a:b], a + first)
            linked[a:b] = np.concatenate([alike @ weight[split:], weight[:split] @ alike]) if split else alike @ weight[a:b] - weight[a:b]
        keys = table.column("words_key").combine_chunks()
        other = pa.compute.if_else(pa.array(label != np.arange(len(table))), keys.take(pa.array(label)), pa.scalar(None, pa.string()))
        return pa.table({"words_key": keys, "linked": linked, "other": other})

    def compared(table: pa.Table) -> pa.Table:
        out = compare(table)
        give_back()
        return out

    return tasks.groupBy("of", "low", "high").applyInArrow(compared, "words_key string, linked long, other string")


def similarity_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8,
                       size: int = 5, recall: float = 0.98) -> DataFrame:
    """Per distinct text with a word: text_key, class_key, class_id, links.

    ``class_key`` tells classes apart, also where ids are NULL or repeated.  ``class_id`` is the smallest id in the class, ``links`` the number of other rows whose Jaccard
    similarity over runs of ``size`` words is at least ``threshold``, copies included.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "similar-texts")
    prints = written(text_prints(docs, doc_id, text, size), "prints", folder)
    texts = written(prints.groupBy("words_key").agg(F.count(F.lit(1)).alias("weight"), F.min("first_id").alias("first_id"), F.min("text_key").alias("text_key"),
                                                  F.min("bytes").alias("bytes"), F.min("tokens").alias("tokens")), "texts", folder)
    whole = docs.select(F.col(text).alias("text"), text_key(F.col(text)).alias("text_key"))
    groups = connected_components(written(candidate_links(texts, whole, threshold, recall, size), "candidates", folder))
    members = texts.drop("tokens", "first_id").join(groups.select(F.col("node").alias("words_key"), F.col("component").alias("group")), "words_key")
    members = members.join(whole, "text_key").dropDuplicates(["text_key"])
    exact = written(exact_links(members, threshold, size), "links", folder)
    classes = connected_components(exact.where("other IS NOT NULL").select("words_key", "other")).select(F.col("node").alias("words_key"), F.col("component").alias("class"))
    counted = (texts.select("words_key", "weight", "first_id").join(classes, "words_key", "left")
               .join(exact.groupBy("words_key").agg(F.sum("linked").alias("linked")), "words_key", "left")
               .withColumn("class", F.coalesce("class", "words_key")))
    first = counted.groupBy("class").agg(F.min("first_id").alias("class_id"))
    result = written(counted.join(first, "class").select("words_key", F.col("class").alias("class_key"), "class_id", (F.col("weight") - 1 + F.coalesce("linked", F.lit(0))).alias("links")), "classes", folder)
    return prints.select("text_key", "words_key").distinct().join(result, "words_key").select("text_key", "class_key", "class_id", "links")


def _rows_with_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each input row as one struct beside its id and the key of its text, so that no column name can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("id"), text_key(F.col(text)).alias("text_key"))


def with_similarity_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with class_id and links.  Texts that are NULL or have no word are a class of their own with no links."""
    found = similarity_classes(docs, doc_id, text, **options).select("text_key", "class_id", "links")
    return _rows_with_key(docs, doc_id, text).join(found, "text_key", "left").select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c not in ("class_id", "links")],
        F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))


def drop_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of every class, that with the smallest id; texts without a word all stay."""
    folder = new_work_dir(docs.sparkSession, "kept-texts")
    found, rows = similarity_classes(docs, doc_id, text, **options), _rows_with_key(docs, doc_id, text)
    first = (rows.select("id", "text_key").join(found, "text_key")
             .groupBy("class_key").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first")))
    kept = written(first.select(F.col("first.text_key").alias("text_key"), F.col("first.id").alias("first")), "first", folder)
    has_words = F.col(text).rlike(r"[A-Za-z0-9]|[^\x00-\x7F]")
    chosen = rows.join(kept, "text_key").where(F.col("id").eqNullSafe(F.col("first"))).dropDuplicates(["text_key"]).select("row.*")
    return chosen.unionByName(docs.where(F.col(text).isNull() | ~has_words))
