"""Remove substrings of at least 50 bytes that an earlier document also has.

The repeats of a text collection are the intervals of its suffix array whose neighbours share a
long prefix.  ``maximal_repeats`` builds the array with its common-prefix lengths, scans it with a
stack, and gives every repeat that can be extended neither to the left nor to the right, with all
its occurrences.

A corpus has no suffix array that fits in one task, so only places that can repeat meet:

1. Texts are written once, in blocks by a hash of the row, and later steps read the blocks as they lie.
2. Every 50-byte string contains an anchor: of its 31 runs of 20 bytes, the one with the least hash.
   Equal strings have equal anchors, and agree on 15 more bytes before or after it.  Each block sends
   the distinct hashes of anchors with those bytes, and learns which of them other documents have too.
3. Around those anchors a context of 80 bytes holds every 50-byte string with that anchor.
   Contexts that are equal within a block need no more than the smallest document.  The others meet
   by anchor as hashes, which settles those that another block has too.
4. Only contexts of anchors that have several different ones are then fetched from the blocks, and the
   repeats among them are found with the suffix array.  An anchor with very many contexts is split by
   its 50-byte strings instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import new_work_dir
from stockrecon.llm.columns import flat, slices, spread
from stockrecon.llm.scratch import give_back
from stockrecon.llm.shingles import mix, run_hashes, window_minima

LENGTH, ANCHOR = 50, 20
WINDOWS = LENGTH - ANCHOR + 1
SIDE = (LENGTH - ANCHOR) // 2
BLOCK_BYTES = 16 << 20
AT_ONCE, PARTS = 1 << 18, 8  # bytes of a block that are hashed together, and parts in which its hashes are sorted
MANY_CONTEXTS = 100_000
LAST = np.iinfo(np.int64).max  # stands for a NULL id, which is larger than all others


def _packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as one big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | padded[i:i + len(data)]
    return out


def suffix_array(data: np.ndarray, ends: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in order of the ``depth`` bytes that follow, and the prefix shared with the one before.

    ``ends``: where the text around each place of ``data`` ends; prefixes stop there.
    """
    ranks, size = [_packed(data)], 8
    while size < depth:
        here = np.unique(ranks[-1], return_inverse=True)[1].astype(np.uint64)
        then = np.concatenate([here[size:] + np.uint64(1), np.zeros(min(size, len(here)), np.uint64)])
        ranks.append(here << np.uint64(32) | then)
        size *= 2
    order = starts[np.argsort(ranks[-1][starts], kind="stable")]
    shared = np.zeros(len(order), np.int64)
    a, b = order[:-1], order[1:]
    last = len(data) - 1
    for rank in ranks[::-1]:
        i, j = np.minimum(a + shared[1:], last), np.minimum(b + shared[1:], last)
        shared[1:] += np.where(rank[i] == rank[j], size, 0)
        size //= 2
    differ = ranks[0][np.minimum(a + shared[1:], last)] ^ ranks[0][np.minimum(b + shared[1:], last)]
    shared[1:] += 8 - np.searchsorted(np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64), differ, "right")
    shared[1:] = np.minimum(shared[1:], np.minimum(ends[a] - a, ends[b] - b))
    return order, shared


def maximal_repeats(data: np.ndarray, offsets: np.ndarray, length: int, depth: int) -> Iterator[tuple[np.ndarray, int]]:
    """All occurrences and the length of every maximal repeat of at least ``length`` bytes.

    Texts lie end to end in ``data``; repeats do not cross them.  Beyond ``depth`` bytes strings count as equal.
    """
    # A zero ends each text, so that a text's end sorts before any letter; UTF-8 has no byte 255.
    sizes, text = np.diff(offsets), np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    ended = np.zeros(len(data) + len(sizes), np.uint8)
    at = np.arange(len(data)) + text
    ended[at] = data + np.uint8(1)
    ends = np.zeros(len(ended), np.int64)
    ends[at] = (offsets[1:] + np.arange(len(sizes)))[text]
    starts = np.flatnonzero(ends - np.arange(len(ended)) >= length)
    if len(starts) < 2:
        return
    order, shared = suffix_array(ended, ends, starts, depth)
    left = ended[order - 1].astype(np.int64)  # zero at the start of a text
    left[order == 0] = 0
    order = order - np.searchsorted(offsets[1:] + np.arange(1, len(sizes) + 1), order, "right")
    # Places where the letter to the left changes: an interval without one extends to the left.
    changes = np.cumsum(np.concatenate([[0], (left[1:] != left[:-1]) | (left[1:] == 0)]))
    stack: list[tuple[int, int]] = []
    for i in [*np.flatnonzero(shared >= length).tolist(), None]:
        if stack and (i is None or i != at + 1):
            while stack:
                size, low = stack.pop()
                if changes[at] > changes[low]:
                    yield order[low:at + 1], size
        if i is None:
            return
        low, now = i - 1, int(shared[i])
        while stack and stack[-1][0] > now:
            size, low = stack.pop()
            if changes[i - 1] > changes[low]:
                yield order[low:i], size
        if not stack or stack[-1][0] < now:
            stack.append((now, low))
        at = i


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place and text number of every anchor."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = _packed(data)
    m = len(data) - ANCHOR + 1
    h = mix(eight[:m] * np.uint64(0x9E3779B97F4A7C15) + mix(eight[8:8 + m]) * np.uint64(0xC2B2AE3D27D4EB4F) + eight[12:12 + m])
    place = window_minima(h, WINDOWS)
    text = np.searchsorted(offsets, place, "right") - 1
    inside = place + ANCHOR <= offsets[text + 1]
    return h[place[inside]], place[inside], text[inside]


def _sides(data: np.ndarray, offsets: np.ndarray, place: np.ndarray, text: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each anchor with the bytes before it, and with those after it; 0 where the text has not as many.

    The upper half of a hash is its bucket.  Strings that share a hash by chance are told apart later.
    """
    out = []
    for low, high in ((place - SIDE, place + ANCHOR), (place, place + ANCHOR + SIDE)):
        whole = (low >= offsets[text]) & (high <= offsets[text + 1])
        h = np.zeros(len(place), np.uint64)
        h[whole] = run_hashes(data, low[whole], high[whole])
        h = ((h >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)) << np.uint64(32) | h & np.uint64(0xFFFFFFFF)
        out.append(np.where(whole, h, 0))
    return out[0], out[1]


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(LAST).to_numpy()


def _smallest(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every row the smallest id among rows of its key."""
    order = np.lexsort((ids, keys))
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    out = np.empty(len(ids), np.int64)
    out[order] = ids[order][new][np.cumsum(new) - 1]
    return out


def _block_anchors(buckets: int):
    def send(table: pa.Table) -> pa.Table:
        pairs, rows = [], []
        for batch in slices(table.to_batches(), "text", AT_ONCE):
            data, offsets = flat(batch.column("text"))
            _, place, text = anchors(data, offsets)
            ids = _ids(batch.column("doc_id"))[text].astype(np.uint64)
            for h in _sides(data, offsets, place, text, buckets):
                pairs.append(np.stack([h, ids])[:, h > 0])
        edges = np.unique(np.linspace(0, buckets, PARTS + 1).astype(np.uint64))  # a part of the buckets at a time takes less memory
        for low, high in zip(edges, edges[1:]) if pairs else ():
            h, ids = np.concatenate([p[:, (p[0] >= low << np.uint64(32)) & (p[0] < high << np.uint64(32))] for p in pairs], 1)
            if not len(h):
                continue
            order = np.lexsort((ids, h))
            h, ids = h[order], ids[order]
            new = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
            last = np.append(new[1:], len(h)) - 1
            many, h = ids[new] != ids[last], h[new]
            cut = np.searchsorted(h >> np.uint64(32), np.arange(low, high + np.uint64(1)))
            h = h.astype(np.uint32)
            rows += [(b, h[i:j][~many[i:j]].tobytes(), h[i:j][many[i:j]].tobytes()) for b, (i, j) in enumerate(zip(cut, cut[1:]), int(low)) if i < j]
        pairs.clear()
        give_back()
        block = table.column("block")[0].as_py()
        return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([block] * len(rows), pa.int32()),
                         "once": pa.array([r[1] for r in rows], pa.binary()), "many": pa.array([r[2] for r in rows], pa.binary())})
    return send


def _shared_anchors(table: pa.Table) -> pa.Table:
    once, many = ([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column(c)] for c in ("once", "many"))
    hashes = np.sort(np.concatenate([*once, *many]))
    shared = np.union1d(hashes[1:][hashes[1:] == hashes[:-1]], np.concatenate(many))
    found = [np.intersect1d(np.concatenate(x), shared, True).tobytes() for x in zip(once, many)]
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "anchors": pa.array(found, pa.binary())})


FOUND = "anchor long, doc_id long, row_key long, block int, start int, stop int, place int, same long"
CONTEXTS = "anchor long, doc_id long, row_key long, block int, start int, stop int, place int, context binary"
TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _spans(row_key, block, start, stop) -> pa.Table:
    return pa.table({"row_key": pa.array(row_key, pa.int64()), "block": pa.array(block, pa.int32()), "start": pa.array(start, pa.int32()), "stop": pa.array(stop, pa.int32())})


def _empty(columns: str) -> pa.Table:
    return pa.schema([(n, TYPES[t]) for n, t in (x.split() for x in columns.split(", "))]).empty_table()


def _settled(table: pa.Table) -> pa.Table:
    """Take out contexts that equal one of a smaller document; what is left of them are spans without an anchor."""
    ids = table.column("doc_id").to_numpy()
    covered = ids > _smallest(table.column("same").to_numpy(), ids)
    done, rest = table.filter(pa.array(covered)), table.filter(pa.array(~covered))
    key, block, start, stop = (done.column(c).to_numpy() for c in ("row_key", "block", "start", "stop"))
    rows, first = np.unique(key, return_index=True)
    key, start, stop = _merged(key, start, stop)
    none = pa.nulls(len(key), pa.int64())
    spans = pa.table({"anchor": none, "doc_id": none, "row_key": pa.array(key, pa.int64()), "block": pa.array(block[first][np.searchsorted(rows, key)], pa.int32()),
                      "start": pa.array(start, pa.int32()), "stop": pa.array(stop, pa.int32()), "place": pa.nulls(len(key), pa.int32()), "same": none})
    return pa.concat_tables([rest, spans])


def _unsettled(table: pa.Table) -> pa.Table:
    """What equal hashes do not settle: contexts of anchors that have several different ones."""
    table = _settled(table)
    span = table.column("anchor").is_null().to_numpy()
    anchor, same = (table.column(c).fill_null(0).to_numpy() for c in ("anchor", "same"))
    order = np.lexsort((same, anchor))
    differ = (anchor[order][1:] == anchor[order][:-1]) & (same[order][1:] != same[order][:-1])
    return table.filter(pa.array(span | np.isin(anchor, anchor[order][1:][differ])))


def _fetched(texts: pa.Table, wanted: pa.Table) -> pa.Table:
    """The bytes of wanted contexts of a block."""
    parts = [_empty(CONTEXTS)]
    keys, order = wanted.column("row_key").to_numpy(), np.argsort(wanted.column("row_key").to_numpy(), kind="stable")
    for batch in slices(texts.to_batches() if len(wanted) else [], "text"):
        data, offsets = flat(batch.column("text"))
        rows, first = np.unique(batch.column("row_key").to_numpy(), return_index=True)  # equal rows have one key
        low, high = np.searchsorted(keys[order], rows, "left"), np.searchsorted(keys[order], rows, "right")
        mine = order[spread(low, high - low)]
        at = np.repeat(offsets[first], high - low) + wanted.column("start").to_numpy()[mine]
        sizes = (wanted.column("stop").to_numpy() - wanted.column("start").to_numpy())[mine]
        bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        context = pa.Array.from_buffers(pa.binary(), len(mine), [None, pa.py_buffer(bounds), pa.py_buffer(data[spread(at, sizes)])])
        parts.append(wanted.take(pa.array(mine)).drop(["same"]).append_column("context", context).cast(parts[0].schema))
    return pa.concat_tables(parts)


def _contexts(buckets: int, texts: pa.Table, replies: pa.Table) -> pa.Table:
    """Contexts of shared anchors, without their bytes; those that equal one of a smaller document of the block come as spans."""
    shared = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(x.as_buffer(), np.uint32) | np.uint64(b.as_py()) << np.uint64(32)
                                                                 for b, x in zip(replies.column("bucket"), replies.column("anchors"))]]))
    parts = []
    for batch in slices(texts.to_batches(), "text", AT_ONCE):
        data, offsets = flat(batch.column("text"))
        h, place, text = anchors(data, offsets)
        keep = np.zeros(len(h), bool)
        for side in _sides(data, offsets, place, text, buckets) if len(shared) else ():
            keep |= (shared[np.minimum(np.searchsorted(shared, side), len(shared) - 1)] == side) & (side > 0)
        h, place, text = h[keep], place[keep], text[keep]
        low, high = np.maximum(offsets[text], place - (WINDOWS - 1)), np.minimum(offsets[text + 1], place + LENGTH)
        full = high - low >= LENGTH
        h, place, text, low, high = (x[full] for x in (h, place, text, low, high))
        same = mix(run_hashes(data, low, high) + (place - low).astype(np.uint64)).view(np.int64)
        parts.append(pa.table({"anchor": h.view(np.int64), "doc_id": _ids(batch.column("doc_id"))[text], "row_key": batch.column("row_key").to_numpy()[text],
                               "block": batch.column("block").to_numpy()[text], "start": pa.array(low - offsets[text], pa.int32()), "stop": pa.array(high - offsets[text], pa.int32()),
                               "place": pa.array(place - low, pa.int32()), "same": same}))
    found = _settled(pa.concat_tables(parts)) if parts else _empty(FOUND)
    parts.clear()
    give_back()
    return found


def _merged(key: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of the spans of each key, in order; touching spans become one."""
    if not len(key):
        return key, start, stop
    order = np.lexsort((start, key))
    key, start, stop = key[order], start[order].astype(np.int64), stop[order].astype(np.int64)
    group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
    reach = np.maximum.accumulate(stop + (group << 32)) - (group << 32)
    new = np.concatenate([[True], (group[1:] != group[:-1]) | (start[1:] > reach[:-1])])
    last = np.append(np.flatnonzero(new)[1:], len(key)) - 1
    return key[new], start[new], reach[last]


def _repeated_in_contexts(table: pa.Table) -> pa.Table:
    """Spans of contexts that an earlier document has too."""
    table = table.combine_chunks()
    data, offsets = flat(table.column("context").combine_chunks())
    anchor, ids, place = (table.column(c).to_numpy() for c in ("anchor", "doc_id", "place"))
    key, block, start, stop = (table.column(c).to_numpy() for c in ("row_key", "block", "start", "stop"))
    same = mix(run_hashes(data, offsets[:-1], offsets[1:]) + place.astype(np.uint64))
    covered = ids > _smallest(same, ids)
    found = [(np.flatnonzero(covered), start[covered], stop[covered])]
    # Anchors whose contexts are not all equal may hold shorter repeats.
    left = np.flatnonzero(~covered)
    of, distinct = np.unique(np.unique(np.stack([anchor[left].view(np.uint64), same[left]]), axis=1)[0], return_counts=True)
    left = left[np.isin(anchor[left].view(np.uint64), of[distinct > 1])]
    sizes = np.diff(offsets)[left]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for places, length in maximal_repeats(data[spread(offsets[left], sizes)], bounds, LENGTH, LENGTH + WINDOWS - 1):
        row = left[np.searchsorted(bounds, places, "right") - 1]
        later = ids[row] > ids[row].min()
        low = start[row] + places - bounds[np.searchsorted(bounds, places, "right") - 1]
        found.append((row[later], low[later], low[later] + length))
    row, low, high = (np.concatenate(x) for x in zip(*found))
    merged, low, high = _merged(key[row], low, high)
    blocks = dict(zip(key.tolist(), block.tolist()))
    return _spans(merged, [blocks[k] for k in merged.tolist()], low, high)


def _cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
    key, start, stop = _merged(*(spans.column(c).to_numpy() for c in ("row_key", "start", "stop")))
    first, last = (np.searchsorted(key, texts.column("row_key").to_numpy(), side) for side in ("left", "right"))
    rows = []
    for text, i, j in zip(texts.column("text"), first, last):
        text = text.as_buffer().to_pybytes() if text.is_valid else b""
        edges = [0, *np.stack([start[i:j], stop[i:j]], 1).ravel().tolist(), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        rows.append((len(text), len(text) - len(kept), list(zip(edges[1:-1:2], edges[2:-1:2])), kept))
    n, removed, spans_, kept = zip(*rows) if rows else [[]] * 4
    return pa.table({"doc_id": texts.column("doc_id"), "n_bytes": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                     "removed": pa.array([[{"start": a, "stop": b} for a, b in s] for s in spans_], pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                     "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, removed (byte spans), kept (the other bytes).

    A byte goes if a 50-byte string that covers it also starts in a document with a smaller id.
    NULL texts are empty.  NULL ids are larger than all others, and rows of one id do not touch each other.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "repeats")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) + 1
    name = "texts_" + folder[-12:]
    (rows.withColumn("row_key", F.xxhash64("doc_id", "text")).withColumn("block", F.pmod("row_key", F.lit(blocks)).cast("int"))
     .repartition(blocks, "block").write.bucketBy(blocks, "block").option("path", f"{folder}/texts").saveAsTable(name))
    texts = spark.table(name)
    buckets = blocks // 2 + 1
    replies = (texts.groupBy("block").applyInArrow(_block_anchors(buckets), "bucket int, block int, once binary, many binary")
               .groupBy("bucket").applyInArrow(_shared_anchors, "block int, bucket int, anchors binary"))
    (texts.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(partial(_contexts, buckets), FOUND)).write.parquet(f"{folder}/found")
    found = spark.read.schema(FOUND).parquet(f"{folder}/found")
    contexts, bins = found.where("anchor IS NOT NULL"), F.pmod("anchor", F.lit(4 * blocks))
    many = contexts.groupBy(F.col("anchor").alias("of")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MANY_CONTEXTS).select("of").checkpoint()
    some = not many.isEmpty()
    usual = contexts.join(many, contexts.anchor == many.of, "left_anti") if some else contexts
    usual.groupBy(bins.alias("bin")).applyInArrow(_unsettled, FOUND).write.parquet(f"{folder}/unsettled")
    rest = spark.read.schema(FOUND).parquet(f"{folder}/unsettled")
    spans = found.where("anchor IS NULL").unionByName(rest.where("anchor IS NULL")).select("row_key", "block", "start", "stop")

    def with_bytes(wanted: DataFrame) -> DataFrame:
        return texts.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(_fetched, CONTEXTS)

    # Suffix arrays take a hundred times the bytes they are of, so these groups are smaller.
    spans = spans.unionByName(with_bytes(rest.where("anchor IS NOT NULL")).groupBy(F.pmod("anchor", F.lit(16 * blocks)).alias("bin"))
                              .applyInArrow(_repeated_in_contexts, "row_key long, block int, start int, stop int"))
    if some:
        spans = spans.unionByName(_repeated_strings(with_bytes(contexts.join(many, contexts.anchor == many.of, "left_semi").drop("of"))))
    out = texts.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, removed array<struct<start:int,stop:int>>, kept binary")
    spark.sql(f"DROP TABLE {name}")  # its files stay, and the plan has found them
    return out


def _repeated_strings(contexts: DataFrame) -> DataFrame:
    """The same spans for anchors with very many contexts: each 50-byte string is a group of its own."""
    strings = (contexts.select("doc_id", "row_key", "block", "start", "context", F.explode(F.sequence(F.lit(0), F.octet_length("context") - LENGTH)).alias("i"))
               .select("doc_id", "row_key", "block", (F.col("start") + F.col("i")).alias("start"),
                       F.substring("context", F.col("i") + 1, F.lit(LENGTH)).alias("string")))
    strings = strings.select("doc_id", "row_key", "block", "start", F.xxhash64("string").alias("a"), F.hash("string").alias("b"))
    first = strings.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    return (strings.join(first, ["a", "b"]).where(F.col("doc_id") > F.col("first"))
            .select("row_key", "block", "start", (F.col("start") + LENGTH).alias("stop")))
