"""The tree of shared beginnings of conversations, with totals of every subtree.

A node is a distinct sequence of first turns.  It is known by a 128-bit digest of its parent's digest
and its last turn, so one ordered pass over each conversation finds the nodes on its path.

Totals of subtrees come from a centroid decomposition of the edges to the parents.  The centroid of a
component has at least half of the component's load in its subtree, and none of its children does.
What lies in its subtree is added up and added to all nodes on the way from the centroid to the
component's top.  Then the centroid is taken out, and the parts that are left are components of their
own.  Large components are split as distributed tables, all at the same time.  Those of up to
``COMPONENT_NODES`` nodes are each finished within a task.  As loads halve, a long conversation or a
first turn that many share needs few steps.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.config import new_work_dir
from stockrecon.llm.columns import slices
from stockrecon.llm.scratch import written

COMPONENT_NODES = 20_000
ROOT = bytes(16)
IDS_TOGETHER = 10_000
PATHS = "conv_id long, depth long, n_turns long, node binary, parent binary, chars long"


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and node on its path, the root included: conv_id, depth, n_turns, node, parent, chars.

    ``chars`` are the code points of the node's last text.  ``conversations`` may add conv_ids without turns.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sizes = rows.groupBy("conv_id").agg(F.count("*").alias("n_turns"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, depth, node = None, 0, ROOT
        for batch in slices(batches, "text"):
            out = []
            for c, role, text in zip(*(batch.column(i).to_pylist() for i in ("conv_id", "role", "text"))):
                if c != conv:
                    conv, depth, node = c, 0, ROOT
                role = role.encode()
                parent, depth = node, depth + 1
                node = hashlib.blake2b(b"%b%d:%b%b" % (parent, len(role), role, text.encode()), digest_size=16).digest()
                out.append((c, depth, node, parent, len(text)))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "depth", "node", "parent", "chars"])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    below = ordered.drop("turn").mapInArrow(digest, "conv_id long, depth long, node binary, parent binary, chars long")
    if conversations is not None:
        more = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n_turns"))
        sizes = sizes.unionByName(more).groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    root = sizes.select("conv_id", F.lit(0).cast("long").alias("depth"), "n_turns", F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("chars"))
    return below.join(sizes, "conv_id").unionByName(root)


def ends_digests(steps: DataFrame) -> DataFrame:
    """Per node at which conversations end: SHA-256 of their decimal ids, ascending and joined by commas.

    Ids are dealt out by ranges of node and id and joined into long strings there, so that a node at
    which very many conversations end has few rows left to digest in order.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for node, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if not runs or runs[-1][0] != node or len(runs[-1][2]) >= IDS_TOGETHER:
                    runs.append((node, conv, []))
                runs[-1][2].append(str(conv))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in runs], pa.binary()), pa.array([r[1] for r in runs], pa.int64()), pa.array([",".join(r[2]) for r in runs], pa.string())],
                                             names=["node", "first_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == now:
                    state.update(b"," + ids.encode())
                else:
                    if now is not None:
                        done.append((now, state.hexdigest()))
                    now, state = node, hashlib.sha256(ids.encode())
            yield _digests(done)
        yield _digests([] if now is None else [(now, state.hexdigest())])

    ends = steps.where("depth = n_turns").select("node", "conv_id")
    runs = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, "node binary, first_id long, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first_id").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def _digests(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])


def centroid_sums(parents: list[int], values: list[list[int]], components: list[list[int]]) -> list[list[int]]:
    """Sums of each list of values over the subtrees within components, each listed with parents first."""
    n = len(parents)
    sums, size, part_of, todo = [[0] * n for _ in values], [0] * n, [-1] * n, list(components)
    while todo:
        part = todo.pop()
        top = part[0]
        for v in part:
            size[v] = 1
        for v in reversed(part[1:]):
            size[parents[v]] += size[v]
        centroid = next(v for v in reversed(part) if 2 * size[v] >= len(part))
        # Name the new part of each node after its top; -1: above or beside the centroid.
        parts, beneath = {}, [centroid]
        for v in part:
            above = parents[v] if v != top else -1
            part_of[v] = centroid if v == centroid else v if above == centroid else part_of[above] if above >= 0 else -1
            if v != centroid:
                parts.setdefault(part_of[v], []).append(v)
                if part_of[v] >= 0:
                    beneath.append(v)
        for value, total in zip(values, sums):
            add, v = sum(value[u] for u in beneath), centroid
            while v != top:
                total[v] += add
                v = parents[v]
            total[top] += add
        todo += parts.values()
    return sums


def with_subtree_sums(nodes: DataFrame, steps: DataFrame, values: list[str], most_nodes: int | None = None) -> DataFrame:
    """Replace each of two or more ``values`` by its sum over the node's subtree.

    ``nodes`` have node, parent, depth, conv_id (a conversation through the node) and load (rows of
    ``steps`` in the subtree).  ``steps`` give the nodes on the way to any node: those of its
    conversation at smaller depths.
    """
    most_nodes, folder, n, columns = most_nodes or COMPONENT_NODES, new_work_dir(nodes.sparkSession, "components"), 0, nodes.columns
    state = nodes.select("*", F.lit(ROOT).alias("top"), F.lit(0).cast("long").alias("top_depth"), *[F.lit(0).cast("long").alias(f"sum_{v}") for v in values])
    state = written(state, "0", folder)
    while True:
        large = written(state.groupBy("top").agg(F.count("*").alias("n"), F.max("load").alias("whole")).where(F.col("n") > most_nodes), f"large-{n}", folder)
        if large.isEmpty():
            break
        n += 1
        state = written(_split(state, large, steps, values, f"{folder}/centroids-{n}"), str(n), folder)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:  # rows come by component, parents first
            held.append(batch)
            if sum(map(len, held)) >= most_nodes:
                table = pa.Table.from_batches(held).combine_chunks()
                tops = table["top"].to_pylist()
                last = tops.index(tops[-1])  # this component may go on in the next batch
                if last:
                    yield from summed(table.slice(0, last))
                held = table.slice(last).to_batches()
        if held:
            yield from summed(pa.Table.from_batches(held))

    def summed(table: pa.Table) -> list[pa.RecordBatch]:
        place, tops, components = {v: i for i, v in enumerate(table["node"].to_pylist())}, table["top"].to_pylist(), {}
        for i, top in enumerate(tops):
            components.setdefault(top, []).append(i)
        parents = [place.get(p, -1) for p in table["parent"].to_pylist()]
        sums = centroid_sums(parents, [table[v].to_pylist() for v in values], list(components.values()))
        for v, total in zip(values, sums):
            both = [a + b for a, b in zip(total, table[f"sum_{v}"].to_pylist())]
            table = table.set_column(table.column_names.index(v), v, pa.array(array("q", both), pa.int64()))
        return table.select(columns).combine_chunks().to_batches()

    return state.repartition("top").sortWithinPartitions("top", "depth").mapInArrow(finish, nodes.schema)


def _split(state: DataFrame, large: DataFrame, steps: DataFrame, values: list[str], path: str) -> DataFrame:
    """Take the centroid out of each large component, after adding what it has beneath to the nodes above."""
    heavy = state.join(large, "top").where(2 * F.col("load") >= F.col("whole"))
    centroids = written(heavy.groupBy("top").agg(F.min_by(F.struct("node", "depth", "conv_id", "load", "top_depth"), "load").alias("c")), "chosen", path)
    inside = state.join(centroids, "top", "left")
    child = steps.select(F.col("conv_id").alias("on"), F.col("depth").alias("at"), F.col("node").alias("child"), F.col("parent").alias("under"))
    # The node one step beneath the centroid's depth on the way to each deeper node tells whether that is beneath the centroid.
    deeper = inside.where("depth > c.depth").join(child, F.expr("conv_id = on AND at = c.depth + 1"))
    sides = written(deeper.withColumn("beneath", F.expr("under = c.node")).drop("on", "at", "under"), "deeper", path)
    rest = inside.where("c IS NULL OR depth <= c.depth").withColumns({"child": F.lit(None).cast("binary"), "beneath": F.coalesce(F.expr("node = c.node"), F.lit(False))})
    totals = sides.unionByName(rest).where("beneath").groupBy("top").agg(*[F.sum(v).alias(f"add_{v}") for v in values])
    way = (centroids.join(totals, "top").join(steps.select(F.col("conv_id").alias("on"), F.col("depth").alias("at"), F.col("node").alias("passed")),
                                              F.expr("c.conv_id = on AND at <= c.depth AND at >= c.top_depth"))
           .select("passed", F.expr("if(passed = c.node, 0, c.load)").alias("less"), *[f"add_{v}" for v in values]))
    above = rest.join(way, F.col("node") == F.col("passed"), "left")
    above = above.withColumns({f"sum_{v}": F.col(f"sum_{v}") + F.coalesce(f"add_{v}", F.lit(0)) for v in values} | {"load": F.col("load") - F.coalesce("less", F.lit(0))})
    # The centroid stays as a component of its own, with nothing left to add.
    above = above.withColumns({v: F.when(F.col("beneath"), 0).otherwise(F.col(v)) for v in values} | {"top": F.expr("if(beneath, node, top)"), "top_depth": F.expr("if(beneath, depth, top_depth)")})
    sides = sides.withColumns({"top": F.expr("if(beneath, child, top)"), "top_depth": F.expr("if(beneath, c.depth + 1, top_depth)")})
    return above.select(state.columns).unionByName(sides.select(state.columns))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree of conversations (conv_id, turn, role, text), with totals of their subtrees.

    Turns are ordered by turn (NULL first), then role and text; NULL roles and texts are empty, and
    turns without a conv_id take no part.  Columns: conv_id (smallest member), depth, parent_conv_id
    (smallest member of the parent), n_convs, n_children, n_leaves, saved_tokens (code points of texts that
    members share beyond the first) and ends_sha256 (digest of the ids of members that end here).
    """
    folder = new_work_dir(turns.sparkSession, "conversation-tree")
    steps = written(paths(turns, conversations), "paths", folder)
    nodes = written(steps.groupBy("node", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.expr("n_turns - depth + 1")).alias("load")), "nodes", folder)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (nodes.join(children, "node", "left").join(above, "parent", "left").join(ends_digests(steps), "node", "left")
             .select("node", "parent", "depth", "conv_id", "load", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                     F.expr("if(n_children IS NULL, 1L, 0L)").alias("n_leaves"), F.expr("(n_convs - 1) * chars").alias("saved_tokens"),
                     F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
    return with_subtree_sums(nodes, steps, ["n_leaves", "saved_tokens"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
