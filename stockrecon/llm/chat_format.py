"""Format conversations for training, with the places that the loss covers, and read them back.

Each turn becomes ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.
Control strings inside roles and texts are escaped: every ``<|`` gets a backslash in the middle,
and one that has backslashes already gets one more, so that reading back undoes it exactly.

Turns are dealt out by conversation and sorted, then assembled column-wise: lengths of all
segments, cumulative offsets and scatter indices, and one copy of headers and contents each into
one buffer.  A conversation of any length streams through its task in parts, one for each Arrow
batch, and is never held whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.columns import flat, slices, spread, strings

START, END = b"<|im_start|>", b"<|im_end|>\n"
PARTS = "conv_id long, n_turns long, text string, loss_starts array<int>, loss_ends array<int>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One buffer of formatted turns; the turns' offsets, and where their texts start and end."""
    role, role_at = flat(roles)
    text, text_at = flat(texts)
    role_size, text_size = np.diff(role_at), np.diff(text_at)
    offsets = np.concatenate([[0], np.cumsum(len(START) + role_size + 1 + text_size + len(END))])
    starts = offsets[:-1] + len(START) + role_size + 1
    out = np.empty(offsets[-1], np.uint8)
    for header, at in ((START, offsets[:-1]), (b"\n", starts - 1), (END, starts + text_size)):
        out[at[:, None] + np.arange(len(header))] = np.frombuffer(header, np.uint8)
    out[spread(offsets[:-1] + len(START), role_size)] = role
    out[spread(starts, text_size)] = text
    return out, offsets, starts, starts + text_size


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learn_from: str = "assistant") -> DataFrame:
    """Parts of formatted conversations in order: conv_id, n_turns, text, loss_starts, loss_ends.

    The loss places are byte offsets into the part's text and cover the texts of role
    ``learn_from``.  NULL roles and texts are empty, turns of a NULL conversation form one
    conversation, NULL turns come first, and equal turns are ordered by role and text.
    """
    rows = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("raw_role"), F.coalesce(F.col(text), F.lit("")).alias("raw_text"))
    rows = (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "raw_role", "raw_text")
            .select("conv_id", F.regexp_replace(F.regexp_replace(escaped(F.col("raw_role")), r"%", "%25"), "\n", "%0A").alias("role"),
                    escaped(F.col("raw_text")).alias("text"), (F.col("raw_role") == learn_from).alias("learn")))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out, offsets, starts, ends = _assemble(batch.column("role"), batch.column("text"))
            ids = batch.column("conv_id")
            filled = ids.fill_null(0).to_numpy()
            null = ids.is_null().to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.concatenate([[True], (filled[1:] != filled[:-1]) | (null[1:] != null[:-1])]))
            bounds = np.append(first, len(batch))
            learn = np.flatnonzero(batch.column("learn").to_numpy(zero_copy_only=False))
            of = np.searchsorted(first, learn, "right") - 1  # the part that each learned turn is in
            lists = np.searchsorted(of, np.arange(len(first) + 1)).astype(np.int32)
            spans = [pa.ListArray.from_arrays(pa.array(lists), pa.array((x[learn] - offsets[first][of]).astype(np.int32))) for x in (starts, ends)]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(first)), pa.array(np.diff(bounds)), strings(out, offsets[bounds]), *spans],
                                             names=["conv_id", "n_turns", "text", "loss_starts", "loss_ends"])

    return rows.mapInArrow(assemble, PARTS)


def turns_of(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in a formatted text."""
    for turn in text.split(END.decode())[:-1]:
        role, _, said = turn.removeprefix(START.decode()).partition("\n")
        yield unescaped(role.replace("%0A", "\n").replace("%25", "%")), unescaped(said)


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Read formatted parts back, in their order, into one row per conversation.

    Digests are SHA-256: ``turns_sha256`` of role, line break, text, line break of every turn,
    ``loss_sha256`` of the text under the loss places.  They are fed part by part.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, rows = object(), None, []
        for batch in batches:
            for part in batch.to_pylist():
                if part["conv_id"] != now:
                    if state:
                        rows.append(state)
                    now, state = part["conv_id"], [part["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                raw = part["text"].encode()
                for role, text in turns_of(part["text"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for start, end in zip(part["loss_starts"], part["loss_ends"]):
                    learned = unescaped(raw[start:end].decode())
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(part["text"])
            yield _digests(rows)
            rows = []
        yield _digests([state] if state else [])

    return parts.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digests(rows: list) -> pa.RecordBatch:
    columns = zip(*[(r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]) for r in rows]) if rows else [[]] * 6
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)
