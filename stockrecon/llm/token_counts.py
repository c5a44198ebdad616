"""Exact token counts of every prefix of a text, so that limits and budgets need no new encoding.

The ids of a piece (a word, number, run of punctuation or white space) end in one token at each of
its prefixes, and what stands before that token is encoded as a prefix too.  So the counts follow
by dynamic programming over places: from each place, every token that may follow the last one there
leads to a later place with one token more.  Two tokens may stand side by side if encoding their
joined bytes gives these two again, which each worker remembers.  A piece of n bytes costs O(n) steps
for a longest token of fixed size.

Counts are those of encoding the prefix as a text of its own.  Cutting a text can change its last
piece: white space before a word, half a contraction and half a special token are counted as they
would then be split.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from stockrecon.llm.bpe import PIECES, BytePairCodec, ChunkTable, Remembered
from stockrecon.llm.columns import slices
from stockrecon.llm.scratch import held

SPACES = regex.compile(r"\s\s+(?=\S)")
HALF_CONTRACTIONS = {"'re", "'ve", "'ll"}  # their first two characters are two pieces
REMEMBERED_PAIRS = 1_000_000
UNMADE = (-1, -1, -1)  # rank and parts of a single byte
# The bytes after the first one of all white space outside ASCII, by first byte.
WIDE_SPACES = {0xC2: ["85", "A0"], 0xE1: ["9A80"], 0xE2: [*(f"80{b:X}" for b in range(0x80, 0x8B)), "80A8", "80A9", "80AF", "819F"], 0xE3: ["8080"]}


def lone_spaces(data: np.ndarray) -> np.ndarray:
    """Spaces with no white space beside them: a piece begins at each, in the whole text and in all prefixes."""
    space = (data == 32) | (data >= 9) & (data <= 13) | (data >= 28) & (data <= 31)
    for lead, rests in WIDE_SPACES.items():
        at = np.flatnonzero(data == lead)
        for rest in map(bytes.fromhex, rests):
            found = at[at + len(rest) < len(data)]
            for i, b in enumerate(rest, 1):
                found = found[data[found + i] == b]
            space[found[:, None] + np.arange(len(rest) + 1)] = True
    around = np.concatenate([[False], space, [False]])
    return np.flatnonzero((data == 32) & ~around[:-2] & ~around[2:])


class PrefixCounter:
    """Counts the tokens of prefixes with the vocabulary of a byte-level BPE file."""

    def __init__(self, spec: str):
        self.codec = BytePairCodec(spec)
        special = set(self.codec.special.values())
        if any(a != b and a in b for a in self.codec.special for b in self.codec.special):
            raise ValueError("special tokens inside other special tokens are not supported")
        # A tree of all tokens by their bytes: each node maps a byte to a token (-1: none ends there) and the next node.
        self.tokens, self.longest = {}, max(map(len, self.codec.bytes_of))
        for token in sorted({t: i for i, t in enumerate(self.codec.bytes_of) if t and i not in special}.items()):
            node = self.tokens
            for b in token[0][:-1]:
                node = node.setdefault(b, (-1, {}))[1]
            node[token[0][-1]] = (token[1], {})
        self.made = {self.codec.merged[rank]: (rank, pair >> 32, pair & 0xFFFFFFFF) for pair, rank in self.codec.ranks.items()}
        if any(self.made.get(part, UNMADE)[0] >= rank for rank, *parts in self.made.values() for part in parts):
            raise ValueError("merges must follow those of their parts")
        self.beside: dict[int, bool] = {}
        self.pieces = Remembered(self.count_piece)
        self.chunks = ChunkTable(lambda chunks: [array("i", self.count_chunk(c)).tobytes() for c in chunks])

    def may_follow(self, last: int, token: int) -> bool:
        """Find out and remember whether a token stays as it is when encoded together with the one before it (-1: none)."""
        if len(self.beside) >= REMEMBERED_PAIRS:
            self.beside.clear()
        if last < 0:
            fits = self.codec.merge(self.codec.bytes_of[token]) == [token]
        else:
            fits = self.beside.get(-1 << 32 | token)
            fits = (self.may_follow(-1, token) if fits is None else fits) and self.stay_apart(last, token)
        self.beside[last << 32 | token] = fits
        return fits

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins two tokens while they are built.

        Their merges are undone, the latest first.  The symbols that touch at a time must not have a merge
        that would have come before the one undone last; of equal ranks, the leftmost comes first.
        """
        before = len(self.codec.merged)
        while True:
            rank = self.codec.ranks.get(left << 32 | right)
            if rank is not None and rank < before:
                return False
            (left_rank, _, ends), (right_rank, begins, _) = self.made.get(left, UNMADE), self.made.get(right, UNMADE)
            if left_rank > right_rank:
                left, before = ends, left_rank
            elif right_rank >= 0:
                right, before = begins, right_rank + 1
            else:
                return True

    def count_piece(self, piece: str) -> list[int]:
        """Token counts of a piece's prefixes of 1, 2, ... characters."""
        data, longest, beside = piece.encode(), self.longest, self.beside
        n = len(data)
        counts, last = [0] * (n + 1), [-1] * (n + 1)
        for i in range(n):
            before, node = last[i], self.tokens
            for j, b in enumerate(data[i:i + longest], i + 1):
                if b not in node:
                    break
                token, node = node[b]
                if token >= 0 and last[j] < 0:
                    fits = beside.get(before << 32 | token)
                    if self.may_follow(before, token) if fits is None else fits:
                        counts[j], last[j] = counts[i] + 1, token
        if piece in HALF_CONTRACTIONS:
            counts[2] = 2
        if len(piece) == n:
            return counts[1:]
        return [c for c, b in zip(counts[1:], [*data[1:], 0]) if b & 0xC0 != 0x80]

    def count_plain(self, text: str) -> list[int]:
        """Token counts of the prefixes of a text without special tokens."""
        found = PIECES.findall(text)
        if len(found) == 1:
            return self.pieces[text]
        out, total = [], 0
        for piece in found:
            counts = self.pieces[piece]
            out += [total + c for c in counts] if total else counts
            total += counts[-1]
        for run in SPACES.finditer(text):  # a prefix that ends in white space has all of it in one piece
            out[run.end() - 1] = (out[run.start() - 1] if run.start() else 0) + self.pieces[run[0]][-1]
        return out

    def count_chunk(self, chunk: str) -> list[int]:
        """Token counts of all prefixes of a chunk.  Until a special token is complete, it is ordinary text."""
        if not any(t in chunk for t in self.codec.special):
            return self.count_plain(chunk)
        out, total, parts = [], 0, [*self.codec.split.split(chunk), ""]
        for text, special in zip(parts[::2], parts[1::2]):
            counts = self.count_plain(text + special[:-1])
            out += [total + c for c in counts]
            if special:
                total += (counts[len(text) - 1] if text else 0) + 1
                out.append(total)
        return out

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The counts of all prefixes of all texts end to end, and the n + 1 offsets of the texts."""
        values, ends, of_text = self.chunks.look_up(texts, lone_spaces)
        totals = np.concatenate([[0], np.cumsum(values[ends[1:] - 1], dtype=np.int64)])  # of the chunks before each
        before = totals[:-1] - np.repeat(totals[of_text[:-1]], np.diff(of_text))
        return (values + np.repeat(before, np.diff(ends))).astype(np.int32), ends[of_text]


def with_prefix_tokens(df: DataFrame, vocabulary: str, text: str = "text", prefixes: str = "prefix_tokens") -> DataFrame:
    """Add the token counts of the prefixes of 1, 2, ... characters of every whole text.

    NULL and empty texts have no prefixes.  ``vocabulary``: path of the JSON file, read here and sent
    to the tasks.  An existing column ``prefixes`` is replaced.  Nothing is shuffled.
    """
    spec = df.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())
    df = df.drop(prefixes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = held(PrefixCounter, spec.value)
        for batch in slices(batches, text):
            counts, offsets = tokens.count(batch.column(text))
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, prefixes])

    return df.mapInArrow(count, StructType([*df.schema.fields, StructField(prefixes, ArrayType(IntegerType()))]))


def token_count(prefixes: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefixes, F.lit(-1)), F.lit(0)).cast("long")


def longest_prefix(prefixes: Column, budget: Column | int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    budget = budget if isinstance(budget, Column) else F.lit(budget)
    from_end = F.array_position(F.reverse(F.transform(prefixes, lambda n: n <= budget)), True)
    return F.when(from_end > 0, F.size(prefixes) - from_end + 1).otherwise(0)


def truncated(text: Column, prefixes: Column, budget: Column | int) -> Column:
    """The longest beginning of a text with at most ``budget`` tokens."""
    return F.substring(text, F.lit(1), longest_prefix(prefixes, budget).cast("int"))
