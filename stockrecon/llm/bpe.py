"""Byte-level BPE encoding and decoding of text columns.

A text is cut into pieces (words with their leading space, digits, punctuation, white space).
The bytes of a piece form a doubly linked list of symbols; a priority queue holds the merge
rank of every neighbouring pair.  The lowest rank is merged first, the leftmost of equals, and
queue entries whose symbols have changed since are skipped.  So a piece of n bytes costs
O(n log n), however long it is.  Words repeat a lot, so each worker keeps the ids of those it
has seen, up to a bound.  Decoding concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from stockrecon.llm.columns import flat, slices, spread
from stockrecon.llm.scratch import give_back, held
from stockrecon.llm.shingles import equal_runs, run_hashes

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED_PIECES, REMEMBERED_CHUNKS = 50_000, 2_500_000
ENCODED_BYTES = 1 << 18  # of text at once; the arrays made for it take some fifty times as much
# ASCII white space, and the first bytes of all other white space in UTF-8.
MAYBE_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])


def word_starts(data: np.ndarray) -> np.ndarray:
    """Spaces before a word: a piece begins at each, whatever stands around it."""
    return np.flatnonzero((data[:-1] == 32) & ~MAYBE_SPACE[data[1:]])


def byte_letters() -> dict[int, str]:
    """The letter by which vocabulary files of this kind write each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class Remembered(dict):
    """Encoded ids of pieces as int32 bytes.

    When full, the pieces seen since the last time stay as the older half, and those before go.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        return self.keep(piece, self.encode(piece) if ids is None else ids)

    def keep(self, piece: str, ids: bytes) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class Growing:
    """An array that is extended at its end, and copied only when it has grown by half."""

    def __init__(self, dtype, first=()):
        self.held, self.size = np.array(first, dtype), len(first)

    def extend(self, more: np.ndarray) -> None:
        size = self.size + len(more)
        if size > len(self.held):
            held = np.empty(size + size // 2, self.held.dtype)
            held[:self.size] = self.values()
            self.held = held
        self.held[self.size:size] = more
        self.size = size

    def values(self) -> np.ndarray:
        return self.held[:self.size]


class ChunkTable:
    """Values (int32, such as token ids) of whole columns of texts that can be cut into chunks valued alone.

    Chunks are looked up by 64-bit hashes of their bytes, for all texts at once, and only those not
    met before are encoded.  Every chunk is then compared with the bytes that its hash stands for,
    so that words of equal hash keep values of their own.  When full, the table starts anew.

    Chunks are numbered as they come.  Their hashes lie in a few sorted levels, each more than twice
    as long as the next, so that new ones are merged with about as many others and never with all.
    """

    def __init__(self, encode):
        self.encode = encode  # of chunks: their values as int32 bytes
        self.clear()

    def clear(self) -> None:
        self.levels = []  # hashes in order, and the number of the chunk of each
        self.ids, self.bytes = Growing(np.int32), Growing(np.uint8)
        self.id_ends, self.byte_ends = Growing(np.int32, [0]), Growing(np.int32, [0])  # those of chunk n begin at place n

    def __len__(self) -> int:
        return self.id_ends.size - 1

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash's chunk; -1 if it was not met before."""
        out = np.full(len(hashes), -1)
        for known, numbers in self.levels:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            same = known[at] == hashes
            out[same] = numbers[at[same]]
        return out

    def _add(self, hashes: np.ndarray, values: np.ndarray, sizes: np.ndarray, chunks: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Keep new chunks, whose hashes come in order; returns their numbers."""
        numbers = np.arange(len(self), len(self) + len(hashes), dtype=np.int32)
        self.id_ends.extend(self.ids.size + np.cumsum(sizes))
        self.byte_ends.extend(self.bytes.size + np.cumsum(n_bytes))
        self.ids.extend(values)
        self.bytes.extend(chunks)
        level = hashes, numbers
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            both = [np.concatenate(x) for x in zip(self.levels.pop(), level)]
            order = np.argsort(both[0], kind="stable")
            level = both[0][order], both[1][order]
        self.levels.append(level)
        return numbers

    def look_up(self, texts: pa.Array, cuts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All values end to end, the offsets of the m chunks in them (m + 1), and of the n texts in the chunks (n + 1).

        ``cuts``: where chunks may begin, given the bytes.
        """
        data, offsets = flat(texts)
        begins = np.zeros(len(data), bool)
        begins[cuts(data)] = begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        hashes, first, of = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self) + len(hashes) > REMEMBERED_CHUNKS:
            self.clear()
        numbers = self._numbers(hashes)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            i, j = starts[first[new]], ends[first[new]]
            numbers[new] = self._add(hashes[new], *self._encoded(data, i, j), data[spread(i, j - i)], j - i)
        number, ids = numbers[of], self.ids.values()
        value_at, byte_at = (x.values()[number].astype(np.int64) for x in (self.id_ends, self.byte_ends))
        sizes, n_bytes = self.id_ends.values()[number + 1] - value_at, self.byte_ends.values()[number + 1] - byte_at
        other = np.flatnonzero(~equal_runs(data, starts, ends - starts, self.bytes.values(), byte_at, n_bytes))
        if len(other):
            values, sizes[other] = self._encoded(data, starts[other], ends[other])
            value_at[other] = len(ids) + np.cumsum(sizes[other]) - sizes[other]
            ids = np.concatenate([ids, values])
        return ids[spread(value_at, sizes)], np.concatenate([[0], np.cumsum(sizes)]), np.searchsorted(starts, offsets)

    def _encoded(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.encode([data[i:j].tobytes().decode() for i, j in zip(starts.tolist(), ends.tolist())])
        return np.frombuffer(b"".join(encoded), np.int32), np.array([len(x) // 4 for x in encoded])


class BytePairCodec:
    """Encodes and decodes with the vocabulary, merges and special tokens of a JSON file."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("a byte-level BPE vocabulary is needed")
        letters = byte_letters()
        byte_of = {c: b for b, c in letters.items()}
        vocab = model["vocab"]
        self.symbol = [vocab[letters[b]] for b in range(256)]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(" " in t for t in self.special):
            raise ValueError("special tokens with spaces are not supported")
        known = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items() if i not in self.special.values()}
        known |= {i: t.encode() for t, i in self.special.items()}
        self.bytes_of = [known.get(i, b"") for i in range(max(known) + 1)]
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pieces = Remembered(lambda piece: np.array(self.merge(piece.encode()), np.int32).tobytes())
        self.chunks = ChunkTable(lambda chunks: list(map(self.encode_chunk, chunks)))

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece.

        A queue entry is a rank and, in its low bits, a place.  Place n, whose symbol is -1, stands
        before the first and after the last; no pair with it has a rank.
        """
        symbols = [self.symbol[b] for b in piece]
        n, rank_of, bits = len(symbols), self.ranks.get, len(symbols).bit_length()
        after, before = list(range(1, n + 1)), [n, *range(n)]
        queue = [rank << bits | i for i in range(n - 1) if (rank := rank_of(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(queue)
        symbols.append(-1)
        while queue:
            entry = heapq.heappop(queue)
            i = entry & (1 << bits) - 1
            j = after[i] if symbols[i] >= 0 else n
            if rank_of(symbols[i] << 32 | symbols[j]) != entry >> bits:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = symbol, _ = self.merged[entry >> bits], -1
            k, h = after[j], before[i]
            after[i], before[k] = k, i
            if (rank := rank_of(symbol << 32 | symbols[k])) is not None:
                heapq.heappush(queue, rank << bits | i)
            if (rank := rank_of(symbols[h] << 32 | symbol)) is not None:
                heapq.heappush(queue, rank << bits | h)
        return [s for s in symbols if s >= 0]

    def encode_chunk(self, chunk: str) -> bytes:
        def plain(text: str) -> bytes:
            pieces = PIECES.findall(text)
            if len(pieces) == 1 and pieces[0] not in self.pieces:  # the table of chunks keeps it
                return self.pieces.encode(pieces[0])
            return b"".join(map(self.pieces.__getitem__, pieces))

        if not self.split or not any(t in chunk for t in self.special):
            return plain(chunk)
        return b"".join(np.int32(self.special[part]).tobytes() if part in self.special else plain(part) for part in self.split.split(chunk))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the n + 1 offsets of the texts."""
        ids, chunks, of_text = self.chunks.look_up(texts, word_starts)
        return ids, chunks[of_text]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def with_token_ids(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of every whole text; NULL and empty texts have none.

    ``decoded`` names a column for the text that the ids stand for, found in the same pass.

    ``vocabulary``: path of the JSON file, read here and sent to the tasks.  An existing column
    ``ids`` is replaced; all others are kept.  Rows are independent, so nothing is shuffled.
    """
    spec = df.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())
    df = df.drop(ids, *[decoded] * bool(decoded))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = held(BytePairCodec, spec.value)
        for batch in slices(batches, text, ENCODED_BYTES):
            values, offsets = bpe.encode(batch.column(text))
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
            more = {ids: column}
            if decoded:
                more[decoded] = pa.array([bpe.decode(values[i:j].tolist()) for i, j in zip(offsets, offsets[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, *more.values()], names=[*batch.schema.names, *more])
        give_back()

    return df.mapInArrow(encode, f"{_schema(df)}`{ids}` array<int>" + f", `{decoded}` string" * bool(decoded))


def with_decoded_text(df: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for; NULL ids decode as an empty text."""
    spec = df.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())
    df = df.drop(decoded)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = held(BytePairCodec, spec.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [bpe.decode(x.values.to_numpy(zero_copy_only=False).tolist()) if x.is_valid else "" for x in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, decoded])

    return df.mapInArrow(decode, f"{_schema(df)}`{decoded}` string")


def _schema(df: DataFrame) -> str:
    return "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in df.schema)
