"""Write token ids of a corpus as packed binary shards in document order, and read them back.

A shard is a Parquet file of blocks; a block holds the ids of consecutive whole documents as
Simple-8b words (see ``simple8b``) with the documents' ids and lengths and the place of its
first id in the shard, so that blocks are decoded alone and at once.  Spark commits the files,
so a lost executor leaves no partial shard.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockrecon.llm.bpe import ChunkTable, Remembered
from stockrecon.llm.columns import slices
from stockrecon.llm.scratch import held, written
from stockrecon.llm.simple8b import pack, unpack

BLOCK_BYTES = 1 << 20  # of text
WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
BLOCKS = "shard int, block int, first_id long, doc_ids array<long>, lengths array<long>, n_words int, words binary"


class PieceEncoder:
    """Encodes with a vocabulary file of the tokenizers library whose tokens never span a space.

    A text then has the ids of its space-separated pieces, one after another, and each distinct
    piece needs encoding once.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if tokenizer.encode("a b", add_special_tokens=False).ids != [i for t in "ab" for i in tokenizer.encode(t, add_special_tokens=False).ids]:
            raise ValueError("this vocabulary keeps spaces in its tokens")
        self.tokenizer = tokenizer
        self.pieces, self.chunks = Remembered(None), ChunkTable(self.encode_chunks)
        self.lower = tokenizer.encode("Aé.", add_special_tokens=False).ids == [i for t in ("aé", ".") for i in tokenizer.encode(t, add_special_tokens=False).ids]

    def pieces_of(self, chunk: str) -> tuple[str, ...]:
        """A word's ids do not depend on its capitals or on the full stop behind it."""
        m = WORD.fullmatch(chunk) if self.lower else None
        return (chunk,) if m is None else (m[1].lower(), m[2]) if m[2] else (m[1].lower(),)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Pieces not seen before are encoded in one call."""
        cut = [self.pieces_of(chunk.strip(" \n")) for chunk in chunks]
        known = {p: self.pieces.get(p) or self.pieces.older.get(p) for pieces in cut for p in pieces}
        if unknown := [p for p, ids in known.items() if ids is None]:
            encoded = self.tokenizer.encode(unknown, is_pretokenized=True, add_special_tokens=False)
            ids, ends = np.array(encoded.ids, np.int32).tobytes(), np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(unknown) + 1)) * 4
            for piece, i, j in zip(unknown, ends.tolist(), ends[1:].tolist()):
                known[piece] = self.pieces.keep(piece, ids[i:j])
        return [b"".join(map(known.__getitem__, pieces)) for pieces in cut]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the n + 1 offsets of the texts."""
        ids, chunks, of_text = self.chunks.look_up(texts, lambda data: np.flatnonzero((data == 32) | (data == 10)))
        return ids, chunks[of_text]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, shards: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write ``shards`` files by ascending id.

    NULL texts are empty.  NULL ids come first; rows of one id are ordered by their text.  The
    corpus is dealt out by ranges of the id and sorted within, so no task sees more than a shard.
    """
    spec = docs.sparkSession.sparkContext.broadcast(open(vocabulary, encoding="utf-8").read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, shard, first = held(PieceEncoder, spec.value), TaskContext.get().partitionId(), 0
        for block, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            ids, offsets = tokens.encode(batch.column("text"))
            ids, lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
            words, n_words = pack(ids)
            row = [[shard], [block], [first], [batch.column("doc_id").to_pylist()], [lengths], [n_words], [words]]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, types)], names=["shard", "block", "first_id", "doc_ids", "lengths", "n_words", "words"])
            first += len(ids)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    (rows.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids in all documents before it), ids (32-bit little-endian, end to end)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = written(sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")), "shard-starts")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                offsets = np.concatenate([[0], np.cumsum(b["lengths"], dtype=np.int64)])
                ids = unpack(b["words"], b["n_words"]).astype("<u4").view(np.uint8)
                column = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array(b["doc_ids"], pa.int64()), pa.array(b["shard_start"] + b["first_id"] + offsets[:-1]), column], names=["doc_id", "start", "ids"])

    return blocks.join(starts, "shard").mapInArrow(decode, "doc_id long, start long, ids binary")
