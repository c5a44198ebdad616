"""BPE, token files and top-k search against the tokenizers library and brute force."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockrecon.llm import bpe, token_files, topk_search
from stockrecon.llm.simple8b import pack, unpack

# Made-up texts with odd white space, special tokens and long words.
TEXTS = [None, "", " ", "a", "It's  two\n\n spaces \t and 12 34", "x<|endoftext|> y", "été 字　 z\x00", "ab" * 5000, "don't STOP. Don't stop!", "a\x1cb \xa0 c"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_library(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    encoded = bpe.with_token_ids(docs, path("byte_bpe_50k.json"), decoded="at_once")
    got = bpe.with_decoded_text(encoded, path("byte_bpe_50k.json")).collect()
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for r in got:
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids and r.decoded == r.at_once == (r.text or "")
    assert len(got) == len(TEXTS)


def test_token_files_read_back(spark, tmp_folder):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = [(i * 7 % 11, t) for i, t in enumerate(TEXTS)] + [(3, "again"), (None, "no id")]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{tmp_folder}/ids", path("word_bpe_49k.json"), 2, 3)
    got = sorted(token_files.read_token_files(spark, f"{tmp_folder}/ids").collect(), key=lambda r: r.start)
    at = 0
    for r, (i, t) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.doc_id, r.start, ids) == (i, at, library.encode(t or "", add_special_tokens=False).ids + [2])
        at += len(ids)
    assert len(got) == len(rows)


def test_simple8b_round_trip():
    rng = np.random.default_rng(0)
    values = np.concatenate([rng.integers(0, 1 << bits, 37, dtype=np.uint64) for bits in range(1, 63)] + [np.array([2**64 - 1, 0, 2**60], np.uint64), np.zeros(130, np.uint64)])
    for n in (0, 1, 2, 59, 60, len(values)):
        assert (unpack(*pack(values[:n])) == values[:n]).all()


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=6).tolist()) for i in range(300)] + [(i, [0.5] * 6) for i in range(300, 700)] + [(700, None), (701, [1.0, None]), (702, [float("nan")] * 6), (5, [0.1] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(vectors + vectors[:3], "vec_id long, embedding array<double>").select("vec_id", topk_search.as_integers(F.col("embedding")).alias("vector"))
    got = {}
    for r in topk_search.exact_top_k(df.where("vec_id % 100 = 0"), df, 4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    known = [(i, np.floor(np.array(v) * 1024).astype(int)) for i, v in vectors if i is not None and i not in (700, 701, 702)]
    for q, v in known:
        if q % 100 == 0:
            assert got.pop(q) == sorted(((i, int(v @ w)) for i, w in known if i != q), key=lambda x: (-x[1], x[0]))[:4]
    assert not got


def thue_morse(n, swap=False):
    """The Thue-Morse word of n letters, or its complement; polynomial hashes modulo 2^64 do not tell them apart."""
    return "".join("ab"[i.bit_count() % 2 ^ swap] for i in range(n))


def test_words_of_equal_hash_keep_their_own_ids(spark, tmp_folder):
    texts = [thue_morse(2048), thue_morse(2048, True), f"{thue_morse(2048, True)} {thue_morse(2048)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for r in bpe.with_token_ids(docs, path("byte_bpe_50k.json")).collect():
        assert r.ids == library.encode(r.text, add_special_tokens=False).ids
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    token_files.write_token_files(docs, f"{tmp_folder}/ids", path("word_bpe_49k.json"), 2, 1)
    for r in token_files.read_token_files(spark, f"{tmp_folder}/ids").collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]


def test_table_of_known_words_grows_in_many_steps():
    encoded = []

    def encode(chunks):
        encoded.extend(chunks)
        return [np.frombuffer(c.encode(), np.uint8).astype(np.int32).tobytes() for c in chunks]

    table, rng = bpe.ChunkTable(encode), np.random.default_rng(2)
    for n in (1, 50, 3, 400, 7, 7, 1000):
        texts = [" ".join(map(str, rng.integers(0, 900, n))), "", " 5 5"]
        values, _, of_text = table.look_up(pa.array(texts), bpe.word_starts)
        assert bytes(values.astype(np.uint8)).decode() == "".join(texts) and len(of_text) == 4
    assert len(encoded) == len(set(encoded)) == len(table) and len(table.levels) < 10


def test_words_are_remembered_once():
    codec = bpe.BytePairCodec(open(path("byte_bpe_50k.json"), encoding="utf-8").read())
    codec.encode(pa.array(["these words stand alone, but one"]))
    assert set(codec.pieces) == {" alone", ","}
