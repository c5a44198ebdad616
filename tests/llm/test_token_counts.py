"""Token counts of prefixes against the tokenizers library, which encodes every prefix anew."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockrecon.llm import token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts: white space of all kinds, contractions, special tokens in part and in whole, long words.
PARTS = [" ", " ", "\n", "'", "re", "ll", "s", "the", " and", "<|endoftext|>", "<|", "é", "字", "1", "23", ".", "!!", "aa", "ing", "\t", "\xa0", "　", "🙂", "tion"]
TEXTS = [None, "", " ", "It's  two\n\n spaces \t", "<|endoftext|><|endof  <|endoftext|>  <|endoftext|", "they're we'll I've 's'll", "ab" * 300, "a\x1cb \xa0 c"]


def test_counts_of_all_prefixes_equal_the_library(spark):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("prefix_tokens", F.lit("clash"))
    counted = token_counts.with_prefix_tokens(docs, VOCABULARY)
    budget, prefixes = 5, F.col("prefix_tokens")
    rows = counted.select("doc_id", "prefix_tokens", token_counts.token_count(prefixes).alias("n"), token_counts.truncated(F.col("text"), prefixes, budget).alias("cut")).collect()
    library = Tokenizer.from_file(VOCABULARY)
    for r in rows:
        text = texts[r.doc_id] or ""
        want = [len(e.ids) for e in library.encode_batch([text[:k] for k in range(1, len(text) + 1)], add_special_tokens=False)]
        assert r.prefix_tokens == want and r.n == (want[-1] if want else 0)
        assert (r.cut or "") == text[:max([k + 1 for k, n in enumerate(want) if n <= budget], default=0)]
    assert len(rows) == len(texts)


def test_no_documents(spark):
    assert token_counts.with_prefix_tokens(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
