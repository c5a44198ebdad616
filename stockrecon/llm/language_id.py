"""Tell the language of texts by cross-parsing.

For each language a suffix automaton of labelled text is built.  A new text is cut into the
longest phrases that occur in that text, greedily from its start; the fewer phrases it takes,
the closer the language.  Phrase counts are normalised by the length of the text and the size of
the labelled text: phrases * log2(size) / length estimates the cross entropy in bits per letter.

The automata are walked as one dense table (state and letter to next state and whether a phrase
ended there), for thousands of text segments at a time with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.llm.columns import flat, slices
from stockrecon.llm.scratch import release

SEGMENT = 512
NO_LANGUAGE = "und"


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``text`` from state 0."""
    follow, link, length, last = [{}], [-1], [0], 0
    for c in text.tolist():
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[q] != length[p] + 1:
                clone = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = clone
                    p = link[p]
                link[q] = q = clone
            link[new] = q
        last = new
    return follow


class CrossParser:
    """The automata of all languages as one table, and the letters that they know."""

    def __init__(self, samples: dict[str, str], most_letters: int = 250):
        self.languages = sorted(samples)
        texts = {x: normalised(samples[x]) for x in self.languages}
        letters, counts = np.unique(np.concatenate([np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in texts.values()]), return_counts=True)
        self.letters = np.sort(letters[np.argsort(-counts, kind="stable")[:most_letters]])
        tables, self.roots, self.bits, at = [], [], [], 0
        for x in self.languages:
            codes = self.codes(texts[x])
            follow = suffix_automaton(codes)
            table = np.full((len(follow), len(self.letters) + 1), -1, np.int64)
            for state, nexts in enumerate(follow):
                table[state, list(nexts)] = list(nexts.values())
            restart = np.where(table[0] >= 0, table[0], 0)  # a phrase begins with this letter, if it is known
            tables.append(np.where(table >= 0, (table + at) << 1, (restart + at) << 1 | 1))
            self.roots.append(at)
            self.bits.append(np.log2(len(codes) + 1))
            at += len(follow)
        self.table = np.concatenate(tables).astype(np.int32).ravel()

    def codes(self, text: str) -> np.ndarray:
        """Letters as numbers; all unknown ones share the last."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[at] == points, at, len(self.letters))

    def phrases(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases that each text takes in each language.  A phrase also ends with its segment."""
        sizes = np.diff(offsets)
        pieces = -(-sizes // SEGMENT)
        first = np.cumsum(pieces) - pieces
        text = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(text)) - first[text]
        start = offsets[text] + piece * SEGMENT
        length = np.minimum(SEGMENT, offsets[text + 1] - start)
        order = np.argsort(-length, kind="stable")
        start, active = start[order], np.searchsorted(-length[order], -np.arange(SEGMENT), "left")
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(start), 1)
        ended = np.ones(state.shape, np.int32)
        width = len(self.letters) + 1
        for i in range(int(length.max(initial=0))):
            k = active[i]
            step = self.table[state[:, :k] * width + codes[start[:k] + i]]
            ended[:, :k] += step & 1
            state[:, :k] = step >> 1
        total = np.zeros((len(self.roots), len(sizes)))
        for language, counts in zip(total, ended):
            language += np.bincount(text[order], counts, len(sizes))
        return total.T


def normalised(text: str) -> str:
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def labelled_samples(docs: DataFrame, text: str = "text", language: str = "lang", passages: int = 40,
                     passage_chars: int = 1000) -> dict[str, str]:
    """At most ``passages`` passages of ``passage_chars`` letters of every language.

    The texts are those with the smallest hashes, so that every distinct text has the same chance
    whatever its place and however many copies it has.  Only hashes are ranked, and only the chosen
    passages are sent on.
    """
    rows = (docs.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
            .select(F.col(language).alias("language"), F.xxhash64(text).alias("key"), F.substring(text, 1, passage_chars).alias("passage")))
    first = Window.partitionBy("language").orderBy("key")
    chosen = rows.select("language", "key").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= passages)
    rows = rows.join(F.broadcast(chosen), ["language", "key"]).dropDuplicates(["language", "key"])
    samples: dict[str, list] = {}
    for r in rows.orderBy("language", "n").collect():
        samples.setdefault(r.language, []).append(r.passage)
    return {x: " ".join(passages) for x, passages in samples.items()}


def with_language(docs: DataFrame, samples: dict[str, str], text: str = "text", predicted: str = "lang_pred",
                  score: str = "lang_score") -> DataFrame:
    """Add the language of every whole text and a score from 0 to 1.

    The score is the share of phrases that the best language saves against the next one; it is 0
    for ``und``, the result for texts that are NULL or have no letter, and 1 if only one language
    was learned.  The first language in order wins a tie.  Columns of the new names are replaced.
    """
    docs = docs.drop(predicted, score)
    model = docs.sparkSession.sparkContext.broadcast(CrossParser(samples) if samples else None)
    schema = "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in docs.schema)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        parser = model.value
        for batch in slices(batches, text, 2 << 20):
            texts = pc.fill_null(batch.column(text), "")
            known = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            names, scores = np.full(len(batch), NO_LANGUAGE, object), np.zeros(len(batch))
            if parser and known.any():
                lower = pc.replace_substring_regex(pc.utf8_lower(texts), r"\PL+", " ")
                offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(lower).to_numpy())])
                taken = parser.phrases(parser.codes(flat(lower)[0].tobytes().decode()), offsets) * parser.bits
                ranked = np.sort(taken, 1)
                names[known] = np.array(parser.languages, object)[np.argmin(taken, 1)][known]
                scores[known] = (1 - ranked[:, 0] / ranked[:, 1])[known] if len(parser.languages) > 1 else 1.0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], names=[*batch.schema.names, predicted, score])

    return docs.mapInArrow(tell, f"{schema}`{predicted}` string, `{score}` double")
