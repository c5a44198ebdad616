"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline


def test_one_of_many_copies_survives(spark):
    # Made-up pages: copies and near copies of one text, and pages with a menu above their own text.
    lines = [f"line {i} of a text that many pages of this source carry" for i in range(10)]
    copies = [(i, "a", "\n".join(lines)) for i in range(12)]
    near = [(20 + i, "a", "\n".join([*lines, f"seen {i}"])) for i in range(12)]
    own = [(40 + i, "a", f"menu\npage {i} has words of its own, " + " ".join(f"w{i}x{j}" for j in range(30))) for i in range(12)]
    docs = spark.createDataFrame(copies + near + own, "doc_id long, source string, text string")
    cleaned = corpus_pipeline.without_repeated_lines(spark, docs, "")
    left = {r.doc_id: r.text for r in corpus_pipeline.without_near_duplicates(spark, cleaned, "").collect()}
    assert left == {0: copies[0][2]} | {i: text.removeprefix("menu\n") for i, _, text in own}
