"""Language, chat, line and benchmark operators on small tables with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from stockrecon.llm import chat_format, decontamination, language_id, line_dedup

# Made-up sentences.
ENGLISH = ["the cat sat on the mat and then it went home", "what is the name of that old house over there", "they have been walking with their friends"]
GERMAN = ["der hund ist nicht mehr in dem garten gewesen", "wir haben heute noch keine zeit für das spiel", "sie gehen jetzt nach hause und schlafen"]


def test_language(spark):
    labelled = spark.createDataFrame([(t, x) for x, ts in (("en", ENGLISH), ("de", GERMAN)) for t in ts] + [(None, "en"), ("1 2", "fr"), ("x", None)], "text string, lang string")
    samples = language_id.labelled_samples(labelled)
    assert set(samples) == {"en", "de"}
    rows = [("The old cat went home", "en"), ("DER HUND IST NICHT im garten", "de"), ("the house " * 4000, "en"), (None, "und"), ("", "und"), ("12 ?!", "und"), ("字", "de")]
    got = language_id.with_language(spark.createDataFrame(rows, "text string, lang_pred string"), samples).collect()
    assert [r.lang_pred for r in got] == [x for _, x in rows] and all(0 <= r.lang_score <= 1 for r in got)
    assert language_id.with_language(spark.createDataFrame([], "text string"), {}).count() == 0


def test_copies_do_not_crowd_out_samples(spark):
    # Made-up texts, each with more copies than passages are taken.
    texts = [f"text {x}" for x in ("one", "two", "three", "four")]
    labelled = spark.createDataFrame([(t, "en") for t in texts for _ in range(9)], "text string, lang string")
    sample = language_id.labelled_samples(labelled, passages=4)["en"]
    assert sorted(sample.replace("text", "").split()) == ["four", "one", "three", "two"]


def test_chat_round_trip(spark):
    # Made-up turns with control strings and odd roles.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<\\|a <\\\\| é\n"), (1, 1, "assistant", "<\\|a <\\\\| é\n"), (2, 0, None, None),
             (2, 1, "a\nb%0A", "x"), (None, None, "assistant", "y"), *[(3, i, "assistant", "long " * 50) for i in range(12000)]]
    got = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in {t[0] for t in turns}:
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))


def test_repeated_lines(spark):
    pages = [("a", f"menu\nown {i}\n\n menu ") for i in range(8)] + [("a", None), ("a", ""), ("b", "menu\nfew"), (None, "menu"), *[("c", "menu" if i < 5 else f"own {i}") for i in range(60)]]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame([(*p, "x") for p in pages], "source string, text string, site string")).collect()
    assert sorted((str(r.source), str(r.text), r.lines_dropped) for r in got) == sorted(
        [("a", f"own {i}\n", 2) for i in range(8)] + [(str(s), str(t), 0) for s, t in pages[8:]])
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "source string, text string")).count() == 0


def test_repeated_lines_by_host_against_plain_python(spark):
    # Made-up pages with clashing column names, addresses without a host, and copies.
    rng = random.Random(5)
    urls = ["http://A.example/x", "https://a.example/y?q=1", "http://b.example", "no address", None]
    pages = [(i, rng.choice(urls[:1] * 6 + urls), "\n".join(rng.choice(["menu", " menu", "", f"own {i}", "now and then", "é"] + [f"l{n}" for n in range(40)])
                                                          for _ in range(rng.randrange(6)))) for i in range(300)]
    host = lambda url: url.split("/")[2].lower() if url and "//" in url else None
    sites, held = Counter(host(u) for _, u, _ in pages), Counter()
    for _, url, text in pages:
        held.update({(host(url), line.strip()) for line in text.split("\n") if line.strip()})
    often = {key for key, n in held.items() if n >= 5 and n > 0.1 * sites[key[0]]}
    expected = {i: "\n".join(line for line in text.split("\n") if (host(url), line.strip()) not in often) for i, url, text in pages}
    names = ["page", "url", "text", "site", "of", "repeated", "cleaned", "_lines", "a.b", "lines_dropped"]
    docs = spark.createDataFrame([(*p, *range(7)) for p in pages], names)
    got = line_dedup.drop_repeated_lines(docs, line_dedup.host("url"))
    rows = got.collect()
    assert got.columns == names and {r.page: r.text for r in rows} == expected and all(tuple(r[3:9]) == tuple(range(6)) for r in rows)
    lost = {i: sum((host(url), line.strip()) in often for line in text.split("\n")) for i, url, text in pages}
    assert often and {r.page: r.lines_dropped for r in rows} == lost


def test_benchmark_with_other_values(spark):
    # A made-up question, then the same with other names, numbers and units.
    item = "On Monday morning Alice bought 12 apples and gave 5 kg of them to her brother Bob, so how many apples does Alice have left?"
    changed = item.replace("Alice", "Carla").replace("Bob", "Dan").replace("12", "340").replace("5 kg", "7 lb")
    mixed = item.replace("Alice", "Carla", 1)
    docs = [(1, f"Some text before. {item} And after."), (2, f"intro words here {changed}"), (3, "nothing of that kind is in this text at all, only other words"), (4, None), (5, ""), (1, item), (6, mixed), (None, item)]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, items int")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    assert sorted(str(r.doc_id) for r in decontamination.find_contaminated(docs, bench).collect()) == ["1", "1", "2", "None"]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()) == [3, 4, 5, 6]
    assert decontamination.find_contaminated(docs, bench.limit(0)).count() == 0


def test_benchmark_values_that_become_equal_or_differ_once(spark):
    # Made-up questions: two numbers become one, and one of two mentions of a name changes in a long text.
    sums = "a farmer has 3 cows and 5 goats in the barn, how many animals are there in all"
    story = "every day Alice walks along the river to the market where she buys fresh bread and cheese, then Alice goes home"
    bench = spark.createDataFrame([(1, sums), (2, story)], "item_id long, text string")
    docs = spark.createDataFrame([(1, sums.replace("3", "4").replace("5", "4")), (2, story.replace("Alice", "Carla", 1))], "doc_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_contaminated(docs, bench).collect()) == [1, 2]


def test_short_benchmark_items_at_every_place(spark):
    # Made-up questions of eight words and of four; the last item fits any number.
    bench = spark.createDataFrame([(1, "which river flows through the old town centre"), (2, "who wrote this poem?"), (3, "12")], "item_id long, text string")
    docs = [(10 * k + i, "so " * i + item) for k, item in ((1, bench.first().text), (2, "Who wrote this poem")) for i in range(5)]
    docs = spark.createDataFrame([*docs, (30, "who wrote that poem in 1990"), (31, "so Ann wrote this poem")], "doc_id long, text string")
    got = {r.doc_id: [x.item for x in r["items"]] for r in decontamination.find_contaminated(docs, bench).collect()}
    assert got == {10 * k + i: [k] for k in (1, 2) for i in range(5)}
