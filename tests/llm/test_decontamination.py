"""Benchmark items in documents, against a plain version that lays every item at every place."""

from __future__ import annotations

import random
import time

import regex

from stockrecon.llm import decontamination
from stockrecon.llm.decontamination import UNITS, WINDOW


def plain(text: str) -> list[str]:
    return regex.sub(r"\s+", " ", text).strip(" ").split(" ")


def template(text: str) -> list[str]:
    t = " ".join(plain(text))
    t = regex.sub(r"(?<![.!?:] |^)(?<= )\p{Lu}[\p{L}'-]*", "<p>", t)
    t = regex.sub(r"(?<![^ ])[^\p{L} ]*\p{Nd}[^ ]*", "<n>", t)
    t = regex.sub(rf"(?i)(?<=<n> )(?:{UNITS})(?=[.,;:!?]*(?: |$))", "<u>", t)
    return regex.sub(r"[^\p{L}<> ]+", "", t).lower().split(" ")


def bare(word: str) -> str:
    return regex.sub(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}%]+$", "", word).lower()


def literal(word: str) -> bool:
    return word != "" and not word.startswith("<")


def words_found(item: str, text: str) -> int:
    """The largest number of the item's words that count in one place, or 0."""
    ours, theirs, our_plain, their_plain = template(item), template(text), plain(item), plain(text)
    size, best = min(len(ours), WINDOW), 0
    if len(ours) < WINDOW and not any(map(literal, ours)):
        return 0
    for shift in range(1 - len(ours), len(theirs)):
        inside = [j for j in range(len(ours)) if 0 <= j + shift < len(theirs)]
        same = {j for j in inside if ours[j] == theirs[j + shift]}
        written = {j for j in inside if bare(our_plain[j]) == bare(their_plain[j + shift])}

        def met(at: int) -> bool:
            window = range(at, at + size)
            if any(literal(ours[j]) for j in window) and same.issuperset(window):
                return True
            if at == 0 and 0 <= shift < len(theirs) and theirs[shift] == "<p>" and any(literal(ours[j]) for j in window[1:]) and same.issuperset(window[1:]):
                return True
            return same.issuperset(window) and written.issuperset(window) and not any(literal(ours[j]) for j in window)

        if not any(met(at) for at in range(len(ours) - size + 1)):
            continue
        agree = same | (written & {0})
        slots = {(ours[j], bare(our_plain[j]), bare(their_plain[j + shift])) for j in agree if ours[j].startswith("<")}
        run = "".join("=" if j in agree and not ours[j].startswith("<") else "." for j in range(len(ours)))
        fits = len({s[:2] for s in slots}) == len(slots) or "=" * 13 in run
        if fits and (len(ours) >= WINDOW or len(agree) == len(ours)) and (len(agree) >= 13 or 2 * len(agree) >= len(ours)):
            best = max(best, len(agree))
    return best


def test_equals_the_plain_version(spark):
    rng = random.Random(5)
    # Made-up texts of few different words, numbers, names and units, so that many places agree.
    some = lambda n: " ".join(rng.choices(["the", "cat", "has", "Anna", "Bob", "3", "4.5", "kg", "km", "of.", "red", "7,"], k=n))
    items = [some(n) for n in (3, 5, 8, 9, 12, 16, 20, 30)] + ["1 2 3 4 5 6 7 8 9 10", "5 6 7", "the cat has 1 2 3 4 5 6 7 8 9"]
    texts = [some(rng.randint(1, 60)) for _ in range(40)]
    for item in items:
        changed = item.replace("Anna", "Carla").replace("3", "12")
        texts += [f"{some(4)} {item} {some(3)}", changed, f"{some(6)} {changed}", " ".join(item.split()[2:]), f"11 12 {item[:len(item) // 2]}"]
    texts += ["", " ", "21 22 23 24 25 26 27 28 29 30 31 32"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: {i.item: i.words for i in r.items} for r in decontamination.find_contaminated(docs, bench).collect()}
    want = {d: {i: n for i, item in enumerate(items) if (n := words_found(item, text))} for d, text in enumerate(texts)}
    assert got == {d: found for d, found in want.items() if found}
    assert len(got) > 30


def test_long_tables_of_numbers(spark):
    item = "Add up 1 2 3 4 5 6 7 8 9 10 and say what you get"
    numbers = " ".join(str(i) for i in range(20_000, 40_000))
    docs = spark.createDataFrame([(1, numbers), (2, "0 " * 20_000), (3, f"{numbers} {item} {numbers}")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, "0 0 0 0 0 0 0 0 0 0"), (3, "1 2 3 4 5 6 7 8 9 11 12")], "item_id long, text string")
    start = time.monotonic()
    got = {r.doc_id: [i.item for i in r.items] for r in decontamination.find_contaminated(docs, bench).collect()}
    assert got == {2: [2], 3: [1, 3]}
    assert time.monotonic() - start < 60


def test_columns_of_any_name_stay(spark):
    item = "how many red apples does the old farmer have left"
    docs = spark.createDataFrame([(1, item, 5, 6, "a"), (2, "clean", 7, 8, "b")], "doc_id long, text string, _key long, key long, row string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [tuple(r)[:5] for r in decontamination.find_contaminated(docs, bench).collect()] == [(1, item, 5, 6, "a")]
    assert [tuple(r) for r in decontamination.drop_contaminated(docs, bench).collect()] == [(2, "clean", 7, 8, "b")]
