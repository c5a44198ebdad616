"""Find documents that hold benchmark items, also with other numbers, names or units.

Texts become templates: numbers, units behind a number and capitalised words inside a sentence
turn into typed placeholders, the rest is lower case without punctuation.  Every window of
template words of the benchmark and of the documents is hashed and joined, so any run of ``WINDOW``
equal words is met; an item with fewer words is one window of its own length.  The few documents met are then laid against the
item at that place: enough words must agree, and the slots must be filled consistently, which
means that one value of the item always became the same value of the document.  Two values may
become the same one.  A long run of equal words without placeholders needs no consistent slots.
A window of placeholders only would fit every table of numbers, so it stands for its values as
written.  Each place is tested on the few words around it, never on a copy of the whole document.
Only DataFrame functions are used.  Documents meet by the hash of their text, so that NULL or
repeated ids do no harm and copies share one comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.scratch import written

WINDOW = 8
# Units that may follow a number.
UNITS = "%|km|m|cm|mm|kg|g|mg|lb|lbs|oz|l|ml|s|sec|seconds|min|minutes|h|hours|days|weeks|months|years|miles|feet|ft|inches|metres|meters|euros|dollars|usd|eur|mph|kmh|km/h"


def plain_words(text: Column) -> Column:
    """The words of a text as written."""
    return F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")


def template_words(text: Column) -> Column:
    """The template word at each place of ``plain_words``: ``<n>``, ``<u>``, ``<p>`` or the bare word."""
    t = F.trim(F.regexp_replace(text, r"\s+", " "))
    t = F.regexp_replace(t, r"(?<![.!?:] |^)(?<= )\p{Lu}[\p{L}'-]*", "<p>")
    t = F.regexp_replace(t, r"(?<![^ ])[^\p{L} ]*\p{Nd}[^ ]*", "<n>")
    t = F.regexp_replace(t, rf"(?i)(?<=<n> )(?:{UNITS})(?=[.,;:!?]*(?: |$))", "<u>")
    return F.split(F.lower(F.regexp_replace(t, r"[^\p{L}<> ]+", "")), " ")


def _literal(word: Column) -> Column:
    """Whether a template word is a word, neither a placeholder nor bare punctuation."""
    return (word != "") & ~word.startswith("<")


def _bare(word: Column) -> Column:
    """A word as written, in lower case and without punctuation at its ends."""
    return F.lower(F.regexp_replace(word, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}%]+$", ""))


def _windows(words: Column, plain: Column | None, size: int | Column) -> Column:
    """Place and hash of every window of ``size`` template words; without a literal word, of the words as written.

    ``plain`` may be None where every window has a literal word.
    """
    last = F.size(words) - size
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    part = lambda column, i: F.slice(column, i + 1, size)
    if plain is None:
        return F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(part(words, i)).alias("window")))
    return F.transform(places, lambda i: F.struct(i.alias("place"), F.when(F.exists(part(words, i), _literal), F.xxhash64(part(words, i)))
                                                  .otherwise(F.xxhash64(F.transform(part(plain, i), _bare))).alias("window")))


def _text_windows(words: Column, text: Column, size: int) -> Column:
    """The windows of a text, whose words as written are only looked at if some window has no literal word."""
    other = "(?:<[^ ]*)?"
    bare_run = F.array_join(words, " ").rlike(f"(?:^| )(?:{other} ){{{size - 1}}}{other}(?: |$)")
    careful = F.flatten(F.transform(F.array(plain_words(text)), lambda plain: _windows(words, plain, size)))
    return F.when(bare_run, careful).otherwise(_windows(words, None, size))


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("key"), F.hash(text).alias("key2")]


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", least_share: float = 0.5, least_words: int = 13) -> DataFrame:
    """Per distinct document text that holds items: key, key2 and ``items``.

    ``items``: for each item its id and the largest number of its words found in one place.  An item
    counts when ``least_words`` of its words or ``least_share`` of them agree there.  Items shorter than
    a window must agree as a whole.  NULL texts match nothing, nor do short items of numbers, units and
    names only, as their template fits any others.
    """
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("item_text")).where("item_text IS NOT NULL")
    items = items.select("item", plain_words(F.col("item_text")).alias("item_plain"), template_words(F.col("item_text")).alias("item_words"))
    items = items.where((F.size("item_words") >= WINDOW) | F.exists("item_words", _literal))
    window = F.least(F.size("item_words"), F.lit(WINDOW))
    sizes = sorted(r.size for r in items.select(window.alias("size")).distinct().collect())
    # Inside a sentence the item's first word may look like a name.
    within = F.concat(F.array(F.lit("<p>")), F.slice("item_words", 2, window - 1))
    inner = F.when(F.exists(within, _literal), F.array(F.struct(F.lit(0).alias("place"), F.xxhash64(within).alias("window"))))
    sought = (items.select("item", F.size("item_words").alias("size"), F.explode(F.concat(_windows(F.col("item_words"), F.col("item_plain"), window), F.coalesce(inner, F.array()))).alias("w"))
              .select("item", "size", F.col("w.place").alias("item_place"), F.col("w.window").alias("window")))
    texts = docs.select(F.col(text).alias("text")).where("text IS NOT NULL")
    met = (texts.select(*_text_key(F.col("text")), template_words(F.col("text")).alias("words"), "text")
           .select("key", "key2", F.explode(F.concat(*[_text_windows(F.col("words"), F.col("text"), size) for size in sizes or [WINDOW]])).alias("w"))
           .select("key", "key2", F.col("w.place").alias("place"), F.col("w.window").alias("window"))
           .join(sought, "window")
           .select("key", "key2", "item", "size", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    copies = written(met.groupBy("key", "key2").agg(F.collect_list(F.struct("item", "size", "shift")).alias("met")), "met")
    around = lambda column, m: F.slice(column, F.greatest(m["shift"], F.lit(0)) + 1, m["size"] + F.least(m["shift"], F.lit(0)))
    places = F.transform("met", lambda m: F.struct(m["item"].alias("item"), F.least(m["shift"], F.lit(0)).alias("shift"),
                                                   around("words", m).alias("words"), around("plain", m).alias("plain")))
    laid = (texts.select(*_text_key(F.col("text")), "text").join(copies, ["key", "key2"]).dropDuplicates(["key", "key2"])
            .select("key", "key2", "met", plain_words(F.col("text")).alias("plain"), template_words(F.col("text")).alias("words"))
            .select("key", "key2", F.inline(places)).join(items, "item"))
    here = lambda column, j: F.get(F.col(column), j + F.col("shift"))  # NULL outside the document
    agree = F.filter(F.sequence(F.lit(0), F.size("item_words") - 1), lambda j: (F.get(F.col("item_words"), j) == here("words", j))
                     | ((j == 0) & (_bare(F.get(F.col("item_plain"), j)) == _bare(here("plain", j)))))
    whole = (F.size("item_words") >= WINDOW) | (F.size("agree") == F.size("item_words"))
    slots = F.filter("agree", lambda j: F.get(F.col("item_words"), j).startswith("<"))
    filled = F.array_distinct(F.transform(slots, lambda j: F.struct(
        F.get(F.col("item_words"), j).alias("kind"), _bare(F.get(F.col("item_plain"), j)).alias("was"), _bare(here("plain", j)).alias("now"))))
    consistent = F.size(F.array_distinct(F.transform("filled", lambda s: F.struct(s.kind, s.was)))) == F.size("filled")
    same = F.transform(F.sequence(F.lit(0), F.size("item_words") - 1), lambda j: F.when(
        F.array_contains("agree", j) & ~F.get(F.col("item_words"), j).startswith("<"), "=").otherwise("."))
    verbatim = F.array_join(same, "").contains("=" * least_words)
    return (laid.withColumn("agree", agree).withColumn("filled", filled)
            .where(whole & (consistent | verbatim) & ((F.size("agree") >= least_words) | (F.size("agree") >= least_share * F.size("item_words"))))
            .groupBy("key", "key2", "item").agg(F.max(F.size("agree")).alias("words"))
            .groupBy("key", "key2").agg(F.sort_array(F.collect_list(F.struct("item", "words"))).alias("items")))


def _rows_with_key(docs: DataFrame, text: str) -> DataFrame:
    """Each input row as one struct beside the key of its text, so that no column name can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *_text_key(F.col(text)))


def find_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that hold benchmark items, with all their columns and ``items``."""
    found = written(contaminated_texts(docs, benchmark, text, **options), "found")
    return _rows_with_key(docs, text).join(found, ["key", "key2"]).select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c != "items"], "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark item."""
    found = written(contaminated_texts(docs, benchmark, text, **options), "found").select("key", "key2")
    return _rows_with_key(docs, text).join(found, ["key", "key2"], "left_anti").select("row.*")
