"""Finding benchmark items in documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, names and units become typed
placeholders, all other words stay.  Windows of the templates are joined by
their hash; where a window agrees, the whole item is aligned with the document
around that place.  It is a leak if enough words agree in order and each value
of a slot was exchanged for the same new value throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegraph.llm.joins import join_written
from tidegraph.llm.text import WORD_BREAK
from tidegraph.session import discard, materialize

WINDOW = 5
SIMILARITY = 0.8
# Fewer words than this are found in any text and identify no item.
LEAST_WORDS = 3
# Placeholders start with a character that no word keeps.
NUMBER, UNIT, NAME = "\u0001number", "\u0001unit", "\u0001name"
# Units that are replaced after a number.
UNITS = ("mm cm m km in inch inches ft foot feet yd yards mi mile miles mg g kg t gram grams kilogram kilograms tonnes "
         "oz lb lbs pound pounds ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes "
         "h hour hours day days week weeks month months year years mph kmh percent dollar dollars euro euros cent cents "
         "degree degrees watt watts volt volts joule joules newton newtons hz byte bytes").split()


def words_of(text: Column, kept: str) -> Column:
    """Lower-cased words with all but white space and the ``kept`` characters taken out."""
    return F.filter(F.split(F.lower(F.regexp_replace(text, rf"[^\s{kept}]+", "")), WORD_BREAK), lambda w: w != "")


def values(text: Column) -> Column:
    return words_of(text, r"\p{L}\p{N}")


def template(text: Column) -> Column:
    """The words of ``values`` with numbers, units and names (capitals within a sentence) as placeholders."""
    named = F.regexp_replace(text, r"(?<=[^\s.!?:] )\p{Lu}\S*", NAME)
    numbered = F.regexp_replace(named, r"(?<!\S)[^\s\p{L}\x01]*\p{N}\S*", NUMBER)
    measured = F.regexp_replace(numbered, rf"(?i)(?<={NUMBER} )(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])\S*", UNIT)
    return words_of(F.when(text.rlike(r"\p{N}"), measured).otherwise(named), r"\p{L}\x01")


def tokens(texts: DataFrame, text: Column) -> DataFrame:
    """``texts`` with ``words``, ``said`` and ``begins``: template, values, and the place of each slot or word among them.

    Neighbouring placeholders of one type are one slot, so that a value may
    have another number of words.  Each step is a projection of its own, so
    that it is evaluated once.
    """
    split = texts.select("*", template(text).alias("words"), values(text).alias("said"))
    begins = F.filter(F.transform("words", lambda w, i: F.when(
        ~w.startswith("\u0001") | (i == 0) | (w != F.get("words", i - 1)), i)), lambda i: i.isNotNull())
    return split.select("*", begins.alias("begins"))


def slots(words: str = "words", said: str = "said", begins: str = "begins") -> Column:
    """The ``tokens`` of a text as structs of template word, value and place."""
    ends = lambda k: F.coalesce(F.get(begins, k + 1), F.size(said))
    return F.transform(begins, lambda at, k: F.struct(F.get(words, at).alias("word"), F.array_join(F.slice(said, at + 1, ends(k) - at), " ").alias("value"),
                                                      at.alias("at")))


def windows(texts: DataFrame, words: Column, length: int = WINDOW) -> DataFrame:
    """``texts`` with one row for each run of ``length`` words: its place and hash."""
    hashed = texts.select("*", F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    count = F.greatest(F.size("hashes") - (length - 1), F.lit(0))
    shifted = [F.slice("hashes", F.lit(k + 1), count).alias(f"word{k}") for k in range(length)]
    runs = F.transform(F.arrays_zip(*shifted), lambda run: F.xxhash64(run))
    return hashed.select(*texts.columns, F.posexplode(runs).alias("place", "window"))


def template_windows(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with the windows of their templates, each slot counting as one word."""
    words = texts.select("*", template(F.col(text)).alias("words"))
    merged = F.filter("words", lambda w, i: ~w.startswith("\u0001") | (i == 0) | (w != F.get("words", i - 1)))
    return windows(words.select(*texts.columns, merged.alias("merged")), F.col("merged")).drop("merged")


def agrees(here: Column, asked: Column) -> Column:
    return (here["word"] == asked["word"]) | (here["value"] == asked["value"])


def aligned(part: str, asked: str, slack: str) -> Column:
    """The longest common subsequence of an item and a part of a document, as pairs of places.

    The part begins ``slack`` words before the item's expected place and ends
    as many behind it.  ``ends`` holds, for each length, where the shortest
    beginning of the part ends that shares so many words with the item up to
    its current word.  The pairs are read back from where these ends moved.
    """
    agreeing = F.transform(asked, lambda a, i: F.filter(F.sequence(i, i + 2 * F.col(slack)), lambda j: agrees(F.get(part, j), a)))
    none, beyond = F.array().cast("array<int>"), F.lit(2 ** 31 - 1)
    steps = F.array().cast("array<struct<i:int,ends:array<int>,before:array<int>>>")

    def next_word(steps: Column, places: Column) -> Column:
        before = F.coalesce(F.get(steps, F.size(steps) - 1)["ends"], none)
        nearer = lambda end, k: F.array_min(F.filter(places, lambda j: (j > F.coalesce(F.get(before, k - 1), F.lit(-1))) & (j < end)))
        moved = F.filter(F.transform(F.concat(before, F.array(beyond)), lambda end, k: F.coalesce(nearer(end, k), end)), lambda end: end < beyond)
        ends = F.when(F.size(places) == 0, before).otherwise(moved)
        return F.concat(steps, F.array(F.struct(F.size(steps).alias("i"), ends.alias("ends"), before.alias("before"))))

    def back(found: Column, step: Column) -> Column:
        left = F.coalesce(found["left"], F.size(step["ends"]))
        end = F.get(step["ends"], left - 1)
        pair = F.array(F.struct(step["i"].alias("i"), end.alias("j")))
        return F.when(end.eqNullSafe(F.get(step["before"], left - 1)), F.struct(left.alias("left"), found["pairs"].alias("pairs"))).otherwise(
            F.struct((left - 1).alias("left"), F.concat(found["pairs"], pair).alias("pairs")))

    start = F.struct(F.lit(None).cast("int").alias("left"), F.array().cast("array<struct<i:int,j:int>>").alias("pairs"))
    return F.reverse(F.aggregate(F.reverse(F.aggregate(agreeing, steps, next_word)), start, back)["pairs"])


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``position``, ``similarity`` and ``changed_slots`` of every leaked item.

    One row for each document and item, at the place where most words agree
    (the first of equals).  Words may be exchanged, added or missing as long as
    the similarity, agreeing words by the longer of both passages, is reached.
    ``changed_slots`` counts slots with other values than the item's.  Items
    whose template has under five words must occur word by word, and those
    under three words identify nothing and match nothing.  Null and empty
    texts hold nothing.  Rows that share an id count as one.
    """
    texts = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("body")).distinct()
    known = materialize(tokens(texts, F.col("body")).select("item", "said", slots().alias("asked")))
    by_size = known.select("item", F.col("asked.word").alias("merged"), F.size("asked").alias("size"))
    item_windows = materialize(windows(by_size, F.col("merged")).select("item", "size", "window", F.col("place").alias("in_item")).distinct())
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"))
    in_docs = template_windows(source, "body").select("doc", "window", F.col("place").alias("in_doc"))
    places = materialize(join_written(in_docs, item_windows, "window")
                         .select("doc", "item", "size", (F.col("in_doc") - F.col("in_item")).alias("start")).distinct())
    by_doc = materialize(places.groupBy("doc").agg(F.collect_list(F.struct("item", "size", "start")).alias("places")))
    # A passage with more words added or missing than this can't reach the similarity.
    slack = lambda size: F.ceil(size * F.lit(1 / similarity - 1) - F.lit(1e-9)).cast("int")
    found = tokens(join_written(source, by_doc, "doc"), F.col("body")).select("doc", "places", slots().alias("tokens"))

    def part(place: Column) -> Column:
        first = place["start"] - slack(place["size"])
        missing = F.greatest(-first, F.lit(0))
        before = F.array_repeat(F.lit(None).cast("struct<word:string,value:string,at:int>"), missing)
        return F.concat(before, F.slice("tokens", F.greatest(first, F.lit(0)) + 1, place["size"] + 2 * slack(place["size"]) - missing))

    found = found.select("doc", F.explode(F.transform("places", lambda p: F.struct(p["item"].alias("item"), part(p).alias("part")))).alias("place"))
    laid = join_written(found.select("doc", "place.*"), known.drop("said"), "item").withColumn("slack", slack(F.size("asked")))
    shared = F.filter("asked", lambda a: F.array_contains("part.word", a["word"]) | F.array_contains("part.value", a["value"]))
    close = laid.where((F.size("asked") > 0) & (F.size(shared) >= F.lit(similarity) * F.size("asked") - F.lit(1e-9)))
    # Written, so that each alignment is made once.
    best = materialize(close.select("doc", "item", "asked", "part", aligned("part", "asked", "slack").alias("pairs"))).where("size(pairs) > 0")
    ends = best.select("*", F.get("pairs", F.lit(0)).alias("first"), F.element_at("pairs", -1).alias("last"))
    length = F.greatest(F.size("asked"), F.col("last.j") - F.col("first.j") + 1)
    pairs = F.transform("pairs", lambda p: F.struct(F.get("asked", p["i"]).alias("asked"), F.get("part", p["j"])["value"].alias("value")))
    filled = F.array_distinct(F.transform(F.filter(pairs, lambda p: p["asked"]["word"].startswith("\u0001")),
                                          lambda p: F.struct(p["asked"]["value"].alias("given"), p["value"].alias("value"))))
    # Where the item's first words differ, it begins as many words before the first that agrees.
    begin = F.coalesce(F.get("part", F.col("first.j") - F.col("first.i"))["at"], F.get("part", F.col("first.j"))["at"] - F.col("first.i"), F.lit(0))
    judged = ends.select("doc", "item", F.greatest(begin, F.lit(0)).cast("long").alias("position"), (F.size("pairs") / length).alias("similarity"), filled.alias("slots"))
    judged = judged.where((F.col("similarity") >= similarity) & (F.size(F.array_distinct("slots.given")) == F.size("slots")))
    changed = F.size(F.filter("slots", lambda s: s["given"] != s["value"])).cast("long")
    leaks = judged.select("doc", "item", "position", "similarity", changed.alias("changed_slots"))
    short = materialize(known.where((F.size("asked") < WINDOW) & (F.size("said") >= LEAST_WORDS)).select("item", "said"))
    for length in range(LEAST_WORDS, WINDOW + 1):
        asked = materialize(short.where(F.least(F.size("said"), F.lit(WINDOW)) == length))
        if asked.count():
            leaks = leaks.union(word_by_word(source, asked, length))
    row = F.max_by(F.struct("position", "similarity", "changed_slots"), F.struct("similarity", -F.col("position")))
    discard(places, item_windows)
    return leaks.groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col)).agg(row.alias("best")).select(id_col, item_col, "best.*")


def word_by_word(source: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Leaks of items of at least ``length`` words that occur with all their values unchanged."""
    first = windows(items, F.col("said"), length).where("place = 0").select("item", "window", F.col("said").alias("given"))
    said = source.select("doc", values(F.col("body")).alias("said"))
    there = join_written(windows(said, F.col("said"), length), materialize(first), "window")
    return (there.where(F.slice("said", F.col("place") + 1, F.size("given")) == F.col("given"))
            .select("doc", "item", F.col("place").cast("long").alias("position"), F.lit(1.0).alias("similarity"), F.lit(0).cast("long").alias("changed_slots")))


def without_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    leaks = materialize(find_leaks(docs, items, id_col, text_col).select(id_col).distinct())
    return join_written(docs, leaks, id_col, "left_anti")
