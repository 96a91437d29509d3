"""Removal of lines that repeat or nearly repeat an earlier line of any document.

An exact set-similarity join over the word sets of lines.  Words are ordered
by rarity; two sets can only reach the wanted Jaccard similarity if they share
one of their rarest words (prefix filter), at places that leave enough words
behind (positional filter), if their sizes are close (length filter), and if
few of their parity bits differ.
What passes is verified on the whole sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegraph.llm.joins import join_written
from tidegraph.llm.text import WORD_BREAK
from tidegraph.session import discard, materialize

SIMILARITY = 0.8
# Word counts are kept for so many groups of words, whatever the size of the vocabulary.
RARITY_GROUPS = 1 << 16


def word_set(line: Column) -> Column:
    """Hashes of the distinct lower-cased words of a line."""
    words = F.array_remove(F.split(F.lower(line), WORD_BREAK), "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def numbered_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))


def rarity_ranks(texts: DataFrame) -> Column:
    """Rank by frequency of each group of words, in the high bits of a constant array; rarer groups rank lower.

    Counts cover all words of the only column of ``texts``; as words are counted
    in a fixed number of groups by their hash, the array has the same size for
    any corpus.
    """
    word = F.explode(F.split(F.lower(texts.columns[0]), WORD_BREAK))
    counts = texts.select(word.alias("word")).groupBy(group_of(F.xxhash64("word")).alias("group")).count().collect()
    seen = {r["group"]: r["count"] for r in counts}
    ranks = [0] * RARITY_GROUPS
    for rank, group in enumerate(sorted(range(RARITY_GROUPS), key=lambda g: (seen.get(g, 0), g))):
        ranks[group] = rank << 47
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<long>")


def group_of(word: Column) -> Column:
    return word.bitwiseAND(F.lit(RARITY_GROUPS - 1)).cast("int")


def by_rarity(words: Column, ranks: Column) -> Column:
    """The words of a set as sortable numbers, rarest first: the group's rank, then the rest of the hash."""
    number = lambda w: F.get(ranks, group_of(w)).bitwiseOR(F.shiftrightunsigned(w, 17))
    return F.sort_array(F.transform(words, number))


def least_shared(size: Column, other: Column, similarity: float) -> Column:
    """Words that sets of these sizes must share to reach the similarity."""
    return F.ceil((size + other) * F.lit(similarity / (1 + similarity)) - F.lit(1e-9))


def parity_bits(words: Column) -> Column:
    """64 bits, each the parity of the words that fall on it; sets that differ in n words differ in at most n bits."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), (w % 64).cast("int"))))


def wide_parity(words: Column) -> Column:
    """Four times as many parity bits, which also tell long lines apart."""
    part = lambda i: F.filter(words, lambda w: F.shiftrightunsigned(w, 6).bitwiseAND(F.lit(3)) == i)
    return F.array(*[parity_bits(part(i)) for i in range(4)])


def differing_bits(bits: Column, others: Column) -> Column:
    return sum(F.bit_count(F.get(bits, F.lit(i)).bitwiseXOR(F.get(others, F.lit(i)))) for i in range(4))


def sketch(hashes: Column, by_rarity: Column) -> Column:
    """The least word of a set under three orders; similar sets mostly agree in one of them."""
    return F.array(F.array_min(hashes), F.array_max(hashes), F.get(by_rarity, F.lit(0)))


def may_match(similarity: float) -> Column:
    """Filters for a line ``l`` and an earlier one ``r`` whose first shared word is at ``l.place`` and ``r.place``.

    A pair that shares several words meets at each of them, so it is enough
    that the first one passes, before which the lines share nothing.
    """
    size, other = F.col("l.size"), F.col("r.size")
    shared = least_shared(size, other, similarity)
    length = F.least(size, other) >= shared
    position = F.least(size - F.col("l.place"), other - F.col("r.place")) >= shared
    differing = F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= size + other - 2 * shared
    earlier = (F.col("r.doc") < F.col("l.doc")) | ((F.col("r.doc") == F.col("l.doc")) & (F.col("r.line_no") < F.col("l.line_no")))
    return length & position & differing & earlier


PAIR = ["l.doc", "l.line_no", "r.doc AS other_doc", "r.line_no AS other_line"]


def with_both(pairs: DataFrame, sets: DataFrame, **facts: str) -> DataFrame:
    """``pairs`` with these columns of both lines; the values name those of the other line."""
    others = sets.select(F.col("doc").alias("other_doc"), F.col("line_no").alias("other_line"), *[F.col(c).alias(o) for c, o in facts.items()])
    return pairs.join(sets.select("doc", "line_no", *facts), ["doc", "line_no"]).join(others, ["other_doc", "other_line"])


def verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``(doc, line_no)`` of the pairs whose whole word sets are similar enough."""
    other = pairs.select(F.col("other_doc").alias("doc"), F.col("other_line").alias("line_no"))
    places = materialize(pairs.select("doc", "line_no").union(other).distinct())
    words = word_set(F.col("line"))
    sets = materialize(join_written(lines, places, ["doc", "line_no"]).select("doc", "line_no", words.alias("words"))
                       .select("*", F.size("words").alias("size"), wide_parity(F.col("words")).alias("bits")))
    # Most chance meetings end here, before any whole word set is sent.
    least = least_shared(F.col("size"), F.col("other_size"), similarity)
    close = materialize(with_both(pairs, sets, size="other_size", bits="other_bits")
                        .where(differing_bits(F.col("bits"), F.col("other_bits")) <= F.col("size") + F.col("other_size") - 2 * least)
                        .select(*pairs.columns))
    both = with_both(close, sets, words="others")
    shared = F.size(F.array_intersect("words", "others"))
    found = materialize(both.where(shared >= F.lit(similarity) * (F.size("words") + F.size("others") - shared) - F.lit(1e-9))
                        .select("doc", "line_no").distinct())
    discard(places, sets, close)
    return found


def similar_to_earlier(sets: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``(doc, line_no)`` of those line sets that match one at an earlier place.

    Groups of many similar lines don't compare all their pairs: each set first
    meets the most copied one with a part of its sketch (the original of a
    group, as a rule), and only sets that don't match it are compared with all
    earlier ones.
    """
    facts = ["doc", "line_no", "size", "bits"]
    sketched = sets.select(*facts, "copies", F.lit(0).alias("place"), F.posexplode("sketch").alias("order", "least"))
    original = F.min(F.struct((-F.col("copies")).alias("rank"), *facts, "place")).alias("original")
    originals = sketched.groupBy("order", "least").agg(original, F.count("*").alias("n")).where("n > 1")
    met = materialize(sketched.alias("l").join(originals.select("order", "least", "original.*").alias("r"), ["order", "least"])
                      .where(may_match(similarity)).selectExpr(*PAIR).distinct())
    matched = verified(met, lines, similarity)
    marked = join_written(sets, materialize(matched.withColumn("matched", F.lit(True))), ["doc", "line_no"], "left")
    # Both sides are the same table, so it is shuffled once.
    rare = marked.select(*facts, "matched", F.posexplode("prefix").alias("place", "word"))
    pairs = (rare.alias("l").join(rare.alias("r"), (F.col("l.word") == F.col("r.word")) & F.col("l.matched").isNull() & may_match(similarity))
             .selectExpr(*PAIR).distinct())
    pairs = materialize(pairs)
    found = matched.union(verified(pairs, lines, similarity))
    discard(met, pairs)
    return found


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """``(doc, line_no)`` of every line that an earlier line matches."""
    lines = numbered_lines(docs, id_col, text_col)
    ranks = rarity_ranks(docs.select(text_col))
    words = (lines.select("doc", "line_no", word_set(F.col("line")).alias("hashes"))
             .select("*", by_rarity(F.col("hashes"), ranks).alias("words")))
    size = F.size("words")
    prefix = F.slice("words", F.lit(1), size - F.ceil(size * F.lit(similarity) - F.lit(1e-9)).cast("int") + 1)
    written = materialize(words.select("doc", "line_no", F.xxhash64("words").alias("same"), size.alias("size"),
                                       parity_bits(F.col("words")).alias("bits"),
                                       sketch(F.col("hashes"), F.col("words")).alias("sketch"), prefix.alias("prefix")))
    keyed = written.where("size > 0")
    first = F.min(F.struct("doc", "line_no", "size", "bits", "sketch", "prefix")).alias("first")
    sets = materialize(keyed.groupBy("same").agg(first, F.count("*").alias("copies")).select("first.*", "copies"))
    places = materialize(keyed.select("doc", "line_no"))
    discard(written)
    # A set of n words is at most n / (n + 1) similar to any other, so short ones can only have equals, which are grouped by now.
    comparable = sets.where(F.col("size") * F.lit(1 - similarity) >= F.lit(similarity - 1e-9))
    similar = similar_to_earlier(comparable, lines, similarity)
    kept = sets.join(similar, ["doc", "line_no"], "left_anti").select("doc", "line_no")
    return places.join(kept, ["doc", "line_no"], "left_anti")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts, and ``removed_lines``, their number.

    A line goes if a line of a smaller (document, line number) has a word set
    of at least this Jaccard similarity; lines without words stay.  Documents stay, with an empty text if each of their
    lines is a copy.  Null texts stay null.  A column ``removed_lines`` of the
    table is replaced.  Ids must be unique; rows that
    share one are taken for the same document.
    """
    # Longer than any column of the table, so that the names can't clash.
    free = "_" * (1 + max(map(len, docs.columns)))
    doc, removed = free + "doc", free + "removed"
    gone = materialize(repeated_lines(docs, id_col, text_col, similarity)
                       .groupBy(F.col("doc").alias(doc)).agg(F.collect_set("line_no").alias(removed)))
    joined = join_written(docs.withColumn(doc, F.col(id_col)), gone, doc, "left")
    parts = F.split(text_col, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(removed))
    text = F.when(F.col(removed).isNull(), F.col(text_col)).otherwise(F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n"))
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "removed_lines"],
                         F.coalesce(F.size(removed), F.lit(0)).cast("long").alias("removed_lines"))
