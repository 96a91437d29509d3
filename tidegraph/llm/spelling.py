"""Spelling variants: words one edit apart, found on a trie that is kept as an edge table.

A trie of all words is stored as edges ``(node, target)``, each named by the
letters that lead to it; runs of letters without a branch are one edge.  Every
word is followed down its own path.  At each branch it may spend one edit to take
another edge; these states ``(word, node, rest)`` then join the edges level by
level and must match from there on, so almost all end soon.  Those that reach the
end of a word are neighbours.

Two words one edit apart agree on their first or on their last half.  Every word
is therefore in the trie twice, forwards and backwards, and edits are only tried
in the second half, where few words share a node.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegraph.session import materialize

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 7
LEAST_COUNT = 2
# A word's form must occur this many times as often as the word.
FORM_RATIO = 10
# Sorts before all letters, so no word is the start of another.
END = "."
# Step lengths for finding a common start, from the longest text Spark holds.
HALVINGS = [1 << i for i in range(30, -1, -1)]


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, word)`` for each run of Latin letters, with A-Z in lower case; null texts have none."""
    runs = docs.select(F.col(id_col), F.explode(F.regexp_extract_all(text_col, F.lit(LETTER_RUN), F.lit(0))).alias("word"))
    folded = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", UPPER, LOWER))
    return runs.select(id_col, folded.alias("word"))


def count_words(runs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)`` of the words with enough letters and occurrences."""
    return (runs.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def common_start(a: Column, b: Column) -> Column:
    """How many characters two different texts share at the start."""
    return F.aggregate(F.array(*map(F.lit, HALVINGS)), F.lit(0), lambda size, step: F.when(
        (size <= F.length(a) - step) & (F.left(a, size + step) == F.left(b, size + step)), size + step).otherwise(size))


def build_trie(entries: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """The trie of ``entry`` below ``depth`` letters: its edges, and ``(entry, node)`` for every branch that an entry passes.

    An edge ``(key, node, target)`` is named by the first letter it takes.  Each
    round puts the words behind one letter of a node together: what the first
    and the last of them share leads to the next branch.
    """
    levels, passed = [], []
    below = entries.select("entry", F.left("entry", F.lit(depth + 1)).alias("key"))
    while not below.isEmpty():
        ends = below.groupBy("key").agg(F.min("entry").alias("low"), F.max("entry").alias("high"))
        target = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.left("low", common_start(F.col("low"), F.col("high"))))
        levels.append(materialize(ends.select("key", F.left("key", F.length("key") - 1).alias("node"), target.alias("target"))))
        branches = levels[-1].where(~F.endswith("target", F.lit(END))).select("key", "target")
        passed.append(materialize(below.join(branches, "key").select("entry", F.col("target").alias("node"))))
        below = passed[-1].select("entry", F.left("entry", F.length("node") + 1).alias("key"))
    return reduce(DataFrame.union, levels), reduce(DataFrame.union, passed)


def spend_edit(passed: DataFrame, edges: DataFrame) -> DataFrame:
    """States ``(entry, node, rest)`` after one edit at a branch in the second half of an entry; ``rest`` is still to be matched."""
    # An entry has a mark at both ends, a node one at its start.
    late = F.length("node") - 1 >= F.floor((F.length("entry") - 2) / 2)
    rest = F.length("node") + 1
    here = passed.where(late).select("entry", "node", F.substr("entry", rest, F.lit(1)).alias("own"), F.substr("entry", rest + 1).alias("tail"))
    label = F.substr("target", F.length("node") + 1)
    there = edges.select("node", "target", F.right("key", F.lit(1)).alias("other"), label.alias("label"), F.substr(label, F.lit(2)).alias("label_tail"))
    # Of two words that differ in a letter, the one with the smaller letter finds the other.
    replaced = (F.col("own") != END) & (F.col("own") < F.col("other")) & F.startswith("tail", "label_tail")
    deleted = (F.col("own") != F.col("other")) & F.startswith("tail", "label")
    rests = F.array(F.when(replaced, F.substr("tail", F.length("label_tail") + 1)), F.when(deleted, F.substr("tail", F.length("label") + 1)))
    return (here.join(there, "node").where(replaced | deleted)
            .select("entry", F.col("target").alias("node"), F.explode(rests).alias("rest")).where("rest IS NOT NULL"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)`` in both directions for all distinct words one inserted, deleted or replaced letter apart."""
    entry = lambda mark, text: F.concat(F.lit(mark), text, F.lit(END))
    entries = materialize(words.where(F.length("word") > 0).select("word").distinct()
                          .select(F.explode(F.array(entry(">", F.col("word")), entry("<", F.reverse("word")))).alias("entry")))
    shortest = entries.agg(F.min(F.length("entry"))).first()[0]
    if not shortest:
        return words.select("word", F.col("word").alias("near")).limit(0)
    edges, passed = build_trie(entries, (shortest - 2) // 2)
    edges = materialize(edges)
    states, levels = materialize(spend_edit(passed, edges)), []
    steps = edges.select("key", "target", F.substr("target", F.length("node") + 1).alias("label"))
    while not states.isEmpty():
        levels.append(states.where("rest = ''").select("entry", "node"))
        onward = states.where("rest != ''").select("entry", "rest", F.concat("node", F.left("rest", F.lit(1))).alias("key"))
        states = materialize(onward.join(steps, "key").where(F.startswith("rest", "label"))
                             .select("entry", F.col("target").alias("node"), F.substr("rest", F.length("label") + 1).alias("rest")))
    pairs = reduce(DataFrame.union, levels) if levels else states.select("entry", "node")
    inner = lambda c: F.substr(c, F.lit(2), F.length(c) - 2)
    spelled = lambda c: F.when(F.startswith(c, F.lit(">")), inner(c)).otherwise(F.reverse(inner(c)))
    both = F.array(F.struct(spelled("entry").alias("word"), spelled("node").alias("near")),
                   F.struct(spelled("node").alias("word"), spelled("entry").alias("near")))
    return pairs.select(F.inline(both)).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word reached from each word by ``(word, form)`` links, which have no cycles.

    Every round doubles the length of the links.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                      F.col("next").isNotNull().alias("moved")))
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, form_ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words (word, n)``.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of
    them (ties: the first in code-point order) if it occurs at least
    ``form_ratio`` times as often as the word, else null; ``root`` is the end of
    the chain of forms, or the word itself.  Words must be distinct, without
    ``.``; null and empty words have no neighbours.  No words give no rows.
    """
    words = materialize(words.select("word", "n"))
    ranked = (near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
              .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("top")))
    near = materialize(ranked.select("word", "n_near", F.col("top.near").alias("top"), (-F.col("top.col1")).alias("top_n")))
    often = F.col("top_n") >= form_ratio * F.col("n")
    rows = materialize(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("top")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("top_n")).alias("form_n")))
    roots = follow_forms(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
