import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import odd_documents
from tidegraph.llm import katz
from tidegraph.session import materialize

START, END = "", "\n"


def tokens(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + [END]


class SlowModel:
    """The same model from plain dictionaries."""

    def __init__(self, texts, order):
        self.order, self.grams, self.histories = order, Counter(), Counter()
        for text in texts:
            self.grams.update(gram for place in self.places(text) for gram in place)
        by_length = [{g: c for g, c in self.grams.items() if len(g) == n} for n in range(1, order + 1)]
        self.discount = [self.discounts(c) for c in by_length]
        self.total, self.vocabulary = sum(by_length[0].values()), [w for w, in by_length[0]]
        self.left = sum(self.discount[0](c) for c in by_length[0].values()) / self.total if self.total else 1.0
        self.after = defaultdict(list)
        for gram, count in self.grams.items():
            self.histories[gram[:-1]] += count
            self.after[gram[:-1]].append(gram[-1])

    def places(self, text):
        """For each token the n-grams that end there, shortest first."""
        t = [START] * (self.order - 1) + tokens(text)
        return [[tuple(t[i - n:i + 1]) for n in range(self.order)] for i in range(self.order - 1, len(t))]

    @staticmethod
    def discounts(counts):
        n = Counter(counts.values())
        amounts = {}
        for r in range(1, katz.RELIABLE + 1):
            a = r - (r + 1) * n[r + 1] / n[r] if n[r] else 0.5
            amounts[r] = a if 0 < a < r else 0.5
        return lambda c: amounts[min(c, katz.RELIABLE)]

    def chance(self, gram):
        count, history = self.grams[gram], gram[:-1]
        if count:
            return (count - self.discount[len(history)](count)) / self.histories[history]
        if not history:
            return self.left
        return self.chance(gram[1:]) * (self.weight(history) if history in self.after else 1)

    @cache
    def weight(self, history):
        seen = [(*history, w) for w in self.after[history]]
        return (1 - sum(map(self.chance, seen))) / (1 - sum(self.chance(g[1:]) for g in seen))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_a_dictionary_model_that_sums_to_one(spark, monkeypatch, order):
    monkeypatch.setattr(katz, "BUCKET_KEYS", 5_000)
    monkeypatch.setattr(katz, "BLOCK_TOKENS", 2_000)
    rows = [r for r in odd_documents()]
    learn = lambda doc: doc % 4 != 0
    model = SlowModel([t for d, t in rows if learn(d)], order)
    for history in random.Random(1).sample(sorted(model.after), min(20, len(model.after))):
        assert math.isclose(sum(model.chance((*history, w)) for w in [*model.vocabulary, "never seen"]), 1.0, rel_tol=1e-9)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, train int").repartition(3)
    got = {r["doc_id"]: r for r in katz.katz_scores(docs, F.col("doc_id") % 4 != 0, order=order).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        places, r = model.places(text), got[doc]
        counts = [model.grams[place[0]] for place in places]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(places), sum(c > 0 for c in counts), model.total)
        base = sum(math.log10((c + 1) / (model.total + len(model.vocabulary) + 1)) for c in counts)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert math.isclose(r["score"], sum(math.log10(model.chance(place[-1])) for place in places), rel_tol=1e-9), doc


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {r["score"] for r in katz.katz_scores(docs, F.lit(None).cast("boolean")).collect()} == {0.0}
    assert katz.katz_scores(docs.limit(0), F.lit(True)).count() == 0


def test_repeated_sums_take_little_room():
    rng = np.random.default_rng(5)
    for distinct in (1, 200, 3_000):
        values = rng.choice(rng.random(distinct), 20_000)
        packed = katz.pack_repeated(values)
        assert np.array_equal(katz.unpack_repeated(packed, np.float64), values)
        assert len(packed) < 0.4 * len(katz.pack(rng.random(20_000)))


def test_counts_of_one_length_are_asked_at_a_time(spark, monkeypatch):
    written = []

    def write(df):
        written.append(materialize(df))
        return written[-1]

    monkeypatch.setattr(katz, "materialize", lambda df, **options: write(df) if "spectrum" in df.columns else materialize(df, **options))
    monkeypatch.setattr(katz, "discard", lambda *tables: None)
    docs = spark.createDataFrame([(i, f"a b c {i % 3}") for i in range(20)], "doc_id long, text string")
    assert katz.katz_scores(docs, F.lit(True)).count() == 20
    assert [[r["length"] for r in t.select("length").distinct().collect()] for t in written] == [[1], [2], [3]]
