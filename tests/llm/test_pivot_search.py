import numpy as np
from pyspark.sql import functions as F

from tidegraph.llm import pivot_search
from tidegraph.llm.pivot_search import largest_products

SCHEMA = "vec_id long, embedding array<double>, rank string"


def expected(rows, k):
    whole = {i: [int(np.floor(c * 1024)) for c in v] for i, v, _ in rows
             if i is not None and v is not None and all(c is not None and np.isfinite(c) for c in v)}
    want = set()
    for q in whole:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in whole.items() if i != q)
            want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])}
    return want


def search(spark, rows, k=5):
    found = largest_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=k).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "GROUP_ROWS", 60)
    monkeypatch.setattr(pivot_search, "QUERY_ROWS", 20)
    monkeypatch.setattr(pivot_search, "SAMPLE_ROWS", 100)
    monkeypatch.setattr(pivot_search, "STEP", 7)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 8)) * 3
    vectors = [*(centres[rng.integers(0, 6, 500)] + rng.standard_normal((500, 8)) * 0.1), *[centres[0]] * 150, *rng.standard_normal((50, 8)) * 20]
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1010, [1.0, None] * 4, "x"), (1020, [float("nan")] * 8, "x"), (1030, [float("-inf")] * 8, "x"), (None, [1.0] * 8, "x"),
             (-10, [0.0] * 8, None)]
    assert search(spark, rows) == expected(rows, 5)


def test_few_rows_and_large_numbers(spark):
    assert search(spark, []) == set()
    assert search(spark, [(10, [1.0], "x")]) == set()
    rows = [(0, [2e6, 3.0], "x"), (1, [1.0, 2e6], "x"), (2, [1.0, 2e6 + 1 / 1024], "x"), (10, [-1e6, 1.0], "x")]
    assert search(spark, rows) == expected(rows, 5)


def test_bounds_end_the_search_early():
    """Of well separated clusters only one is read."""
    rng = np.random.default_rng(0)
    x = np.concatenate([rng.integers(-9, 9, (2000, 4)) + 1000 * np.eye(4, dtype=int)[i] for i in range(4)])
    pivots = pivot_search.pick_pivots(x[::50], 8)
    read = []
    products = pivot_search.products
    try:
        pivot_search.products = lambda a, b: read.append(len(a)) or products(a, b)
        scores, _ = pivot_search.search_group(-1, x[0], pivot_search.LONG.min, pivot_search.pivot_distances(x[:1], pivots)[0], np.arange(len(x)), x,
                                              pivot_search.squares(x), pivot_search.pivot_distances(x, pivots), 10)
    finally:
        pivot_search.products = products
    assert sorted(scores) == sorted(np.sort(x @ x[0])[-10:]) and sum(read) <= 2048
