"""PageRank reads its links where they lie, also those of a source with very many."""

import random

from tidegraph.operators import pagerank as PR


def slow(rows, rounds=5, d=0.85):
    nodes = sorted({v for row in rows for v in row})
    out = {v: sum(a == v for a, _ in rows) for v in nodes}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(rounds):
        rank = {v: (1 - d) / len(nodes) + d * sum(rank[a] / out[a] for a, b in rows if b == v) for v in nodes}
    return rank


def test_links_of_a_large_source_are_split_and_never_shuffled_again(spark, monkeypatch):
    monkeypatch.setattr(PR, "PART_LINKS", 10)
    rng = random.Random(3)
    rows = [(0, rng.randrange(1, 90)) for _ in range(120)] + [(rng.randrange(60), rng.randrange(90)) for _ in range(200)]
    edges = spark.createDataFrame(rows, "user_a long, user_b long")
    got = {r["user_id"]: r["pagerank"] for r in PR.pagerank(edges).collect()}
    want = slow(rows)
    assert got.keys() == want.keys() and all(abs(got[v] - want[v]) < 1e-12 for v in want)

    links, vertices = PR.bucketed_by_source(PR.transition_links(edges), PR.graph_nodes(edges))
    assert links.where("src = 0").select("part").distinct().count() > 3
    ranks = vertices.selectExpr("user_id", "parts", "1D AS pagerank")
    plan = PR.flows(links, ranks)._jdf.queryExecution().executedPlan().toString()
    join = plan[plan.index("ShuffledHashJoin"):]
    assert "Bucketed: true" in join and join.count("Exchange") == 1  # of the ranks
