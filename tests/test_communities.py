"""Communities: no single move improves them, and profiles match hand-worked ones."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidegraph.operators import community
from tidegraph.operators.community import community_profiles, louvain
from tidegraph.operators.graph import follow_edges, neighbour_links, undirected_edges


def partition_of(spark, pairs):
    return {r["user_id"]: r["community"] for r in louvain(spark.createDataFrame(pairs, "u long, v long")).collect()}


def best_single_move(pairs, partition):
    """The largest gain in modularity, times 2 m^2, of moving one vertex to any other community or to one of its own."""
    near = defaultdict(set)
    for u, v in pairs:
        if u != v:
            near[u].add(v)
            near[v].add(u)
    two_m = sum(map(len, near.values()))
    total = Counter()
    for node in near:
        total[partition[node]] += len(near[node])
    gains = [0]
    for node, others in near.items():
        links, k = Counter(partition[o] for o in others), len(others)
        stay = two_m * links[partition[node]] - k * (total[partition[node]] - k)
        gains += [two_m * n - k * total[c] - stay for c, n in links.items() if c != partition[node]] + [-stay]
    return max(gains)


@pytest.mark.parametrize("tables", ["odd"])
def test_no_single_move_helps(spark, data_root, tables):
    pairs = [tuple(r) for r in undirected_edges(follow_edges(spark.read.parquet(os.path.join(data_root, tables, "connections.parquet")))).collect()]
    partition = partition_of(spark, pairs)
    assert set(partition) == {i for pair in pairs for i in pair}
    assert best_single_move(pairs, partition) == 0
    groups = defaultdict(list)
    for user, community in partition.items():
        groups[community].append(user)
    assert all(min(users) == community for community, users in groups.items())


def test_late_rounds_read_few_links(spark, monkeypatch):
    rng = random.Random(3)
    pairs = sorted({tuple(sorted((v, v - v % 20 + rng.randrange(20) if rng.random() < 0.7 else rng.randrange(1200)))) for v in range(1200) for _ in range(3)})
    links = neighbour_links(spark.createDataFrame(pairs, "u long, v long")).select("src", "dst", F.lit(1.0).alias("w")).cache()
    read, look = [], community._wanted_moves
    monkeypatch.setattr(community, "_wanted_moves", lambda near, *rest: read.append(near.count()) or look(near, *rest))
    strength = links.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("k"))
    start = strength.select("node", F.col("node").alias("comm"))
    moved, _ = community._local_moving(links, strength, float(links.count()), start, to_the_last=True)
    assert best_single_move(pairs, {r["node"]: r["comm"] for r in moved.collect()}) == 0
    assert min(read) < links.count() / 4 and read[0] == read[-1] == links.count()


def test_separate_triangles_and_a_star(spark):
    triangles = spark.range(20_000).select(F.inline(F.array(*[
        F.struct((F.col("id") * 3 + a).alias("u"), (F.col("id") * 3 + b).alias("v")) for a, b in ((0, 1), (0, 2), (1, 2))])))
    found = louvain(triangles)
    assert found.where(F.col("community") != F.col("user_id") - F.col("user_id") % 3).isEmpty()
    star = partition_of(spark, [(0, i) for i in range(1, 3000)] + [(5000, 5000)])
    assert set(star.values()) == {0, 5000} and star[5000] == 5000


def test_profiles(spark):
    communities = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (7, 7)], "user_id long, community long")
    ranks = spark.createDataFrame([(1, 0.2), (2, 0.4), (3, 0.4), (7, 0.1)], "user_id long, pagerank double")
    posts = spark.createDataFrame([(1, "#Sun and #sun, ##sea#Été!"), (1, "# no #-tag"), (2, "#SUN_1 #sun"), (3, None), (9, "#sun"), (None, "#sun")],
                                  "user_id long, content string")
    rows = {r["community"]: r.asDict(recursive=True) for r in community_profiles(communities, ranks, posts).collect()}
    assert rows[1] == {"community": 1, "members": 3, "leader_id": 2, "posters": 3, "topics": [
        {"tag": "#sun", "members": 2}, {"tag": "#sea", "members": 1}, {"tag": "#sun_1", "members": 1}, {"tag": "#été", "members": 1}]}
    assert rows[7] == {"community": 7, "members": 1, "leader_id": 7, "posters": 0, "topics": []}
