"""A seven-user graph whose results are worked out by hand.

It has a duplicate edge (1 -> 2 twice), a vertex without out-edges (6) and an
isolated user (7).
"""

import datetime as dt

EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (3, 5), (4, 1), (4, 6), (5, 6)]
USERS = [(i, f"User{i}", f"user{i}", None) for i in range(1, 8)]
AS_OF = dt.datetime(2024, 1, 10)
POSTS = [
    (101, 1, "a", dt.datetime(2024, 1, 1)), (102, 1, "b", dt.datetime(2024, 1, 10)),
    (103, 4, "c", dt.datetime(2024, 1, 9, 23, 59, 59)),
    (104, 5, "d", dt.datetime(2024, 1, 1)), (105, 5, "e", dt.datetime(2024, 1, 12)),
    (106, 6, "f", dt.datetime(2024, 1, 7)),
]
# user: (out, in, posts, recency, directed PageRank after 5 rounds, undirected PageRank, clustering)
EXPECTED = {
    1: (3, 1, 2, 1.0, 0.065458, 0.16229, 1.0),
    2: (2, 2, 0, 0.0, 0.063839, 0.16229, 1.0),
    3: (2, 2, 0, 0.0, 0.075043, 0.21484, 0.5),
    4: (2, 2, 1, 0.5, 0.090572, 0.21484, 0.5),
    5: (1, 1, 2, 0.0, 0.059949, 0.12288, 0.0),
    6: (0, 2, 1, 0.25, 0.117724, 0.12288, 0.0),
}
# (user, candidate, mutual, arm, score) with control 0.5/0.3/0.1/0.1 and treatment 0.4/0.4/0.1/0.1
RECOMMENDATIONS = [
    (1, 4, 3, "treatment", 5.372897), (1, 5, 1, "treatment", 3.197954),
    (2, 1, 1, "control", 3.163728), (2, 5, 1, "control", 2.698466), (2, 6, 1, "control", 4.356710),
    (3, 1, 1, "treatment", 3.718304), (3, 6, 2, "treatment", 5.833947),
    (4, 2, 2, "control", 3.315161), (4, 3, 1, "control", 3.151288),
]
JACCARD = {(1, 5): 0.25, (1, 6): 0.25, (2, 5): 0.25, (2, 6): 0.25, (3, 6): 0.5, (4, 5): 0.5}
WEIGHTS = {
    "control": {"w_mutual": 0.5, "w_influence": 0.3, "w_activity": 0.1, "w_recency": 0.1},
    "treatment": {"w_mutual": 0.4, "w_influence": 0.4, "w_activity": 0.1, "w_recency": 0.1},
}


def frames(spark):
    from tidegraph.sources.tables import SCHEMAS
    users = spark.createDataFrame(USERS, SCHEMAS["users"])
    edges = spark.createDataFrame(EDGES, "user_a bigint, user_b bigint")
    posts = spark.createDataFrame(POSTS, SCHEMAS["posts"])
    return users, edges, posts
