"""Named queries over the input tables.

Every function takes ``(spark, data_dir)`` - a folder of ``<table>.parquet``
files - and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.operators import graph as G
from tidegraph.operators import pagerank as PR
from tidegraph.operators import community as CM
from tidegraph.operators import engagement as EN
from tidegraph.operators import experiment as EX
from tidegraph.operators import jaccard as JC
from tidegraph.operators import serving as SV
from tidegraph.operators.evaluate import edge_split as _edge_split
from tidegraph.operators.evaluate import (per_arm_metrics, split_edges, top_k_predictions, truth_sets,
                                          user_precision_recall)
from tidegraph.operators.features import post_activity as _post_activity
from tidegraph.operators.features import recency_scores
from tidegraph.operators.recommend import mutual_friends
from tidegraph.plans.jobs import AS_OF, PAGERANK_ROUNDS, SPLIT_SEED, compute_recommendations
from tidegraph.session import materialize
from tidegraph.sources.tables import read_table


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.follow_edges(read_table(spark, data_dir, "connections"))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.undirected_edges(_edges(spark, data_dir))


# --- graph ---------------------------------------------------------------------------

def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-, in- and total degree of every account in the follow graph."""
    return G.degrees(_edges(spark, data_dir))


def post_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post count and latest post time per author."""
    return _post_activity(read_table(spark, data_dir, "posts"))


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follow graph as a simple undirected graph."""
    return _pairs(spark, data_dir)


def pagerank_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of the undirected simple graph, to convergence."""
    return PR.pagerank_undirected(_edges(spark, data_dir))


def pagerank_redistributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-round directed PageRank with dangling rank spread evenly."""
    return PR.pagerank(_edges(spark, data_dir), rounds=PAGERANK_ROUNDS, dangling="redistribute")


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised degree centrality in the undirected graph."""
    return G.degree_centrality(_pairs(spark, data_dir))


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering coefficient, degree and triangles per account."""
    return G.clustering_coefficients(_pairs(spark, data_dir))


def graph_clustering_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices, triangles and average clustering of the undirected graph."""
    return G.clustering_summary(G.clustering_coefficients(_pairs(spark, data_dir)))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices, edge rows and the highest directed PageRank."""
    edges = _edges(spark, data_dir)
    counts = edges.agg(F.count("*").alias("edges"))
    nodes = G.graph_nodes(edges).agg(F.count("*").alias("nodes"))
    top = PR.pagerank(edges, rounds=PAGERANK_ROUNDS).agg(F.max("pagerank").alias("top_pagerank"))
    return nodes.crossJoin(counts).crossJoin(top).select("nodes", "edges", "top_pagerank")


def edge_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 train/test labels of the follow edges."""
    return _edge_split(_edges(spark, data_dir), seed=SPLIT_SEED)


# --- recommendations -------------------------------------------------------------------

def capped_mutual_friends(spark: SparkSession, data_dir: str, cap: int = 1000) -> DataFrame:
    """Friend-of-friend path counts ignoring middle accounts above ``cap`` degree."""
    return mutual_friends(_edges(spark, data_dir), cap=cap)


def recommendations_top10(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Each viewer's ten best friend-of-friend recommendations."""
    return compute_recommendations(spark, data_dir, limit=limit)


# --- served tables ---------------------------------------------------------------------

def top_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scoring served users."""
    return SV.top_influencers(read_table(spark, data_dir, "user_state"), 10)


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named top-ten served recommendations per viewer."""
    return SV.user_recommendations(read_table(spark, data_dir, "rec_state"),
                                   read_table(spark, data_dir, "user_state"), 10)


def influencer_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard leaderboard of the top served users."""
    return SV.influencer_leaderboard(read_table(spark, data_dir, "user_state"), 10)


# --- engagement, influence and feed ---------------------------------------------------

def post_engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted engagement of every post."""
    return EN.post_engagement_scores(read_table(spark, data_dir, "posts"),
                                     read_table(spark, data_dir, "interactions"))


def author_engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total weighted engagement received per author."""
    return EN.author_engagement_scores(read_table(spark, data_dir, "posts"),
                                       read_table(spark, data_dir, "interactions"))


def interaction_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted actor -> author graph from the interaction log."""
    return EN.interaction_graph(read_table(spark, data_dir, "interactions"),
                                read_table(spark, data_dir, "posts"))


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-round PageRank over the engagement graph."""
    return PR.weighted_pagerank(interaction_graph(spark, data_dir), rounds=PAGERANK_ROUNDS)


def composite_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite influence: 0.4 PageRank, 0.3 engagement, 0.2 centrality, 0.1 recency."""
    edges = _edges(spark, data_dir)
    users = read_table(spark, data_dir, "users")
    posts = read_table(spark, data_dir, "posts")
    return EN.composite_influence(
        users,
        PR.pagerank(edges, rounds=PAGERANK_ROUNDS),
        EN.author_engagement_scores(posts, read_table(spark, data_dir, "interactions")),
        G.degree_centrality(G.undirected_edges(edges)),
        recency_scores(_post_activity(posts), AS_OF))


def top_composite_influencers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The ten most influential users by composite influence, with names."""
    users = read_table(spark, data_dir, "users").select("user_id", "name", "username")
    best_first = [F.col("score").desc(), F.col("user_id").asc()]
    top = materialize(composite_influence(spark, data_dir).orderBy(*best_first).limit(limit))
    # The few ids go to the users, so the users aren't shuffled.
    named = users.join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    return (top.join(F.broadcast(named), "user_id", "left")
            .select("user_id", "name", "username", "score").orderBy(*best_first))


def ranked_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-decayed home feed: top 20 posts of followed accounts per viewer."""
    return EN.ranked_feed(_edges(spark, data_dir), read_table(spark, data_dir, "posts"),
                          read_table(spark, data_dir, "interactions"), AS_OF, half_life_days=7.0, k=20)


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily influence peak, mean and day-over-day change per user."""
    return EN.score_trend(read_table(spark, data_dir, "score_snapshots"))


# --- experiment reports ---------------------------------------------------------------

def ab_ctr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate per logged arm, best first."""
    return EX.ab_ctr(read_table(spark, data_dir, "engagements"))


def ab_ctr_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate per day and logged arm."""
    return EX.ab_ctr_daily(read_table(spark, data_dir, "engagements"))


def ab_lift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate of treatment against control, with a confidence interval over viewers."""
    return EX.ab_lift(read_table(spark, data_dir, "engagements"))


def ab_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagements and viewers per logged arm against the parity rule."""
    return EX.ab_assignment_audit(read_table(spark, data_dir, "engagements"))


# --- neighbourhood overlap and communities ---------------------------------------------

def jaccard_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten non-neighbours per account by positive Jaccard similarity."""
    return JC.jaccard_recommendations(_pairs(spark, data_dir), 10)


def jaccard_padded_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten Jaccard non-neighbours per account, zero scores filling the list."""
    return JC.jaccard_padded_recommendations(_pairs(spark, data_dir), 10)


def louvain_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Louvain communities of the undirected follow graph."""
    return CM.louvain(_pairs(spark, data_dir))


def partition_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-community and total modularity of the Louvain partition."""
    pairs = _pairs(spark, data_dir)
    return CM.partition_modularity(pairs, CM.louvain(pairs))


def community_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend-of-friend recommendations whose candidate shares the viewer's community."""
    communities = materialize(CM.louvain(_pairs(spark, data_dir)))
    recs = compute_recommendations(spark, data_dir, communities=communities)
    return recs.select("recommended_user_id", "user_id", "mutual_friends", "pagerank", "experiment_variant", "recommendation_score", "community")


# --- offline and online evaluation ---------------------------------------------------

def jaccard_holdout_evaluation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Holdout precision and recall at 10 of the Jaccard recommender per arm."""
    train, test = split_edges(_edges(spark, data_dir), SPLIT_SEED)
    preds = JC.jaccard_recommendations(G.undirected_edges(train), k).select("user_id", "recommended_user_id")
    return per_arm_metrics(user_precision_recall(preds, truth_sets(test, drop_self=True), k), k)


def served_recs_evaluation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Precision and recall at 10 of served recommendations against later follows."""
    recs = read_table(spark, data_dir, "rec_state")
    preds = top_k_predictions(recs, k, score_col="score")
    events = G.follow_edges(read_table(spark, data_dir, "edge_events"))
    return per_arm_metrics(user_precision_recall(preds, truth_sets(events, drop_self=True), k), k)
