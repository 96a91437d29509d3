"""Friend-of-friend recommendations scored per experiment arm.

A candidate pair ``(a, c)`` has a path ``a -> b -> c`` over edge rows, no
edge ``a -> c`` and ``a != c``; an edge ``c -> a`` does not exclude it.
``mutual_friends`` counts paths, so repeated edges multiply it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegraph.functions.columns import CONTROL, TREATMENT, arm_of, salted_self_join
from tidegraph.functions.weights import resolve_weights, weight_column
from tidegraph.session import materialize

RECOMMENDATION_COLUMNS = ["user_id", "recommended_user_id", "mutual_friends", "pagerank",
                          "experiment_variant", "recommendation_score"]
# Followers in one list of viewers, and those from which on a candidate's pairs are dealt out.
LIST_LENGTH = 1_000
DEALT_FOLLOWERS = 10_000


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` links with their row count ``m``."""
    return (edges.groupBy(F.col("user_a").alias("src"), F.col("user_b").alias("dst"))
            .agg(F.count("*").alias("m")))


def two_hop_paths(edges: DataFrame) -> DataFrame:
    """Distinct paths ``(src, mid, dst)`` over links with ``src != dst`` and no
    link ``src -> dst``, with ``paths`` = the number of edge-row paths they stand for."""
    links = edge_multiplicity(edges)
    first = links.select(F.col("src"), F.col("dst").alias("mid"), F.col("m").alias("m1"))
    second = links.select(F.col("src").alias("mid"), F.col("dst"), F.col("m").alias("m2"))
    known = links.select("src", "dst")
    return (salted_self_join(first, second, "mid").where(F.col("src") != F.col("dst"))
            .join(known, ["src", "dst"], "left_anti")
            .select("src", "mid", "dst", (F.col("m1") * F.col("m2")).alias("paths")))


def assign_variant(df: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Add ``experiment_variant``: even ids are control, odd ids treatment."""
    return df.withColumn("experiment_variant", arm_of(id_col))


def mutual_friends(edges: DataFrame, cap: int | None = None, facts: DataFrame | None = None,
                   communities: DataFrame | None = None, served: DataFrame | None = None) -> DataFrame:
    """``(user_id, recommended_user_id, mutual_friends)`` for every candidate pair.

    Parallel edges are collapsed into multiplicities before the two-hop join,
    so the join reads each distinct link once and the path count is the
    product of multiplicities.  With ``cap``, paths through a middle vertex
    whose degree (rows as follower plus rows as followee) exceeds ``cap`` are
    ignored, which bounds the join's fan-out at hubs.

    ``facts`` are columns by ``recommended_user_id``; candidates without a row
    there are dropped.  ``communities (user_id, community)`` keeps the pairs
    inside one community and names it; the others are never formed.  All paths to a candidate meet in one place, so they
    are moved once for counting, for dropping known links and for the facts.
    They travel as lists of viewers; those of much followed accounts are
    split, and the pairs of a much followed candidate are dealt out by viewer.
    Pairs of one candidate stay side by side, so that they are stored in little room.

    ``served (user_id, recommended_user_id)`` adds the column ``served``, which
    tells the candidate pairs that are among these rows.
    """
    links = materialize(edge_multiplicity(edges))
    crowd = materialize(links.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n")).where(F.col("n") > LIST_LENGTH)
                        .select("id", F.ceil(F.col("n") / LIST_LENGTH).cast("int").alias("lists"), F.ceil(F.col("n") / DEALT_FOLLOWERS).cast("int").alias("shares")))
    lists_of = lambda key: crowd.select(F.col("id").alias(key), "lists")
    shares_of = lambda key: crowd.select(F.col("id").alias(key), "shares")

    if communities is None:
        member = lambda df, id_col, name: df.withColumn(name, F.lit(0))
    else:
        member = lambda df, id_col, name: df.join(communities.select(F.col("user_id").alias(id_col), F.col("community").alias(name)), id_col)

    followers = (member(links, "src", "community").join(lists_of("dst"), "dst", "left")
                 .groupBy(F.col("dst").alias("b"), F.pmod(F.xxhash64("src"), F.coalesce("lists", F.lit(1))).cast("int").alias("part"), F.col("m").alias("m1"), "community")
                 .agg(F.collect_list("src").alias("viewers")))
    middles = followers
    if cap is not None:
        deg = (edges.select(F.explode(F.array("user_a", "user_b")).alias("b"))
               .groupBy("b").agg(F.count("*").alias("deg")))
        middles = followers.join(deg.where(F.col("deg") <= cap).select("b"), "b", "left_semi")
    second = (member(links.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("m").alias("m2")), "c", "own")
              .join(shares_of("c"), "c", "left").join(lists_of("b"), "b", "left")
              .select("b", F.explode(F.sequence(F.lit(0), F.coalesce("lists", F.lit(1)) - 1)).alias("part"), "c", "m2", "shares", "own"))
    paths = second.join(middles, ["b", "part"]).where(F.col("own") == F.col("community")).select("c", "shares", "community", (F.col("m1") * F.col("m2")).alias("paths"), "viewers")
    known = (followers.withColumnRenamed("b", "c").join(shares_of("c"), "c", "left")
             .select("c", "shares", "community", F.lit(None).cast("long").alias("paths"), "viewers"))
    dealt = F.when(F.col("shares") > 1, F.transform("viewers", lambda a: F.array(a))).otherwise(F.array("viewers"))
    met = paths.unionByName(known)
    if served is not None:  # no path, so that they count for nothing
        old = member(served.select(F.col("recommended_user_id").alias("c"), F.col("user_id").alias("a")), "a", "community")
        met = met.unionByName(old.join(shares_of("c"), "c", "left").select("c", "shares", "community", F.lit(0).cast("long").alias("paths"), F.array("a").alias("viewers")))
    pairs = (met.select("c", "shares", "community", "paths", F.explode(dealt).alias("viewers"))
             .select("c", "community", F.when(F.col("shares") > 1, F.pmod(F.xxhash64(F.col("viewers")[0]), "shares").cast("int")).otherwise(F.lit(0)).alias("share"), "paths", "viewers")
             .repartition("c", "share").sortWithinPartitions("c")
             .select("c", "share", "community", F.explode("viewers").alias("a"), "paths").where(F.col("a") != F.col("c"))
             .groupBy("c", "share", "a", "community").agg(F.sum("paths").alias("mutual_friends"), F.count_if(F.col("paths").isNull()).alias("known"),
                  *([(F.count_if(F.col("paths") == 0) > 0).alias("served")] if served is not None else []))
             .where((F.col("known") == 0) & (F.col("mutual_friends") > 0)))
    if facts is not None:
        facts = facts.withColumnRenamed("recommended_user_id", "c")
        placed = (facts.join(shares_of("c"), "c", "left")
                  .select(*facts.columns, F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)).alias("share")))
        pairs = pairs.join(placed.hint("shuffle_hash"), ["c", "share"])
    return pairs.select(F.col("a").alias("user_id"), F.col("c").alias("recommended_user_id"), "mutual_friends",
                        *[name for name in (facts.columns if facts is not None else []) if name != "c"],
                        *(["community"] if communities is not None else []), *(["served"] if served is not None else []))


def candidate_features(ranks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rank and features of every ranked account, with zeros for missing features."""
    return (ranks.join(metrics.select("user_id", "total_connections", "post_count",
                                      "recency_score"), "user_id", "left")
            .select(F.col("user_id").alias("recommended_user_id"), "pagerank",
                    F.coalesce("total_connections", F.lit(0)).alias("tc"),
                    F.coalesce("post_count", F.lit(0)).alias("pc"),
                    F.coalesce("recency_score", F.lit(0.0)).alias("rs")))


def score_candidates(candidates: DataFrame, weights: dict) -> DataFrame:
    """Attach the viewer's arm to pairs with ``candidate_features``, and score.

    ``score = w_mutual*mutual + w_influence*100*pagerank
    + w_activity*(total_connections + post_count) + w_recency*recency``.
    """
    scored = candidates.withColumn("experiment_variant", arm_of("user_id"))
    score = (weight_column(weights, "w_mutual") * F.col("mutual_friends")
             + weight_column(weights, "w_influence") * F.lit(100.0) * F.col("pagerank")
             + weight_column(weights, "w_activity") * (F.col("tc") + F.col("pc")).cast("double")
             + weight_column(weights, "w_recency") * F.col("rs"))
    return scored.select("user_id", "recommended_user_id", "mutual_friends", "pagerank",
                         "experiment_variant", score.alias("recommendation_score"), *[c for c in candidates.columns if c in ("community", "served")])


def recommend(edges: DataFrame, ranks: DataFrame, metrics: DataFrame, weights: dict | None = None,
              limit: int | None = None, communities: DataFrame | None = None, served: DataFrame | None = None) -> DataFrame:
    """Friend-of-friend recommendations for every viewer, scored per arm.

    ``weights`` is ``{arm: {w_*: value}}`` (see ``resolve_weights``); without
    it the defaults apply.  ``limit`` keeps each viewer's best rows.
    ``communities`` keeps pairs inside one community and ``served`` marks those served by now (see ``mutual_friends``).
    Candidates without a rank are dropped; candidates without features get zeros.
    """
    weights = weights or resolve_weights()
    facts = candidate_features(ranks, metrics)
    if limit and communities is None and served is None and min(weights[arm]["w_mutual"] for arm in (CONTROL, TREATMENT)) >= 0:
        candidates = promising_candidates(edges, ranks, metrics, weights, limit).join(facts, "recommended_user_id")
    else:
        candidates = mutual_friends(edges, facts=facts, communities=communities, served=served)
    recs = score_candidates(candidates, weights)
    return top_per_user(recs, "recommendation_score", limit) if limit else recs


def promising_candidates(edges: DataFrame, ranks: DataFrame, metrics: DataFrame, weights: dict, limit: int) -> DataFrame:
    """Those rows of ``mutual_friends`` that can be among a viewer's ``limit`` best.

    All of a candidate's score but the mutual friends is its own, whoever the
    viewer is.  Lists of followed accounts travel with these own scores to the
    viewers, so all of a viewer's candidates meet in one place and only the best
    are moved on.  Own scores are rounded on the way; pairs that the rounding
    could bring into the list are kept.  Long lists, the followers of much
    followed accounts and the candidates of viewers who follow very many are split.
    """
    links = materialize(edge_multiplicity(edges))
    split = lambda end, key, length, name: materialize(
        links.groupBy(F.col(end).alias(key)).agg(F.count("*").alias("n")).where(F.col("n") > length)
        .select(key, F.ceil(F.col("n") / length).cast("int").alias(name)))
    lists, crowds, shares = split("src", "b", LIST_LENGTH, "lists"), split("dst", "b", LIST_LENGTH, "crowds"), split("src", "a", DEALT_FOLLOWERS, "shares")
    one_of = lambda item, parts: F.pmod(F.xxhash64(item), F.coalesce(parts, F.lit(1))).cast("int")
    each_of = lambda parts: F.explode(F.sequence(F.lit(0), F.coalesce(parts, F.lit(1)) - 1))

    own = lambda w: F.coalesce(F.lit(w["w_influence"] * 100.0) * F.col("pagerank") + F.lit(w["w_activity"]) * (F.col("tc") + F.col("pc"))
                               + F.lit(w["w_recency"]) * F.col("rs"), F.lit(float("-inf"))).cast("float")
    accounts = candidate_features(ranks, metrics).select(F.col("recommended_user_id").alias("dst"), *[own(weights[arm]).alias(arm) for arm in (CONTROL, TREATMENT)])
    followed = (links.join(accounts, "dst").withColumnRenamed("src", "b").join(lists, "b", "left")
                .groupBy("b", one_of("dst", "lists").alias("list"), F.col("m").alias("m2"))
                .agg(F.collect_list("dst").alias("ids"), *[F.collect_list(arm).alias(arm) for arm in (CONTROL, TREATMENT)])
                .join(crowds, "b", "left").select("*", each_of("crowds").alias("crowd")).drop("crowds"))
    viewers = (links.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("m").alias("m1")).join(lists, "b", "left").join(crowds, "b", "left")
               .select("a", "b", "m1", one_of("a", "crowds").alias("crowd"), each_of("lists").alias("list")))
    paths = (viewers.join(followed, ["b", "list", "crowd"])
             .select("a", (F.col("m1") * F.col("m2")).alias("paths"), "ids", F.when(arm_of("a") == CONTROL, F.col(CONTROL)).otherwise(F.col(TREATMENT)).alias("owns")))
    known = links.select(F.col("src").alias("a"), F.lit(None).cast("long").alias("paths"), F.array("dst").alias("ids"), F.array(F.lit(None).cast("float")).alias("owns"))
    whole = F.array(F.struct("ids", "owns"))
    dealt = F.transform(F.arrays_zip("ids", "owns"), lambda c: F.struct(F.array(c["ids"]).alias("ids"), F.array(c["owns"]).alias("owns")))
    pairs = (paths.unionByName(known).join(shares, "a", "left")
             .select("a", "shares", "paths", F.inline(F.when(F.col("shares") > 1, dealt).otherwise(whole)))
             .select("a", F.when(F.col("shares") > 1, one_of(F.col("ids")[0], "shares")).otherwise(F.lit(0)).alias("share"), "paths", "ids", "owns")
             .repartition("a", "share")
             .select("a", "share", "paths", F.inline(F.arrays_zip(F.col("ids").alias("c"), F.col("owns").alias("own"))))
             .where(F.col("a") != F.col("c")).groupBy("a", "share", "c")
             .agg(F.sum("paths").alias("mutual_friends"), F.max("own").alias("own"), F.count_if(F.col("paths").isNull()).alias("known"))
             .where(F.col("known") == 0))
    mutual = weight_column(weights, "w_mutual", "arm") * F.col("mutual_friends")
    best_first = Window.partitionBy("a", "share").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (pairs.withColumn("arm", arm_of("a")).withColumn("score", mutual + F.col("own"))
            .withColumn("goal", F.nth_value("score", limit).over(best_first))
            .where(F.col("goal").isNull() | (F.col("score") + 1e-6 * (F.abs(mutual) + F.abs("own") + F.abs("goal")) >= F.col("goal")))
            .select(F.col("a").alias("user_id"), F.col("c").alias("recommended_user_id"), F.col("mutual_friends").cast("long").alias("mutual_friends")))


def top_per_user(df: DataFrame, score_col: str, k: int, user_col: str = "user_id",
                 item_col: str = "recommended_user_id") -> DataFrame:
    """Each user's first ``k`` rows by ``score_col`` descending, ties by item id.

    ``row_number`` with a filter lets Spark insert a per-partition group limit
    before the shuffle, so a user with very many rows is cut map-side.
    """
    w = Window.partitionBy(user_col).orderBy(F.col(score_col).desc_nulls_last(), F.col(item_col).asc())
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= k).drop("_rn"))
