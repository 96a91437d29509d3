"""Served tables: upserts into them and the lookups read from them.

The served user table ``user_state (user_id, name, username,
pagerank_score)`` and the served recommendation table ``rec_state
(user_id, recommended_user_id, score)`` are keyed tables.  Upserts replace
rows by key and never delete stale keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegraph.functions.columns import arm_of
from tidegraph.operators.recommend import top_per_user
from tidegraph.session import materialize


def upsert(old: DataFrame, new: DataFrame, keys: list[str], replacing: DataFrame | None = None) -> DataFrame:
    """Insert-or-replace by ``keys``: old rows without a new row, plus all new rows.

    ``replacing`` are the new rows that have an old one, if they are known."""
    cols = old.columns
    return old.join((new if replacing is None else replacing).select(*keys), keys, "left_anti").select(*cols).unionByName(new.select(*cols))


def upsert_users(user_state: DataFrame, ranks: DataFrame, users: DataFrame) -> DataFrame:
    """Merge fresh ranks into the served user table.

    New rows carry the user's name and username from ``users``; a missing
    user or a null value becomes the empty string.
    """
    named = users.select("user_id", "name", "username")
    new = (ranks.join(named, "user_id", "left")
           .select("user_id",
                   F.coalesce("name", F.lit("")).alias("name"),
                   F.coalesce("username", F.lit("")).alias("username"),
                   F.col("pagerank").alias("pagerank_score")))
    return upsert(user_state.select("user_id", "name", "username", "pagerank_score"), new, ["user_id"])


def upsert_recommendations(rec_state: DataFrame, recs: DataFrame, served_users: DataFrame) -> DataFrame:
    """Merge fresh recommendation scores for known viewers into ``rec_state``.

    Unknown viewers are few or none, so they are looked up first and the many
    pairs stay where they are.  ``recs`` is read several times and should be a written table.
    If its column ``served`` marks the pairs of ``rec_state`` (see ``mutual_friends``), only these are moved.
    """
    unknown = materialize(recs.select("user_id").distinct().join(served_users.select("user_id"), "user_id", "left_anti"))
    known = recs.where(F.col("user_id").isNotNull()).join(unknown, "user_id", "left_anti")
    new = known.select("user_id", "recommended_user_id", F.col("recommendation_score").alias("score"))
    return upsert(rec_state.select("user_id", "recommended_user_id", "score"), new,
                  ["user_id", "recommended_user_id"], known.where("served") if "served" in recs.columns else None)


def top_scores(df: DataFrame, score_col: str, n: int = 100, id_cols: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Global top ``n`` rows by ``score_col`` descending, ties by the id columns
    (Spark plans this as a per-partition top-n followed by one small merge)."""
    return df.orderBy(F.col(score_col).desc_nulls_last(), *[F.col(c).asc() for c in id_cols]).limit(n)


def top_influencers(user_state: DataFrame, limit: int = 10) -> DataFrame:
    """The highest-scoring served users, ties by id, null scores last."""
    return (user_state.orderBy(F.col("pagerank_score").desc_nulls_last(), F.col("user_id").asc())
            .limit(limit).select("user_id", "name", "username", "pagerank_score"))


def user_recommendations(rec_state: DataFrame, user_state: DataFrame, k: int = 10) -> DataFrame:
    """Named top-k served recommendations per viewer, with the viewer's arm.

    Candidates unknown to ``user_state`` are dropped before the cut.
    """
    names = user_state.select(F.col("user_id").alias("recommended_user_id"), "name", "username")
    known = rec_state.join(names, "recommended_user_id")
    return (top_per_user(known, "score", k)
            .select("user_id", arm_of("user_id").alias("experiment_variant"),
                    "recommended_user_id", "name", "username", "score"))


def recommendation_lists(rec_state: DataFrame, k: int = 5) -> DataFrame:
    """One ordered list per viewer for the lookup cache.

    ``recs`` holds the viewer's best ``k`` rows (score descending, ties by
    candidate id) as ``(recommended_user_id, score)`` structs; ``recs_json``
    is the same list as JSON and ``cache_key`` is ``recs:<user_id>``.
    """
    top = top_per_user(rec_state.select("user_id", "recommended_user_id", "score"), "score", k)
    # sort key: scored rows first, then score descending, then candidate id
    lists = (top.groupBy("user_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.col("score").isNull().alias("k0"), (-F.col("score")).alias("k1"),
                 F.col("recommended_user_id").alias("k2"),
                 F.col("recommended_user_id"), F.col("score")))).alias("_l")))
    recs = F.transform("_l", lambda s: F.struct(s["recommended_user_id"].alias("recommended_user_id"),
                                                s["score"].alias("score")))
    return (lists.select(F.concat(F.lit("recs:"), F.col("user_id").cast("string")).alias("cache_key"),
                         "user_id", recs.alias("recs"))
            .withColumn("recs_json", F.to_json("recs", {"ignoreNullFields": "false"})))


def influencer_leaderboard(user_state: DataFrame, limit: int = 10) -> DataFrame:
    """Top served users with position, display fallbacks, initials and share of the top score."""
    top = top_influencers(user_state, limit)
    w = Window.orderBy(F.col("pagerank_score").desc_nulls_last(), F.col("user_id").asc())
    uid = F.col("user_id").cast("string")
    has_name = F.col("name").isNotNull() & (F.col("name") != "")
    has_handle = F.col("username").isNotNull() & (F.col("username") != "")
    display = F.when(has_name, F.col("name")).otherwise(F.concat(F.lit("User "), uid))
    handle = F.when(has_handle, F.concat(F.lit("@"), F.col("username"))) \
        .otherwise(F.concat(F.lit("@user"), uid))
    initials = F.upper(F.substring(F.when(has_name, F.col("name")).otherwise(F.concat(F.lit("U"), uid)), 1, 2))
    top_score = F.max("pagerank_score").over(Window.partitionBy(F.lit(1)))
    # the window spans at most ``limit`` rows: the ordered, limited top list
    return top.select(
        F.row_number().over(w).alias("position"), "user_id",
        display.alias("display_name"), handle.alias("handle"), initials.alias("initials"),
        F.col("pagerank_score").alias("score"),
        F.when(top_score > 0, F.lit(100.0) * F.col("pagerank_score") / top_score)
        .otherwise(F.lit(0.0)).alias("pct_of_max"))
