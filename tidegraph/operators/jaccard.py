"""People-you-may-know by neighbourhood overlap (Jaccard similarity) on the
undirected simple graph without self-pairs.

``jaccard(u, v) = |N(u) & N(v)| / |N(u) | N(v)|`` for non-neighbours
``v != u``; the union size is ``deg(u) + deg(v) - common``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegraph.operators.graph import neighbour_links, undirected_degrees
from tidegraph.operators.recommend import top_per_user
from tidegraph.session import materialize

PART_PAIRS = 4_000_000


def _light_scores(nb: DataFrame, info: DataFrame, marks: list[str], heavy_degree: int) -> DataFrame:
    """``(user_id, recommended_user_id, jaccard)`` for every pair of non-neighbours that shares a
    neighbour of degree at most the heavy threshold.

    Each light vertex sends the list of its neighbours to each of them, with the
    degrees and heavy neighbours (``marks``, bits of whole numbers) that scoring needs.  All
    candidates of an account so meet in one place and pairs are never moved.
    The lists of one vertex, and the candidates of one account, are dealt out
    in parts of about ``PART_PAIRS`` pairs.
    """
    spark = nb.sparkSession
    ends = materialize(nb.join(info.select(F.col("user_id").alias("dst"), F.col("d").cast("int").alias("d"), *marks), "dst"))
    lists = ["d", *marks, "v"]
    reach = ends.where(F.col("d") <= heavy_degree).groupBy(F.col("src").alias("user_id")).agg(F.sum("d").alias("reach"))
    crowd = materialize(reach.where(F.col("reach") > PART_PAIRS).select("user_id", F.ceil(F.col("reach") / PART_PAIRS).cast("int").alias("shares")))
    pairs = ends.where(F.col("d") <= heavy_degree).agg(F.sum("d")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / PART_PAIRS))

    light = info.where(F.col("d") <= heavy_degree).select(F.col("user_id").alias("src"))
    near = ends.withColumnRenamed("dst", "v").join(light, "src", "left_semi").groupBy("src")
    near = near.agg(F.array_sort(F.collect_list(F.struct(*lists))).alias("near"))  # in order, equal degrees and marks compress well
    parts = F.ceil(F.pow(F.size("near"), F.lit(2)) / PART_PAIRS).cast("int")
    sent = (near.select("src", *[F.col("near")[name].alias(name) for name in lists], parts.alias("parts"))
            .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).repartition(tasks, "src", "part")
            .select(F.explode(F.filter("v", lambda v: F.pmod(F.xxhash64(v), F.col("parts")) == F.col("part"))).alias("user_id"), *lists, F.lit(0).alias("known")))
    known = ends.select(F.col("src").alias("user_id"), *[F.array(name).alias(name) for name in lists[:-1]], F.array("dst").alias("v"), F.lit(1).alias("known"))

    mine = lambda name: F.filter(name, lambda _, i: F.pmod(F.xxhash64(F.get("v", i)), F.col("shares")) == F.col("share"))
    shares = F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)).alias("share")
    met = (sent.unionByName(known).join(crowd, "user_id", "left").select("*", shares)
           .select("user_id", "share", "known", *[F.when(F.col("shares") > 1, mine(name)).otherwise(F.col(name)).alias(name) for name in lists])
           .repartition(tasks, "user_id", "share")
           .select("user_id", "share", "known", F.inline(F.arrays_zip(*lists))).where(F.col("user_id") != F.col("v"))
           .groupBy("user_id", "share", "v").agg(F.count("*").alias("c_light"), F.max("known").alias("known"), *[F.max(name).alias(name) for name in lists[:-1]])
           .where(F.col("known") == 0))
    own = (info.select("user_id", F.col("d").alias("du"), *[F.col(name).alias(f"{name}_u") for name in marks])
           .join(crowd, "user_id", "left").select("*", shares).drop("shares"))
    common = F.col("c_light")
    for name in marks:
        common = common + F.bit_count(F.col(name).bitwiseAND(F.col(f"{name}_u")))
    return (met.join(own.hint("shuffle_hash"), ["user_id", "share"]).withColumn("_c", common)
            .select("user_id", F.col("v").alias("recommended_user_id"), (F.col("_c") / (F.col("du") + F.col("d") - F.col("_c")).cast("double")).alias("jaccard")))


def _score(df: DataFrame) -> DataFrame:
    """Exact Jaccard of pairs that share heavy neighbours only."""
    c = F.size(F.array_intersect("hs_u", "hs_v"))
    return (df.withColumn("_c", c)
            .select("user_id", "recommended_user_id",
                    (F.col("_c") / (F.col("du") + F.col("dv") - F.col("_c")).cast("double")).alias("jaccard")))


def _best(df: DataFrame, k: int) -> DataFrame:
    return top_per_user(df, "jaccard", k).select("user_id", "recommended_user_id", "jaccard")


def _distinct(df: DataFrame) -> DataFrame:
    """One row for each pair, with its best score."""
    return df.groupBy("user_id", "recommended_user_id").agg(F.max("jaccard").alias("jaccard"))


def _kth(df: DataFrame, k: int) -> DataFrame:
    """``(user_id, tau)``: the k-th best score of users with at least k candidates."""
    w = Window.partitionBy("user_id").orderBy(F.col("jaccard").desc(), F.col("recommended_user_id").asc())
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == k)
            .select("user_id", F.col("jaccard").alias("tau")))


def numbered_within(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, counting from 1 within each group in this order.

    Rows are dealt out by ranges, numbered inside each range and moved up by
    the group's rows in earlier ranges, so no task sorts a whole large group.
    """
    ranged = materialize(rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()))
    place = F.row_number().over(Window.partitionBy("_range", *group).orderBy(*order))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("_range", *group).agg(F.count("*").alias("_n"))
              .select("_range", *group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (ranged.withColumn("_place", place).join(before, ["_range", *group])
            .select(*rows.columns, (F.col("_place") + F.col("_before")).alias("pos")))


def jaccard_recommendations(pairs: DataFrame, k: int = 10, heavy_degree: int | None = None) -> DataFrame:
    """Each account's ``k`` best non-neighbours by positive Jaccard, ties by id.

    Counting shared neighbours by pairing up every vertex's neighbours costs
    the sum of squared degrees, which one account followed by a large share
    of the graph turns quadratic.  Vertices above ``heavy_degree`` (default
    ``max(64, sqrt(2m))``) are therefore never used as a pairing middle:

    1. Pairs sharing a light neighbour are counted where the neighbour lists
       of an account's neighbours meet; their overlap through heavy neighbours
       comes from one bit for each heavy vertex (there are at most
       ``2m/threshold``).
    2. Candidates reachable only through heavy neighbours score the same if
       they have the same degree and the same heavy neighbours, so they are
       handled as classes.  Ties go to the smaller id, so of each class an
       account needs only the first ``2k + 1 + d_u`` members: all but ``k`` of
       them may be itself, its neighbours or one of its ``k`` best light
       candidates.  (If a member is a light candidate beyond those, ``k``
       others score more than the whole class.)
       An account with fewer than ``k`` candidates first reads as many entries
       of each heavy neighbour's list, by degree, which either yields ``k``
       candidates or exhausts the lists.  Then it reads the classes whose
       score can still reach its k-th best one.

    Only the ``k`` best light candidates of an account are written.  One that
    is read again as a member of a class scores less there than it did with its
    light neighbours, so the better score of a pair is the right one.

    The result equals the exhaustive computation; the work grows with the
    light pairs and the candidates that can actually enter a top-``k`` list.
    """
    spark = pairs.sparkSession
    nb = materialize(neighbour_links(pairs))
    deg = materialize(undirected_degrees(pairs))
    if heavy_degree is None:
        m2 = nb.count()
        heavy_degree = max(64, int(math.sqrt(m2)))
    heavy = deg.where(F.col("degree") > heavy_degree).select("user_id")
    # heavy neighbour lists: (w, v, d_v, pos) ranked by (degree, id)
    hn = (nb.join(heavy.select(F.col("user_id").alias("src")), "src", "left_semi")
          .join(deg.select(F.col("user_id").alias("dst"), F.col("degree").alias("dv")), "dst")
          .select(F.col("src").alias("w"), F.col("dst").alias("v"), "dv"))
    lists = materialize(numbered_within(hn, ["w"], ["dv", "v"]))
    marks = [f"marks{i}" for i in range(math.ceil(heavy.count() / 63))]
    # the window spans the few heavy vertices only
    places = heavy.select(F.col("user_id").alias("w"), (F.row_number().over(Window.orderBy("user_id")) - 1).alias("place"))
    bits = [F.sum(F.when(F.floor(F.col("place") / 63) == i, F.expr("shiftleft(1L, place % 63)")).otherwise(F.lit(0))).alias(name)
            for i, name in enumerate(marks)]
    hs = (hn.join(places, "w").groupBy(F.col("v").alias("user_id")).agg(F.array_sort(F.collect_list("w")).alias("hs"), *bits))
    info = materialize(deg.join(hs, "user_id", "left")
                       .select("user_id", F.col("degree").alias("d"),
                               F.coalesce("hs", F.array().cast("array<bigint>")).alias("hs"),
                               *[F.coalesce(name, F.lit(0)).alias(name) for name in marks]))
    iu = info.select("user_id", F.col("d").alias("du"), F.col("hs").alias("hs_u"))
    iv = info.select(F.col("user_id").alias("recommended_user_id"), F.col("d").alias("dv"),
                     F.col("hs").alias("hs_v"))
    adjacent = nb.select(F.col("src").alias("user_id"), F.col("dst").alias("recommended_user_id"))

    light = materialize(_best(_light_scores(nb, info, marks, heavy_degree), k))
    n_light = light.groupBy("user_id").agg(F.count("*").alias("n_light"))
    users = (info.where(F.size("hs") > 0).join(n_light, "user_id", "left")
             .select("user_id", F.col("d").alias("du"), F.col("hs").alias("hs_u"), F.coalesce("n_light", F.lit(0)).alias("n_light"))
             .withColumn("span", F.lit(2 * k + 1) + F.col("du")))

    def heavy_only(reached: DataFrame) -> DataFrame:
        cand = (reached.select("user_id", F.col("v").alias("recommended_user_id"))
                .where(F.col("user_id") != F.col("recommended_user_id")).distinct()
                .join(adjacent, ["user_id", "recommended_user_id"], "left_anti"))
        return _score(cand.join(iu, "user_id").join(iv, "recommended_user_id"))

    # pass 1: accounts without k light candidates read a fixed prefix of each heavy list
    short = users.where(F.col("n_light") < k)
    sizes = lists.groupBy("w").agg(F.max("pos").alias("size"))
    first = heavy_only(short.select("user_id", "span", F.explode("hs_u").alias("w")).join(sizes, "w")
                       .select("user_id", "w", F.explode(F.sequence(F.lit(1), F.least("span", "size"))).alias("pos"))
                       .join(lists, ["w", "pos"]))
    found = materialize(_distinct(light.unionByName(first)))
    # pass 2: read the first members of each class whose score reaches the k-th best
    members = materialize(numbered_within(iv.where(F.size("hs_v") > 0).withColumnRenamed("recommended_user_id", "v"),
                                          ["dv", "hs_v"], ["v"]))
    classes = members.groupBy("dv", "hs_v").agg(F.max("pos").alias("size"))
    by_heavy = materialize(classes.select("*", F.explode("hs_v").alias("w")))
    readers = materialize(users.join(_kth(found, k), "user_id"))
    # accounts of one class see the same scores, so classes are compared once for all their accounts
    h = F.size("hs_u")
    reach = (readers.groupBy("du", "hs_u").agg((F.min("tau") * (1 - 1e-9)).alias("least"))
             .select("*", (h / F.col("least") - F.col("du") + h).alias("dmax"), F.explode("hs_u").alias("w"))
             .join(by_heavy.select("w", "dv").distinct(), "w").where("dv <= dmax").join(by_heavy, ["w", "dv"]))
    common = F.size(F.array_intersect("hs_u", "hs_v"))
    scored = (reach.withColumn("class_score", common / (F.col("du") + F.col("dv") - common)).where("class_score >= least")
              .select("du", "hs_u", "dv", "hs_v", "size", "class_score").distinct())
    second = heavy_only(readers.join(scored, ["du", "hs_u"]).where(F.col("class_score") >= F.col("tau") * (1 - 1e-9))
                        .select("user_id", "dv", "hs_v", F.explode(F.sequence(F.lit(1), F.least("span", "size"))).alias("pos"))
                        .join(members, ["dv", "hs_v", "pos"]))
    return _best(_distinct(found.unionByName(second)), k)


def dense_index(ids: DataFrame, col: str) -> DataFrame:
    """``(col, idx)`` numbering the distinct values of ``col`` 0, 1, ... in order.

    Range-partitions the values, numbers rows inside each range and adds the
    sizes of all earlier ranges (one small row per partition), so no single
    task sees all values.  The partitioned copy is checkpointed so both uses
    see the same partitions.
    """
    ranged = (ids.select(col).distinct().repartitionByRange(col)
              .withColumn("_pid", F.spark_partition_id())).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(col)) - 1)
    sizes = ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
    # one row per partition: a running sum over a handful of rows
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .select(col, (F.col("_off") + F.col("_local")).alias("idx")))


def jaccard_padded_recommendations(pairs: DataFrame, k: int = 10) -> DataFrame:
    """As ``jaccard_recommendations``, but zero scores also fill each list of
    ``k``: after the positive scores come the smallest eligible ids.

    An account needing padding has fewer than ``k`` positive candidates, so
    its ``k`` smallest eligible ids lie among the first
    ``k + 1 + deg(u) + positives(u)`` ids of the graph.  Only those index
    positions are generated per account (an equi-join on the index), which
    keeps the work linear in accounts and edges instead of all pairs.
    Accounts of degree 0 (only a self-follow) pad from ids of positive degree.
    """
    pairs = materialize(pairs)
    deg = materialize(undirected_degrees(pairs))
    top_pos = materialize(jaccard_recommendations(pairs, k))
    pos_count = top_pos.groupBy("user_id").agg(F.count("*").alias("npos"))
    # fewer than k in the top list means these are all of the account's positives
    need = (deg.join(pos_count, "user_id", "left")
            .select("user_id", "degree", F.coalesce("npos", F.lit(0)).alias("npos"))
            .where(F.col("npos") < k))
    all_idx = dense_index(deg.select("user_id"), "user_id")
    linked_idx = dense_index(deg.where(F.col("degree") > 0).select("user_id"), "user_id")
    span = F.lit(k + 1) + F.col("degree") + F.col("npos")
    slots_any = (need.where(F.col("degree") > 0)
                 .select("user_id", F.explode(F.sequence(F.lit(0), span - 1)).alias("idx"))
                 .join(all_idx.withColumnRenamed("user_id", "recommended_user_id"), "idx"))
    slots_linked = (need.where(F.col("degree") == 0)
                    .select("user_id", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("idx"))
                    .join(linked_idx.withColumnRenamed("user_id", "recommended_user_id"), "idx"))
    slots = slots_any.unionByName(slots_linked).select("user_id", "recommended_user_id")
    adjacent = neighbour_links(pairs).select(F.col("src").alias("user_id"),
                                             F.col("dst").alias("recommended_user_id"))
    zeros = (slots.where(F.col("user_id") != F.col("recommended_user_id"))
             .join(adjacent, ["user_id", "recommended_user_id"], "left_anti")
             .join(top_pos.select("user_id", "recommended_user_id"),
                   ["user_id", "recommended_user_id"], "left_anti")
             .withColumn("jaccard", F.lit(0.0)))
    return top_per_user(top_pos.unionByName(zeros), "jaccard", k).select(
        "user_id", "recommended_user_id", "jaccard")
