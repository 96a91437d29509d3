"""Community detection (Louvain modularity optimisation), profiles and modularity.

The graph is the undirected simple follow graph without self-pairs, each
pair of weight 1.  Louvain alternates two phases (Blondel et al., 2008):

1. *Local moving.*  Each vertex looks at the communities of its neighbours
   and wants to join the one with the largest modularity gain.
2. *Coarsening.*  Communities become vertices and are moved in turn.

All vertices are moved in parallel rounds.  The gains of two moves add up unless
the moves touch the same community, so a round lets each community either only
lose or only gain members, as its best move asks, and a vertex moves only if its gain outweighs all that
the others who leave or join with it can take away.  Modularity therefore rises
with every accepted move, no round has to be evaluated as a whole, and moving ends
only when no vertex has anything to gain.  After the last coarsening single
vertices get another turn, so that no single move improves the final partition.
Before that, a phase ends when few vertices still want to move, as the next one
takes them up.

Communities are finally labelled by their smallest member id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegraph.operators.graph import neighbour_links
from tidegraph.session import discard, ensure_checkpoint_dir, materialize

# A hashtag: letters, digits and underscores right after '#'.
HASHTAG = r"#[\p{L}\p{Nd}_]+"
# Share of the vertices up to which a round counts as one of few moves.
FEW = 0.02


def _wanted_moves(links: DataFrame, state: DataFrame, two_m: float, turn: int) -> DataFrame:
    """``(node, own, comm, k, gain)`` for each vertex that some other community suits better than its own.

    ``state`` is ``(node, comm, k, tot)`` with the strengths of the vertex and of
    its community.  Gains are in units of ``1 / (2 m^2)``, hence whole numbers.
    """
    there = state.select(F.col("node").alias("dst"), "comm", "tot")
    near = (links.join(there, "dst").groupBy(F.col("src").alias("node"), "comm")
            .agg(F.sum("w").alias("k_in"), F.first("tot").alias("comm_tot")))
    here = state.select("node", F.col("comm").alias("own"), "k", "tot")
    value = F.lit(two_m) * F.col("k_in") - F.col("k") * F.when(F.col("comm") == F.col("own"), F.col("tot") - F.col("k")).otherwise(F.col("comm_tot"))
    other = F.when(F.col("comm") != F.col("own"), F.struct(value.alias("value"), (-F.col("comm")).alias("neg"), F.col("comm").alias("comm")))
    best = (near.join(here, "node").groupBy("node", "own", "k", "tot")
            .agg(F.max(F.when(F.col("comm") == F.col("own"), value)).alias("stay"), F.max(other).alias("best")))
    stay = F.coalesce("stay", -F.col("k") * (F.col("tot") - F.col("k")))
    # A community of its own is worth nothing, which can be better than all others.
    alone = F.coalesce(F.col("best.value"), F.lit(-1.0)) < 0
    gain = F.when(alone, F.lit(0.0)).otherwise(F.col("best.value")) - stay
    return (best.select("node", "own", F.when(alone, F.xxhash64("node", F.lit(turn))).otherwise(F.col("best.comm")).alias("comm"), "k",
                        gain.alias("gain"), "tot")
            .where(F.col("gain") > F.greatest(F.lit(0.5), F.lit(1e-12) * F.col("k") * F.col("tot"))).drop("tot"))


def _compatible(moves: DataFrame, turn: int) -> DataFrame:
    """The moves of a round whose joint gain is at least what is left of each one's own.

    Movers that share a community cost each other at most the product of their
    strengths.  Where too many want the same, a share of them is drawn by lot.
    """
    def crowded(chosen: DataFrame) -> DataFrame:
        leaving = chosen.groupBy("own").agg(F.sum("k").alias("leaving"))
        joining = chosen.groupBy("comm").agg(F.sum("k").alias("joining"))
        cost = F.col("k") * (F.col("leaving") + F.col("joining") - 2 * F.col("k"))
        return chosen.join(leaving, "own").join(joining, "comm").withColumn("cost", cost).drop("leaving", "joining")

    lot_first = F.struct("gain", F.xxhash64("node", F.lit(turn)).alias("lot"))
    touched = moves.select(F.inline(F.array(F.struct(F.col("own").alias("touched"), lot_first.alias("first"), F.lit(True).alias("loses")),
                                            F.struct(F.col("comm").alias("touched"), lot_first.alias("first"), F.lit(False).alias("loses")))))
    roles = touched.groupBy("touched").agg(F.max_by("loses", "first").alias("loses"))
    losing, gaining = roles.where("loses").select(F.col("touched").alias("own")), roles.where("NOT loses").select(F.col("touched").alias("comm"))
    free = moves.join(losing, "own", "left_semi").join(gaining, "comm", "left_semi")
    lot = F.pmod(F.xxhash64("node", F.lit(turn), F.lit(1)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    drawn = crowded(free).where(lot * 2 * F.col("cost") <= F.col("gain")).drop("cost")
    return crowded(drawn).where(F.col("cost") < F.col("gain")).select("node", F.col("comm").alias("target"))


def _local_moving(links: DataFrame, strength: DataFrame, two_m: float, start: DataFrame, to_the_last: bool) -> tuple[DataFrame, bool]:
    """Move vertices from the communities of ``start (node, comm)``; returns them and whether any moved.

    Once few vertices want to move, moving ends, or goes on ``to_the_last`` gain, as it
    also does if they were few from the start.  Then only vertices that still want to move and neighbours of those that moved look
    again, so these rounds read few links.  When none of them gains, all
    vertices look once more, as the strength of a community matters to everyone.
    """
    assign, moved, turn, near = materialize(strength.join(start, "node").select("node", "comm", "k")), False, 0, None
    few = FEW * assign.count()
    while True:
        seen = assign if near is None else assign.join(near.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), "node")
        state = seen.join(assign.groupBy("comm").agg(F.sum("k").alias("tot")), "comm")
        moves = materialize(_wanted_moves(links if near is None else near, state, two_m, turn))
        wanted = moves.count()
        discard(near)
        if not wanted and near is not None:
            near = None
            continue
        to_the_last = to_the_last or (turn == 0 and wanted <= few)
        if not wanted or (wanted <= few and not to_the_last):
            return assign.select("node", "comm"), moved
        accepted = _compatible(moves, turn)
        if wanted <= few:
            accepted = materialize(accepted)
            awake = links.join(accepted.select(F.col("node").alias("dst")), "dst", "left_semi").select("src").union(moves.select("node")).distinct()
            near = materialize(links.join(awake, "src", "left_semi"))
        else:
            near = None
        after = materialize(assign.join(accepted, "node", "left").select("node", F.coalesce("target", "comm").alias("comm"), "k"))
        discard(moves, assign, accepted)
        assign, moved, turn = after, True, turn + 1


def _coarser(links: DataFrame, strength: DataFrame, partition: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between the communities of ``partition``, and the strength of each."""
    comm = lambda end: partition.select(F.col("node").alias(end), F.col("comm").alias(f"{end}_comm"))
    between = (links.join(comm("src"), "src").join(comm("dst"), "dst").where("src_comm != dst_comm")
               .groupBy(F.col("src_comm").alias("src"), F.col("dst_comm").alias("dst")).agg(F.sum("w").alias("w")))
    return materialize(between), materialize(strength.join(partition, "node").groupBy(F.col("comm").alias("node")).agg(F.sum("k").alias("k")))


def louvain(pairs: DataFrame) -> DataFrame:
    """Louvain communities ``(user_id, community)``; ``community`` is the
    smallest member id.  Every id of ``pairs`` gets a row (self-pair-only ids
    are singletons).  No move of a single vertex raises the modularity."""
    ensure_checkpoint_dir(pairs.sparkSession)
    base = materialize(neighbour_links(pairs).select("src", "dst", F.lit(1.0).alias("w")))
    base_strength = materialize(base.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("k")))
    two_m = float(base.count())
    vertices = pairs.select(F.explode(F.array("u", "v")).alias("user_id")).distinct()
    partition, first = base_strength.select("node", F.col("node").alias("comm")), True
    while two_m:
        # What the first phase leaves is taken up after coarsening, when moving ends only with the last gain.
        partition, moved = _local_moving(base, base_strength, two_m, partition, to_the_last=not first)
        if not (moved or first):
            break
        links, strength, merged, first = base, base_strength, partition, False
        while True:  # communities as vertices, then communities of those
            links, strength = _coarser(links, strength, merged)
            merged, moved = _local_moving(links, strength, two_m, strength.select("node", F.col("node").alias("comm")), to_the_last=False)
            if not moved:
                break
            partition = materialize(partition.join(merged.select(F.col("node").alias("comm"), F.col("comm").alias("next")), "comm")
                                    .select("node", F.col("next").alias("comm")))
    label = partition.groupBy("comm").agg(F.min("node").alias("community"))
    named = partition.join(label, "comm").select(F.col("node").alias("user_id"), "community")
    return vertices.join(named, "user_id", "left").select("user_id", F.coalesce("community", "user_id").alias("community"))


def member_topics(communities: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """``(community, topics)``: the ``k`` hashtags that most members use, as ``(tag, members)``.

    A member counts once per tag.  Tags are in lower case; ties go by tag.
    """
    tags = (posts.select("user_id", F.explode(F.regexp_extract_all("content", F.lit(HASHTAG), F.lit(0))).alias("tag"))
            .select("user_id", F.lower("tag").alias("tag")).distinct())
    counts = tags.join(communities, "user_id").groupBy("community", "tag").agg(F.count("*").alias("members"))
    order = Window.partitionBy("community").orderBy(F.col("members").desc(), "tag")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    listed = F.array_sort(F.collect_list(F.struct("place", "tag", "members")))
    return top.groupBy("community").agg(F.transform(listed, lambda t: F.struct(t["tag"].alias("tag"), t["members"].alias("members"))).alias("topics"))


def community_profiles(communities: DataFrame, ranks: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per community of ``communities (user_id, community)``: its number of ``members``, its leader
    (highest ``pagerank``, ties by smaller id), how many members have posted, and their topics."""
    leaders = (communities.join(ranks, "user_id", "left").groupBy("community")
               .agg(F.count("*").alias("members"), F.max(F.struct("pagerank", (-F.col("user_id")).alias("neg"), "user_id"))["user_id"].alias("leader_id")))
    posters = (posts.select("user_id").distinct().join(communities, "user_id").groupBy("community").agg(F.count("*").alias("posters")))
    return (leaders.join(posters, "community", "left").join(member_topics(communities, posts), "community", "left")
            .select("community", "members", "leader_id", F.coalesce("posters", F.lit(0)).cast("bigint").alias("posters"),
                    F.coalesce("topics", F.array().cast("array<struct<tag:string,members:bigint>>")).alias("topics")))


def partition_modularity(pairs: DataFrame, partition: DataFrame) -> DataFrame:
    """Per-community members, internal edges, degree sum and modularity
    contribution ``L_c/m - (d_c/2m)^2``; ``modularity`` (their sum) is repeated
    on every row.  Vertices absent from ``partition`` are singletons."""
    proper = pairs.where(F.col("u") != F.col("v"))
    vertices = pairs.select(F.explode(F.array("u", "v")).alias("user_id")).distinct()
    deg = (neighbour_links(pairs).groupBy(F.col("src").alias("user_id")).agg(F.count("*").alias("deg")))
    comm = (vertices.join(partition.select("user_id", "community"), "user_id", "left")
            .select("user_id", F.coalesce("community", "user_id").alias("community")))
    cu = comm.select(F.col("user_id").alias("u"), F.col("community").alias("cu"))
    cv = comm.select(F.col("user_id").alias("v"), F.col("community").alias("cv"))
    internal = (proper.join(cu, "u").join(cv, "v").where(F.col("cu") == F.col("cv"))
                .groupBy(F.col("cu").alias("community")).agg(F.count("*").alias("internal_edges")))
    members = (comm.join(deg, "user_id", "left").groupBy("community")
               .agg(F.count("*").alias("members"),
                    F.coalesce(F.sum("deg"), F.lit(0)).cast("long").alias("degree_sum")))
    m = proper.agg(F.count("*").cast("double").alias("m"))
    per = (members.join(internal, "community", "left")
           .select("community", "members",
                   F.coalesce("internal_edges", F.lit(0)).cast("long").alias("internal_edges"), "degree_sum")
           .crossJoin(F.broadcast(m))
           .withColumn("contribution",
                       F.when(F.col("m") > 0, F.col("internal_edges") / F.col("m")
                              - F.pow(F.col("degree_sum") / (F.col("m") * 2), 2)).otherwise(F.lit(0.0)))
           .drop("m"))
    total = per.agg(F.sum("contribution").alias("modularity"))
    return per.crossJoin(F.broadcast(total))
