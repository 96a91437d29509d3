"""PageRank over the follow graph and its variants.

All variants share one loop: ``links (src, dst, w)`` hold the share of
``src``'s rank that flows to ``dst``; they are written once in buckets by
``src``, every round joins them there with the current ranks, sums the flow per ``dst`` (partial aggregation
collapses a hub's in-flow map-side) and adds the teleport term.  Ranks are
written every round to the session's shared checkpoint folder and read back,
which keeps the plan flat and lets a lost executor recompute one round, not
the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegraph.operators.graph import graph_nodes, undirected_edges
from tidegraph.session import discard, ensure_checkpoint_dir, materialize, materialize_buckets

RANK_SCHEMA = "user_id bigint, pagerank double"
# A source with more links than this has them split into parts of about this size.
PART_LINKS = 1_000_000


def transition_links(edges: DataFrame) -> DataFrame:
    """``(src, dst, w)`` with ``w = rows(src -> dst) / out(src)``.

    Parallel edges are collapsed into one link with a multiplicity first, so
    the per-round join reads each distinct link once.
    """
    pairs = (edges.groupBy(F.col("user_a").alias("src"), F.col("user_b").alias("dst"))
             .agg(F.count("*").alias("m")))
    out = pairs.groupBy("src").agg(F.sum("m").alias("out"))
    return pairs.join(out, "src").select("src", "dst", (F.col("m") / F.col("out")).alias("w"))


def weighted_links(weighted: DataFrame) -> DataFrame:
    """``(src, dst, w)`` from a weighted graph ``(user_a, user_b, weight)``: ``w = weight / W(src)``."""
    out = weighted.groupBy("user_a").agg(F.sum("weight").alias("total"))
    return (weighted.join(out, "user_a")
            .select(F.col("user_a").alias("src"), F.col("user_b").alias("dst"),
                    (F.col("weight") / F.col("total")).alias("w")))


def undirected_links(pairs: DataFrame) -> DataFrame:
    """Links of the undirected simple graph: both directions of each pair,
    a self-pair linking its vertex to itself once; ``w = 1 / deg(src)``."""
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("u").alias("src"), F.col("v").alias("dst")),
        F.struct(F.col("v").alias("src"), F.col("u").alias("dst")),
    )).alias("l")).select("l.*").distinct()
    deg = both.groupBy("src").agg(F.count("*").alias("deg"))
    return both.join(deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))


def bucketed_by_source(links: DataFrame, vertices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``links`` in buckets by source, and ``vertices`` with ``parts``.

    The links are shuffled here once; every round then reads them where they
    lie and only moves ranks.  ``parts`` is the number of parts that a
    vertex's own links are split into, 0 without any.  Parts go to buckets of
    their own, so the links of one large source are spread as well.
    """
    spark = links.sparkSession
    links = materialize(links)
    sizes = links.groupBy("src").agg(F.ceil(F.count("*") / F.lit(PART_LINKS)).cast("int").alias("parts"))
    counted = materialize(vertices.join(sizes.withColumnRenamed("src", "user_id"), "user_id", "left")
                          .select("user_id", F.coalesce("parts", F.lit(0)).alias("parts")))
    large = counted.where("parts > 1").withColumnRenamed("user_id", "src")
    part = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("parts")), F.lit(0)).cast("int")
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), links.count() // (4 * PART_LINKS))
    bucketed = materialize_buckets(links.join(large, "src", "left").select("src", part.alias("part"), "dst", "w"),
                                   ["src", "part"], buckets)
    discard(links)
    return bucketed, counted


def flows(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(user_id, flow)``: the rank that reaches each vertex over bucketed ``links``."""
    sent = ranks.select(F.col("user_id").alias("src"), "pagerank", F.explode(F.filter(F.sequence(F.lit(0), "parts"), lambda i: i < F.col("parts"))).alias("part"))
    # The ranks of a bucket's sources are hashed, so its links need no sorting.
    return (links.join(sent.hint("shuffle_hash"), ["src", "part"])
            .groupBy(F.col("dst").alias("user_id")).agg(F.sum(F.col("pagerank") * F.col("w")).alias("flow")))


def _run(links: DataFrame, vertices: DataFrame, damping: float, rounds: int,
         redistribute: bool = False, tol: float | None = None) -> DataFrame:
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    links, vertices = bucketed_by_source(links, vertices)
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], RANK_SCHEMA)
    base = (1.0 - damping) / n
    ranks = vertices.select("user_id", "parts", F.lit(1.0 / n).alias("pagerank"))
    converged = tol is None
    for _ in range(rounds):
        inflow = F.coalesce(F.col("flow"), F.lit(0.0))
        nxt = vertices.join(flows(links, ranks), "user_id", "left")
        if redistribute:
            lost = ranks.where("parts = 0").agg(F.coalesce(F.sum("pagerank"), F.lit(0.0)).alias("lost"))
            nxt = nxt.crossJoin(F.broadcast(lost))
            inflow = inflow + F.col("lost") / F.lit(float(n))
        nxt = materialize(nxt.select("user_id", "parts", (F.lit(base) + F.lit(damping) * inflow).alias("pagerank")))
        if tol is not None:
            change = (nxt.join(ranks.select("user_id", F.col("pagerank").alias("old")), "user_id")
                      .agg(F.sum(F.abs(F.col("pagerank") - F.col("old")))).first()[0])
            converged = change < n * tol
        discard(ranks)
        ranks = nxt
        if tol is not None and converged:
            break
    discard(links)
    if not converged:
        raise RuntimeError(f"PageRank did not converge within {rounds} rounds")
    return ranks.select("user_id", "pagerank")


def pagerank(edges: DataFrame, rounds: int = 5, damping: float = 0.85,
             dangling: str = "lose") -> DataFrame:
    """Directed PageRank over edge rows for a fixed number of rounds.

    ``r0 = 1/N``; ``r'(v) = (1-d)/N + d * sum_{u->v} r(u)/out(u)`` over edge
    rows (parallel edges count).  With ``dangling="lose"`` the rank of
    vertices without out-edges leaves the system, so the total can fall below
    one; ``dangling="redistribute"`` spreads it evenly over all vertices.
    Returns ``(user_id, pagerank)`` for every endpoint.
    """
    if dangling not in ("lose", "redistribute"):
        raise ValueError("dangling must be 'lose' or 'redistribute'")
    return _run(transition_links(edges), graph_nodes(edges), damping, rounds,
                redistribute=dangling == "redistribute")


def weighted_pagerank(weighted: DataFrame, rounds: int = 5, damping: float = 0.85) -> DataFrame:
    """PageRank over a weighted graph ``(user_a, user_b, weight > 0)``: a vertex
    passes rank in proportion to link weight; rank of sinks is lost."""
    return _run(weighted_links(weighted), graph_nodes(weighted), damping, rounds)


def pagerank_undirected(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
                        max_rounds: int = 100) -> DataFrame:
    """PageRank of the undirected simple graph, iterated to convergence.

    Stops after the first round whose total absolute change is below
    ``N * tol`` and fails after ``max_rounds`` rounds without it.  Every
    vertex has a link, so scores sum to one.
    """
    pairs = undirected_edges(edges)
    vertices = pairs.select(F.explode(F.array("u", "v")).alias("user_id")).distinct()
    return _run(undirected_links(pairs), vertices, damping, max_rounds, tol=tol)
