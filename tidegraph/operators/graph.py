"""Follow-graph structure: edges, vertices, degrees and the undirected view.

The follow graph is a bag of ``user_a -> user_b`` rows.  Repeated rows are
parallel edges and self-follows are edges; rows with a null endpoint are
dropped before any graph operator sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follow_edges(connections: DataFrame) -> DataFrame:
    """Edge rows ``(user_a, user_b)`` with both endpoints present, repeats kept."""
    return (connections.select("user_a", "user_b")
            .where(F.col("user_a").isNotNull() & F.col("user_b").isNotNull()))


def graph_nodes(edges: DataFrame, a: str = "user_a", b: str = "user_b") -> DataFrame:
    """Distinct endpoints ``(user_id)`` of an edge list."""
    return (edges.select(F.explode(F.array(F.col(a), F.col(b))).alias("user_id"))
            .distinct())


def degrees(edges: DataFrame) -> DataFrame:
    """Out-, in- and total degree of every endpoint, counting edge rows.

    One pass: each edge row is exploded into its two endpoint roles and a
    single aggregation counts both, so the partial (map-side) aggregate
    collapses a hub's rows before the shuffle.
    """
    roles = edges.select(F.explode(F.array(
        F.struct(F.col("user_a").alias("user_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("user_b").alias("user_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )).alias("r")).select("r.*")
    return (roles.groupBy("user_id")
            .agg(F.sum("o").cast("long").alias("out_degree"),
                 F.sum("i").cast("long").alias("in_degree"))
            .withColumn("total_connections", F.col("out_degree") + F.col("in_degree")))


def undirected_edges(edges: DataFrame) -> DataFrame:
    """The simple undirected graph: one ``(u, v)`` row per connected pair, u <= v.

    Direction and repeats collapse; a self-follow gives ``u = v``.
    """
    return (edges.select(F.least("user_a", "user_b").alias("u"),
                         F.greatest("user_a", "user_b").alias("v"))
            .distinct())


def neighbour_links(pairs: DataFrame) -> DataFrame:
    """Both directions ``(src, dst)`` of every undirected pair without self-pairs."""
    proper = pairs.where(F.col("u") != F.col("v"))
    return (proper.select(F.explode(F.array(
        F.struct(F.col("u").alias("src"), F.col("v").alias("dst")),
        F.struct(F.col("v").alias("src"), F.col("u").alias("dst")),
    )).alias("l")).select("l.*"))


def undirected_degrees(pairs: DataFrame) -> DataFrame:
    """``(user_id, degree)`` for every id of ``pairs``; self-pairs add nothing."""
    ids = pairs.select(F.explode(F.array("u", "v")).alias("user_id"),
                       (F.col("u") != F.col("v")).cast("long").alias("n"))
    return ids.groupBy("user_id").agg(F.sum("n").cast("long").alias("degree"))


def degree_centrality(pairs: DataFrame) -> DataFrame:
    """Normalised degree centrality ``degree / (N - 1)`` (1 when N = 1).

    N counts every id of the undirected graph, including ids that only follow
    themselves.  N is attached as a one-row aggregate, so nothing is
    collected.
    """
    deg = undirected_degrees(pairs)
    total = deg.agg(F.count("*").alias("n"))
    return (deg.crossJoin(F.broadcast(total))
            .select("user_id", "degree",
                    F.when(F.col("n") == 1, F.lit(1.0))
                    .otherwise(F.col("degree") / (F.col("n") - 1).cast("double"))
                    .alias("centrality")))


def triangle_counts(pairs: DataFrame) -> DataFrame:
    """Triangles through every vertex of the simple graph ``pairs``.

    Each undirected edge is oriented from the endpoint with the lower
    ``(degree, id)`` to the higher one.  A triangle is then found exactly once
    as a path ``x -> y -> z`` closed by ``x -> z``; orienting by degree keeps
    every vertex's out-list below ``sqrt(2m)``, so a hub never produces the
    quadratic wedge set it would as a middle vertex of an unoriented join.
    """
    proper = pairs.where(F.col("u") != F.col("v"))
    deg = undirected_degrees(pairs).where(F.col("degree") > 0)
    du = deg.select(F.col("user_id").alias("u"), F.col("degree").alias("du"))
    dv = deg.select(F.col("user_id").alias("v"), F.col("degree").alias("dv"))
    oriented = (proper.join(du, "u").join(dv, "v")
                .select(F.when((F.col("du") < F.col("dv")) |
                               ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v"))), F.col("u"))
                        .otherwise(F.col("v")).alias("x"),
                        F.when((F.col("du") < F.col("dv")) |
                               ((F.col("du") == F.col("dv")) & (F.col("u") < F.col("v"))), F.col("v"))
                        .otherwise(F.col("u")).alias("y")))
    first = oriented.select(F.col("x"), F.col("y"))
    second = oriented.select(F.col("x").alias("y"), F.col("y").alias("z"))
    closing = oriented.select(F.col("x"), F.col("y").alias("z"))
    triangles = first.join(second, "y").join(closing, ["x", "z"])
    per_vertex = triangles.select(F.explode(F.array("x", "y", "z")).alias("user_id"))
    return per_vertex.groupBy("user_id").agg(F.count("*").alias("triangles"))


def clustering_coefficients(pairs: DataFrame) -> DataFrame:
    """Local clustering coefficient ``2T / (d (d - 1))``, 0 when d < 2.

    One row per id of the undirected graph, with its degree and triangle count.
    """
    deg = undirected_degrees(pairs)
    tri = triangle_counts(pairs)
    d = F.col("degree")
    return (deg.join(tri, "user_id", "left")
            .select("user_id", "degree",
                    F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles"))
            .withColumn("coefficient",
                        F.when(d < 2, F.lit(0.0))
                        .otherwise((F.col("triangles") * 2).cast("double") / (d * (d - 1)).cast("double"))))


def clustering_summary(coefficients: DataFrame) -> DataFrame:
    """One row: vertices, triangles (each once) and the mean local coefficient."""
    return coefficients.agg(
        F.count("*").alias("vertices"),
        (F.coalesce(F.sum("triangles"), F.lit(0)) / 3).cast("long").alias("triangles"),
        F.avg("coefficient").alias("average_clustering"))
