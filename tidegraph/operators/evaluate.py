"""Offline evaluation: reproducible edge split, top-k predictions and
precision / recall at k per experiment arm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidegraph.functions.columns import arm_of


def edge_bucket(seed: int = 42):
    """A number from 0 to 99 for an edge row, from an MD5 hash of the text
    ``seed:user_a:user_b``: its first 8 hex digits as an unsigned number, mod 100."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col("user_a").cast("string"), F.col("user_b").cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(100))


def split_label(seed: int = 42, test_percent: int = 20):
    """``'test'`` or ``'train'`` for an edge row: an ``edge_bucket`` at or above
    ``100 - test_percent`` is test.  The label depends only on
    the edge, so repeated rows share a side and partitioning does not matter."""
    return F.when(edge_bucket(seed) >= 100 - test_percent, F.lit("test")).otherwise(F.lit("train"))


def edge_split(edges: DataFrame, seed: int = 42, test_percent: int = 20) -> DataFrame:
    """Edge rows labelled ``split`` = train / test."""
    return edges.select("user_a", "user_b", split_label(seed, test_percent).alias("split"))


def split_edges(edges: DataFrame, seed: int = 42, test_percent: int = 20,
                method: str = "hash") -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` edge rows.

    ``method="hash"`` (default) labels each edge by its hash, reproducible
    under any partitioning; ``method="random"`` uses ``randomSplit``, whose
    rows depend on the input partitioning.
    """
    if method == "random":
        train, test = edges.randomSplit([100 - test_percent, test_percent], seed)
        return train.select("user_a", "user_b"), test.select("user_a", "user_b")
    if method != "hash":
        raise ValueError("method must be 'hash' or 'random'")
    labelled = edge_split(edges, seed, test_percent)
    train = labelled.where(F.col("split") == "train").select("user_a", "user_b")
    test = labelled.where(F.col("split") == "test").select("user_a", "user_b")
    return train, test


def top_k_predictions(recs: DataFrame, k: int = 10, score_col: str = "recommendation_score",
                      ties: str = "keep") -> DataFrame:
    """Each viewer's candidates ranked within the first ``k`` by score.

    ``ties="keep"`` uses ``rank()``, so tied candidates share a rank and more
    than ``k`` rows can be kept; ``ties="break"`` keeps exactly the first ``k``
    (ties by candidate id).
    """
    order = [F.col(score_col).desc()]
    if ties == "break":
        order.append(F.col("recommended_user_id").asc())
        fn = F.row_number()
    elif ties == "keep":
        fn = F.rank()
    else:
        raise ValueError("ties must be 'keep' or 'break'")
    w = Window.partitionBy("user_id").orderBy(*order)
    return (recs.withColumn("rank", fn.over(w)).where(F.col("rank") <= k)
            .select("user_id", "recommended_user_id"))


def truth_sets(test_edges: DataFrame, drop_self: bool = False) -> DataFrame:
    """Distinct ``(user_id, recommended_user_id)`` targets of held-out edges."""
    truth = test_edges.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("recommended_user_id"))
    if drop_self:
        truth = truth.where(F.col("user_id") != F.col("recommended_user_id"))
    return truth.distinct()


def user_precision_recall(predictions: DataFrame, truth: DataFrame, k: int = 10,
                          group_cols: tuple[str, ...] = (), include_cold: bool = False) -> DataFrame:
    """Per-viewer ``hits``, ``precision = hits / k`` and ``recall = hits / |truth|``.

    By default only viewers with at least one prediction and one truth row
    are kept; ``include_cold=True`` also keeps viewers with truth but no
    predictions, with zero hits.  ``group_cols`` (e.g. a configuration id) are
    carried as extra keys.
    """
    keys = [*group_cols, "user_id"]
    sizes = truth.groupBy("user_id").agg(F.count("*").alias("n_truth"))
    if include_cold:
        if group_cols:
            raise ValueError("include_cold applies to a single prediction set")
        predictions = predictions.select("user_id", "recommended_user_id").unionByName(
            truth.select("user_id", F.lit(None).cast("long").alias("recommended_user_id")))
    # One pass over the predictions, which are often a long computation.
    hits = (predictions.join(truth.withColumn("hit", F.lit(1)), ["user_id", "recommended_user_id"], "left")
            .groupBy(*keys).agg(F.count("hit").alias("hits")))
    return (hits.join(sizes, "user_id")
            .select(*keys, "hits", (F.col("hits") / F.lit(float(k)) if k > 0 else F.lit(0.0)).alias("precision"),
                    (F.col("hits") / F.col("n_truth")).alias("recall")))


def per_arm_metrics(user_metrics: DataFrame, k: int = 10) -> DataFrame:
    """Mean precision and recall per viewer arm (even ids control)."""
    return (user_metrics.withColumn("experiment_variant", arm_of("user_id"))
            .groupBy("experiment_variant")
            .agg(F.avg("precision").alias("precision_at_k"), F.avg("recall").alias("recall"))
            .select("experiment_variant", F.lit(k).cast("int").alias("k"), "precision_at_k", "recall"))
