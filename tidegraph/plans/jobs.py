"""The batch refresh jobs.

Each job reads its inputs from ``data_dir`` (a folder of ``<table>.parquet``),
writes its tables under ``out_dir`` and returns a DataFrame over what it
wrote, so the result is computed once and read back from storage.  Without an
``out_dir`` a fresh folder beside the session's checkpoint data is used.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegraph.functions.weights import DEFAULT_WEIGHTS, WEIGHT_NAMES, resolve_weights
from tidegraph.functions.columns import CONTROL, arm_of
from tidegraph.operators.community import community_profiles, louvain
from tidegraph.operators.evaluate import (edge_bucket, per_arm_metrics, split_edges, split_label, top_k_predictions,
                                          truth_sets, user_precision_recall)
from tidegraph.operators.experiment import follow_through
from tidegraph.operators.features import user_metrics
from tidegraph.operators.graph import follow_edges, undirected_edges
from tidegraph.operators.learn import labelled_examples, learn_weights, score_terms
from tidegraph.operators.pagerank import pagerank
from tidegraph.operators.recommend import RECOMMENDATION_COLUMNS, candidate_features, mutual_friends, recommend
from tidegraph.operators.serving import recommendation_lists, upsert_recommendations, upsert_users
from tidegraph.session import materialize, scratch_dir
from tidegraph.sources.sinks import (append_parquet, read_published, replace_table, write_csv, write_json_record,
                                     write_parquet)
from tidegraph.sources.tables import read_table

AS_OF = dt.datetime(2026, 1, 1)
PAGERANK_ROUNDS = 5
EVAL_K = 10
SPLIT_SEED = 42
SEARCH_SEED = 7


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_dir(spark, name)


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return follow_edges(read_table(spark, data_dir, "connections"))


# --- features, ranks, recommendations -------------------------------------------------

def compute_user_metrics(spark: SparkSession, data_dir: str, as_of=AS_OF, edges: DataFrame | None = None) -> DataFrame:
    users = read_table(spark, data_dir, "users")
    posts = read_table(spark, data_dir, "posts")
    return user_metrics(users, _edges(spark, data_dir) if edges is None else edges, posts, as_of)


def feature_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=AS_OF,
                edges: DataFrame | None = None) -> DataFrame:
    """Per-user degree, post count and recency features -> ``user_metrics``.

    Also writes a 1,000-row CSV sample with a header.  ``edges`` replaces the
    follow edges of ``data_dir``, here and in the jobs below.
    """
    out = _out(spark, out_dir, "features")
    path = os.path.join(out, "user_metrics")
    write_parquet(compute_user_metrics(spark, data_dir, as_of, edges), path)
    table = spark.read.parquet(path)
    write_csv(table.limit(1000), os.path.join(out, "user_metrics_sample_csv"))
    return table


def influence_rank_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       rounds: int = PAGERANK_ROUNDS, edges: DataFrame | None = None) -> DataFrame:
    """Directed five-round PageRank -> ``pagerank_scores`` plus a top-100 CSV."""
    out = _out(spark, out_dir, "ranks")
    path = os.path.join(out, "pagerank_scores")
    write_parquet(pagerank(_edges(spark, data_dir) if edges is None else edges, rounds=rounds), path)
    table = spark.read.parquet(path)
    write_csv(table.orderBy(F.col("pagerank").desc(), F.col("user_id")).limit(100),
              os.path.join(out, "top_pagerank_csv"))
    return table


def load_weights(spark: SparkSession, data_dir: str, overrides: dict | None = None,
                 best_weights: str | None = None) -> dict:
    """Ranking weights per arm; ``best_weights`` names the record of an earlier
    weight search, which then gives the control weights."""
    if best_weights:
        overrides = {CONTROL: read_best_weights(spark, best_weights)} | (overrides or {})
    return resolve_weights(read_table(spark, data_dir, "ranking_weights"), overrides)


def compute_recommendations(spark: SparkSession, data_dir: str, weights: dict | None = None, limit: int | None = None,
                            communities: DataFrame | None = None) -> DataFrame:
    """Scored friend-of-friend recommendations over the whole follow graph, or each viewer's best, or those inside communities; not written."""
    edges = _edges(spark, data_dir)
    return recommend(edges, pagerank(edges, rounds=PAGERANK_ROUNDS), compute_user_metrics(spark, data_dir),
                     weights or load_weights(spark, data_dir), limit, communities)


def recommendation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       weights: dict | None = None, ranks: DataFrame | None = None,
                       metrics: DataFrame | None = None, best_weights: str | None = None,
                       edges: DataFrame | None = None, served: DataFrame | None = None) -> DataFrame:
    """Scored friend-of-friend recommendations -> ``recommendations`` plus a top-100 CSV.

    ``served`` adds a column that marks the pairs among these rows."""
    out = _out(spark, out_dir, "recommendations")
    edges = _edges(spark, data_dir) if edges is None else edges
    ranks = ranks if ranks is not None else pagerank(edges, rounds=PAGERANK_ROUNDS)
    metrics = metrics if metrics is not None else compute_user_metrics(spark, data_dir, edges=edges)
    weights = weights or load_weights(spark, data_dir, best_weights=best_weights)
    path = os.path.join(out, "recommendations")
    write_parquet(recommend(edges, ranks, metrics, weights, served=served), path)
    table = spark.read.parquet(path)
    write_csv(table.select(*RECOMMENDATION_COLUMNS).orderBy(F.col("recommendation_score").desc(), "user_id", "recommended_user_id")
              .limit(100), os.path.join(out, "top_recommendations_csv"))
    return table


# --- served tables -------------------------------------------------------------------

def merged_served_users(spark: SparkSession, data_dir: str, ranks: DataFrame | None = None) -> DataFrame:
    ranks = ranks if ranks is not None else pagerank(_edges(spark, data_dir), rounds=PAGERANK_ROUNDS)
    return upsert_users(read_table(spark, data_dir, "user_state"), ranks, read_table(spark, data_dir, "users"))


def load_served_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert fresh ranks with names into the served user table."""
    out = _out(spark, out_dir, "served")
    return replace_table(spark, merged_served_users(spark, data_dir), os.path.join(out, "user_state"))


def load_served_recs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert fresh recommendation scores of known viewers into the served table."""
    out = _out(spark, out_dir, "served")
    edges = _edges(spark, data_dir)
    ranks = pagerank(edges, rounds=PAGERANK_ROUNDS)
    served_users = merged_served_users(spark, data_dir, ranks)
    old_recs = read_table(spark, data_dir, "rec_state")
    recs = materialize(recommend(edges, ranks, compute_user_metrics(spark, data_dir), load_weights(spark, data_dir), served=old_recs)
                       .select("user_id", "recommended_user_id", "recommendation_score", "served"))
    merged = upsert_recommendations(old_recs, recs, served_users)
    return replace_table(spark, merged, os.path.join(out, "rec_state"))


def prime_rec_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Key and JSON value table of every viewer's top-five served list."""
    out = _out(spark, out_dir, "cache")
    path = os.path.join(out, "rec_lists")
    write_parquet(recommendation_lists(read_table(spark, data_dir, "rec_state"), k), path)
    return spark.read.parquet(path)


def influence_log_append(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Append current PageRank scores to the influence score log; returns the appended rows."""
    log_path = log_path or os.path.join(scratch_dir(spark, "influence_log"), "influence_scores")
    ranks = pagerank(_edges(spark, data_dir), rounds=PAGERANK_ROUNDS)
    rows = ranks.select("user_id", F.col("pagerank").alias("score"))
    append_parquet(rows, log_path)
    return rows


def refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
            best_weights: str | None = None, edges: DataFrame | None = None) -> DataFrame:
    """The batch refresh: features, ranks, recommendations, both served-table
    upserts and the cached lists, in one session.  Returns the served
    recommendation table after the run.

    ``out_dir`` holds the job tables; the served tables under
    ``out_dir/served`` are each replaced whole (see ``replace_table``) and
    start from ``data_dir``'s before the first refresh.
    ``best_weights`` is the record of a weight search (see ``load_weights``).
    """
    out = _out(spark, out_dir, "refresh")
    metrics = feature_job(spark, data_dir, os.path.join(out, "features"), edges=edges)
    ranks = influence_rank_job(spark, data_dir, os.path.join(out, "ranks"), edges=edges)
    weights = load_weights(spark, data_dir, best_weights=best_weights)
    users_path, recs_path = (os.path.join(out, "served", name) for name in ("user_state", "rec_state"))
    old_users = read_published(spark, users_path) or read_table(spark, data_dir, "user_state")
    old_recs = read_published(spark, recs_path) or read_table(spark, data_dir, "rec_state")
    recs = recommendation_job(spark, data_dir, os.path.join(out, "recommendations"),
                              weights=weights, ranks=ranks, metrics=metrics, edges=edges, served=old_recs)
    served_users = replace_table(spark, upsert_users(old_users, ranks, read_table(spark, data_dir, "users")),
                                 users_path)
    served_recs = replace_table(spark, upsert_recommendations(old_recs, recs, served_users), recs_path)
    write_parquet(recommendation_lists(served_recs, 5), os.path.join(out, "cache", "rec_lists"))
    return served_recs


def refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periodic batch refresh, returning the served recommendation table."""
    return refresh(spark, data_dir)


# --- evaluation and weight search ------------------------------------------------------

def holdout_user_results(spark: SparkSession, data_dir: str, weights: dict | None = None,
                         k: int = EVAL_K, seed: int = SPLIT_SEED) -> DataFrame:
    """Per-viewer hits, precision and recall of train-only recommendations
    against held-out edges.  Features come from the full data."""
    edges = _edges(spark, data_dir)
    train, test = split_edges(edges, seed)
    weights = weights or load_weights(spark, data_dir)
    recs = recommend(train, pagerank(train, rounds=PAGERANK_ROUNDS),
                     compute_user_metrics(spark, data_dir), weights)
    preds = top_k_predictions(recs, k)
    return (user_precision_recall(preds, truth_sets(test), k)
            .select("user_id", arm_of("user_id").alias("experiment_variant"), "hits", "precision", "recall"))


def holdout_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-viewer holdout metrics at 10, to find where the recommender fails."""
    return holdout_user_results(spark, data_dir)


def holdout_evaluation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           k: int = EVAL_K, seed: int = SPLIT_SEED) -> DataFrame:
    """Holdout precision and recall at k per arm; writes the latest record and
    appends it to the evaluation history."""
    out = _out(spark, out_dir, "evaluation")
    weights = load_weights(spark, data_dir)
    path = os.path.join(out, "metrics")
    write_parquet(per_arm_metrics(holdout_user_results(spark, data_dir, weights, k, seed), k), path)
    table = spark.read.parquet(path)
    arms = {r["experiment_variant"]: {"precision_at_k": r["precision_at_k"], "recall": r["recall"]}
            for r in table.collect()}  # at most one row per arm
    record = {"k": k, "variants": arms, "timestamp": dt.datetime.now(dt.timezone.utc).isoformat(),
              "weights": weights}
    write_json_record(spark, record, os.path.join(out, "latest_evaluation"))
    write_json_record(spark, record, os.path.join(out, "evaluation_history"), mode="append")
    return table


def _round2(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def weight_grid(n: int = 5, seed: int = SEARCH_SEED) -> list[dict]:
    """Candidate weight sets: config 0 is the default set; the others draw
    ``w_mutual``, ``w_influence`` from U(0.1, 0.8) and ``w_activity``,
    ``w_recency`` from U(0, 0.5), normalise to sum one and round to two places."""
    rng = random.Random(seed)
    grid = [dict(config_id=0, **DEFAULT_WEIGHTS)]
    for cid in range(1, n):
        raw = [rng.uniform(0.1, 0.8), rng.uniform(0.1, 0.8), rng.uniform(0.0, 0.5), rng.uniform(0.0, 0.5)]
        total = sum(raw)
        grid.append(dict(config_id=cid, **{name: _round2(v / total) for name, v in zip(WEIGHT_NAMES, raw)}))
    return grid


def search_weights(spark: SparkSession, data_dir: str, n: int = 5, k: int = EVAL_K,
                   seed: int = SEARCH_SEED, split_seed: int = SPLIT_SEED, sets: list[dict] | None = None) -> DataFrame:
    """Score every weight set in one plan: candidate features are computed once,
    crossed with the small broadcast grid of ``n`` sets, ranked per
    ``(config, viewer)`` and scored against the held-out edges.  ``sets`` replaces the drawn weight sets."""
    edges = _edges(spark, data_dir)
    train, test = split_edges(edges, split_seed)
    ranks = pagerank(train, rounds=PAGERANK_ROUNDS)
    metrics = compute_user_metrics(spark, data_dir)
    # All of a viewer's candidates meet once, whatever the number of sets.
    feats = mutual_friends(train, facts=candidate_features(ranks, metrics)).repartition("user_id")
    grid = spark.createDataFrame(sets or weight_grid(n, seed),
                                 "config_id int, w_mutual double, w_influence double, "
                                 "w_activity double, w_recency double")
    scored = feats.crossJoin(F.broadcast(grid)).withColumn(
        "recommendation_score",
        F.col("w_mutual") * F.col("mutual_friends")
        + F.col("w_influence") * F.lit(100.0) * F.col("pagerank")
        + F.col("w_activity") * (F.col("tc") + F.col("pc")).cast("double")
        + F.col("w_recency") * F.col("rs"))
    w = Window.partitionBy("config_id", "user_id").orderBy(F.col("recommendation_score").desc())
    preds = (scored.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
             .select("config_id", "user_id", "recommended_user_id"))
    per_user = user_precision_recall(preds, truth_sets(test), k, group_cols=("config_id",))
    pooled = per_user.groupBy("config_id").agg(F.avg("precision").alias("precision_at_k"),
                                               F.avg("recall").alias("recall"))
    best = Window.orderBy(F.col("precision_at_k").desc_nulls_last(), F.col("config_id").asc())
    # the window spans the n configurations only
    return (grid.join(pooled, "config_id", "left")
            .withColumn("is_best", F.row_number().over(best) == 1)
            .select("config_id", *WEIGHT_NAMES, "precision_at_k", "recall", "is_best"))


def weight_search_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      n: int = 5, seed: int = SEARCH_SEED) -> DataFrame:
    """Random weight search; writes the results and the best set as a one-row JSON record."""
    out = _out(spark, out_dir, "weight_search")
    path = os.path.join(out, "weight_search")
    write_parquet(search_weights(spark, data_dir, n=n, seed=seed), path)
    table = spark.read.parquet(path)
    best = table.where("is_best").first()
    record = {name: best[name] for name in WEIGHT_NAMES}
    write_json_record(spark, record, os.path.join(out, "best_weights"))
    return table


def learned_weights(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, base_percent: int = 60) -> dict | None:
    """Weights learned on the train edges alone: pairs and features come from the first ``base_percent`` of all
    edges, and the other train edges tell which of the pairs became follows."""
    bucketed = _edges(spark, data_dir).withColumn("bucket", edge_bucket(seed))
    train = bucketed.where(split_label(seed) == "train")
    base = materialize(train.where(F.col("bucket") < base_percent).select("user_a", "user_b"))
    follows = truth_sets(train.where(F.col("bucket") >= base_percent))
    facts = candidate_features(pagerank(base, rounds=PAGERANK_ROUNDS), compute_user_metrics(spark, data_dir, edges=base))
    return learn_weights(labelled_examples(score_terms(mutual_friends(base, facts=facts)), follows))


def learned_weights_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weights learned from real follows against the default set on the held-out edges -> ``learned_weights``.

    The learned set becomes the record of best weights if it beats the default.
    """
    out = _out(spark, out_dir, "learned_weights")
    learned = learned_weights(spark, data_dir) or DEFAULT_WEIGHTS
    sets = [dict(config_id=i, **{name: weights[name] for name in WEIGHT_NAMES}) for i, weights in enumerate((DEFAULT_WEIGHTS, learned))]
    model = F.when(F.col("config_id") == 0, F.lit("default")).otherwise(F.lit("learned"))
    path = os.path.join(out, "learned_weights")
    write_parquet(search_weights(spark, data_dir, sets=sets).select(model.alias("model"), *WEIGHT_NAMES, "precision_at_k", "recall"), path)
    table = spark.read.parquet(path)
    precision = {r["model"]: r["precision_at_k"] or 0.0 for r in table.collect()}  # two rows
    if precision["learned"] > precision["default"]:
        write_json_record(spark, learned, os.path.join(out, "best_weights"))
    return table


def read_best_weights(spark: SparkSession, path: str) -> dict:
    """The one-row best weight record written by ``weight_search_job``."""
    row = spark.read.schema(", ".join(f"{n} double" for n in WEIGHT_NAMES)).json(path).first()
    return {name: row[name] for name in WEIGHT_NAMES}


def tuned_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weight search first; the best set becomes the control weights of the refresh."""
    out = _out(spark, out_dir, "tuned_refresh")
    weight_search_job(spark, data_dir, os.path.join(out, "search"))
    return refresh(spark, data_dir, os.path.join(out, "refresh"), os.path.join(out, "search", "best_weights"))


# --- experiment ------------------------------------------------------------------------

def follow_through_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every served recommendation from impression to click to follow -> ``follow_through``.

    ``follow_through_per_arm`` reports the pairs shown, clicked and followed per arm.
    """
    out = _out(spark, out_dir, "follow_through")
    path = os.path.join(out, "follow_through")
    write_parquet(follow_through(read_table(spark, data_dir, "engagements"), read_table(spark, data_dir, "edge_events")), path)
    table = spark.read.parquet(path)
    per_arm = table.groupBy("experiment_variant").agg(
        F.count_if(F.col("impressions") > 0).alias("shown"), F.count_if(F.col("clicks") > 0).alias("clicked"), F.count("followed_at").alias("followed"))
    write_parquet(per_arm, os.path.join(out, "follow_through_per_arm"))
    return table


# --- communities -----------------------------------------------------------------------

def community_profile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members, leader, posters and topics of every community -> ``community_profiles``; the partition itself -> ``communities``."""
    out = _out(spark, out_dir, "communities")
    edges = _edges(spark, data_dir)
    write_parquet(louvain(undirected_edges(edges)), os.path.join(out, "communities"))
    communities = spark.read.parquet(os.path.join(out, "communities"))
    profiles = community_profiles(communities, pagerank(edges, rounds=PAGERANK_ROUNDS), read_table(spark, data_dir, "posts"))
    write_parquet(profiles, os.path.join(out, "community_profiles"))
    return spark.read.parquet(os.path.join(out, "community_profiles"))
