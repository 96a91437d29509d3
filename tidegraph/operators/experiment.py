"""A/B experiment reports over the engagement log.

The arm is taken exactly as logged: case and spaces matter and a null arm
forms its own group.  Only the exact types ``impression`` and ``click`` count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegraph.functions.columns import CONTROL, TREATMENT, arm_of, ctr_percentage


def _ctr_agg(df: DataFrame, keys: list[str]) -> DataFrame:
    t = F.col("interaction_type")
    return (df.groupBy(*keys)
            .agg(F.count_if(t == "impression").alias("impressions"),
                 F.count_if(t == "click").alias("clicks"))
            .withColumn("ctr_percentage", ctr_percentage(F.col("clicks"), F.col("impressions"))))


def ab_ctr(engagements: DataFrame) -> DataFrame:
    """Impressions, clicks and click-through rate per logged arm, best first."""
    return (_ctr_agg(engagements, ["experiment_variant"])
            .orderBy(F.col("ctr_percentage").desc(), F.col("experiment_variant").asc_nulls_last()))


def ab_ctr_daily(engagements: DataFrame) -> DataFrame:
    """Click-through rate per calendar day and logged arm (rows with a time only)."""
    dated = (engagements.where(F.col("timestamp").isNotNull())
             .withColumn("day", F.to_date("timestamp")))
    return _ctr_agg(dated, ["day", "experiment_variant"]).select(
        "day", "experiment_variant", "impressions", "clicks", "ctr_percentage")


def ab_assignment_audit(engagements: DataFrame) -> DataFrame:
    """Engagements and distinct viewers per (logged arm, arm by id parity)."""
    return (engagements.withColumn("expected_variant", arm_of("user_id"))
            .groupBy("experiment_variant", "expected_variant")
            .agg(F.count("*").alias("engagements"), F.countDistinct("user_id").alias("users")))


def ab_lift(engagements: DataFrame) -> DataFrame:
    """Treatment's click-through rate against control's, with a 95 % interval, in one row.

    Views of one viewer depend on each other, so the variance of a rate (clicks
    over impressions) is taken over viewers, not over views.  Rates of an arm
    without impressions, intervals of an arm with a single viewer and a lift
    over a zero rate are null.
    """
    t = F.col("interaction_type")
    viewers = (engagements.where(F.col("experiment_variant").isin(CONTROL, TREATMENT) & F.col("user_id").isNotNull()
                                 & t.isin("impression", "click"))
               .groupBy("experiment_variant", "user_id")
               .agg(F.count_if(t == "impression").cast("double").alias("x"), F.count_if(t == "click").cast("double").alias("y")))
    x, y = F.col("x"), F.col("y")
    terms = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    sums = viewers.agg(*[F.sum(F.when(F.col("experiment_variant") == arm, term)).alias(f"{arm}_{name}")
                         for arm in (CONTROL, TREATMENT) for name, term in terms.items()])

    def rate(arm: str) -> Column:
        return F.try_divide(F.col(f"{arm}_y"), F.col(f"{arm}_x"))

    def variance(arm: str) -> Column:
        n, total, xx, xy, yy = (F.col(f"{arm}_{name}") for name in ("n", "x", "xx", "xy", "yy"))
        squares = F.greatest(yy - 2 * rate(arm) * xy + rate(arm) * rate(arm) * xx, F.lit(0.0))
        return F.try_divide(n, n - 1) * F.try_divide(F.when(rate(arm).isNotNull(), squares), total * total)

    margin = 1.96 * F.sqrt(variance(CONTROL) + variance(TREATMENT))
    difference = rate(TREATMENT) - rate(CONTROL)
    return sums.select(rate(CONTROL).alias("control_ctr"), rate(TREATMENT).alias("treatment_ctr"), difference.alias("difference"),
                       F.try_divide(100 * difference, rate(CONTROL)).alias("lift_pct"),
                       (difference - margin).alias("ci_low"), (difference + margin).alias("ci_high"))


def follow_through(engagements: DataFrame, follows: DataFrame) -> DataFrame:
    """Per viewer and recommended account: impressions, clicks, first showing and the first follow after it.

    The arm is the assigned one.  Events without an endpoint or a time match nothing.
    """
    t, pair = F.col("interaction_type"), ["user_id", "recommended_user_id"]
    shown = (engagements.where(t.isin("impression", "click")).dropna(subset=[*pair, "timestamp"]).groupBy(*pair)
             .agg(F.count_if(t == "impression").alias("impressions"), F.count_if(t == "click").alias("clicks"),
                  F.min("timestamp").alias("first_shown_at")))
    events = follows.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("recommended_user_id"), "ts").distinct()
    facts = ["impressions", "clicks", "first_shown_at"]
    return (shown.join(events, pair, "left").groupBy(*pair, *facts)
            .agg(F.min(F.when(F.col("ts") >= F.col("first_shown_at"), F.col("ts"))).alias("followed_at"))
            .select(*pair, arm_of("user_id").alias("experiment_variant"), *facts, "followed_at"))
