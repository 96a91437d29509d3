"""Column expressions shared by several operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTROL = "control"
TREATMENT = "treatment"

# Engagement weight of each interaction type, matched after trimming and
# lower-casing; any other type weighs 0.
INTERACTION_WEIGHTS = {"like": 1, "comment": 2, "share": 3}


def arm_of(user_id: Column | str) -> Column:
    """Experiment arm by id parity: even ids are control, odd ids treatment."""
    uid = F.col(user_id) if isinstance(user_id, str) else user_id
    return (F.when(uid.isNull(), F.lit(None).cast("string"))
            .when(F.pmod(uid, F.lit(2)) == 0, F.lit(CONTROL))
            .otherwise(F.lit(TREATMENT)))


def interaction_type(col: Column | str) -> Column:
    """Normalised interaction type: trimmed and lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def interaction_weight(col: Column | str) -> Column:
    """Weight of an interaction type (like 1, comment 2, share 3, else 0)."""
    t = interaction_type(col)
    expr = F.lit(0)
    for name, weight in INTERACTION_WEIGHTS.items():
        expr = F.when(t == name, F.lit(weight)).otherwise(expr)
    return expr.cast("long")


def ctr_percentage(clicks: Column, impressions: Column) -> Column:
    """``100 * clicks / impressions`` rounded half away from zero to two
    decimals, 0 when there are no impressions.  Computed in integers, so
    the one rounding is exact."""
    hundredths = F.call_function("div", F.lit(20_000) * clicks + impressions, 2 * impressions)
    return F.when(impressions > 0, hundredths / F.lit(100.0)).otherwise(F.lit(0.0))


def salted_self_join(left, right, key: str, fanout_threshold: int = 2000):
    """Equi-join ``left`` and ``right`` on ``key`` with hot keys spread over tasks.

    A key whose join output (left rows x right rows) exceeds
    ``fanout_threshold`` squared would put all of that output in one task.
    Such keys get a salt: each left row takes one of ``s`` salts by hash and
    each right row is repeated for all ``s`` salts, so the key's output is
    split over ``s`` tasks; the result rows are exactly those of the plain join.
    The salts grow with the key's output, so its share per task doesn't; there
    are at most as many as left rows, so the repeats never outnumber the output.
    """
    from pyspark.sql import functions as F

    lc = left.groupBy(key).agg(F.count("*").alias("_ln"))
    rc = right.groupBy(key).agg(F.count("*").alias("_rn"))
    fan = (lc.join(rc, key)
           .select(key, F.least("_ln", F.ceil(F.col("_ln").cast("double") * F.col("_rn") / float(fanout_threshold) ** 2))
                   .cast("int").alias("_s"))
           .where(F.col("_s") > 1))
    lsalted = (left.join(fan, key, "left")
               .withColumn("_salt", F.when(F.col("_s").isNull(), F.lit(0))
                           .otherwise(F.pmod(F.xxhash64(*[c for c in left.columns if c != key]), F.col("_s"))))
               .drop("_s"))
    rsalted = (right.join(fan, key, "left")
               .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_s"), F.lit(1)) - 1)))
               .drop("_s"))
    return lsalted.join(rsalted, [key, "_salt"]).drop("_salt")
