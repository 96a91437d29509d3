"""Ranking weights per experiment arm.

A weight set has four terms: mutual friends, influence, activity and
recency.  Arms missing from the weights table, and null weights, take the
defaults below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegraph.functions.columns import CONTROL, TREATMENT

WEIGHT_NAMES = ("w_mutual", "w_influence", "w_activity", "w_recency")

# Default ranking weights: w_mutual, w_influence, w_activity, w_recency.
DEFAULT_WEIGHTS = {"w_mutual": 0.5, "w_influence": 0.3, "w_activity": 0.1, "w_recency": 0.1}


def resolve_weights(table: DataFrame | None = None, overrides: dict | None = None) -> dict:
    """``{arm: {weight: value}}`` for both arms.

    The weights table is keyed by ``experiment_variant`` (one row per arm), so
    at most two rows are read back; a missing row or null value takes the
    default.  ``overrides`` replaces whole arms, e.g. with tuned weights.
    """
    arms = {arm: dict(DEFAULT_WEIGHTS) for arm in (CONTROL, TREATMENT)}
    if table is not None:
        rows = (table.where(F.col("experiment_variant").isin(CONTROL, TREATMENT))
                .select("experiment_variant", *WEIGHT_NAMES).collect())
        for row in rows:
            for name in WEIGHT_NAMES:
                if row[name] is not None:
                    arms[row["experiment_variant"]][name] = float(row[name])
    for arm, weights in (overrides or {}).items():
        arms[arm] = {name: float(weights[name]) for name in WEIGHT_NAMES}
    return arms


def weight_column(weights: dict, name: str, arm_col: str = "experiment_variant"):
    """The ``name`` weight of the row's arm as a literal-valued column."""
    return (F.when(F.col(arm_col) == CONTROL, F.lit(weights[CONTROL][name]))
            .otherwise(F.lit(weights[TREATMENT][name])))
