"""The record of a weight search changes the control weights of later runs alone."""

import os

from tidegraph.functions.weights import WEIGHT_NAMES
from tidegraph.plans import jobs
from tidegraph.sources.sinks import write_json_record


def test_recorded_weights_rank_the_control_arm(spark, data_root, workdir):
    data_dir, record = os.path.join(data_root, "sf0.001"), os.path.join(workdir, "best_weights")
    best = dict(zip(WEIGHT_NAMES, (0.9, 0.0, 0.05, 0.05)))
    write_json_record(spark, best, record)
    before, after = jobs.load_weights(spark, data_dir), jobs.load_weights(spark, data_dir, best_weights=record)
    assert after["control"] == best != before["control"] and after["treatment"] == before["treatment"]

    def scores(**kwargs):
        rows = jobs.recommendation_job(spark, data_dir, os.path.join(workdir, str(len(kwargs))), **kwargs).collect()
        return {(r["user_id"], r["recommended_user_id"]): round(r["recommendation_score"], 9) for r in rows}

    default, tuned = scores(), scores(best_weights=record)
    changed = {user for user, other in default if default[user, other] != tuned[user, other]}
    assert default.keys() == tuned.keys() and changed and all(user % 2 == 0 for user in changed)
