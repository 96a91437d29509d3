"""A service cycle: refreshed pairs hold the new score, all others their live one."""

import os

import pytest

from tests.frames import TABLES, duck, duck_rows
from tests.test_live_updates import fold
from tidegraph.functions.weights import WEIGHT_NAMES, resolve_weights
from tidegraph.plans.cycle import live_cycle
from tidegraph.plans.reference_sql import REFERENCE_SQL
from tidegraph.sources.sinks import read_published, write_json_record

BEST = dict(zip(WEIGHT_NAMES, (0.45, 0.25, 0.2, 0.1)))


def grown_tables(data_dir, target, history):
    """The input tables with the events added to ``connections`` and the recorded weights for the control arm."""
    os.makedirs(target)
    con = duck(data_dir)
    for name in TABLES:
        con.execute(f"COPY (SELECT * FROM {name}) TO '{target}/{name}.parquet' (FORMAT parquet)")
    values = ", ".join(f"({a}, {b})" for a, b in history)
    con.execute(f"COPY (SELECT user_a, user_b FROM connections UNION ALL SELECT * FROM (VALUES {values})) "
                f"TO '{target}/connections.parquet' (FORMAT parquet)")
    changed = ", ".join(f"CASE experiment_variant WHEN 'control' THEN {BEST[w]} ELSE {w} END AS {w}" for w in WEIGHT_NAMES)
    con.execute(f"COPY (SELECT experiment_variant, {changed} FROM ranking_weights) TO '{target}/ranking_weights.parquet' (FORMAT parquet)")


@pytest.mark.parametrize("tables", ["odd"])
def test_equals_fold_then_refresh(spark, data_root, workdir, tables):
    data_dir, out = os.path.join(data_root, tables), os.path.join(workdir, "cycle")
    con = duck(data_dir)
    events = {}
    for event_id, a, b in con.execute("SELECT event_id, user_a, user_b FROM edge_events").fetchall():
        if a is not None and b is not None:
            events.setdefault(event_id, (a, b))
    weights = resolve_weights(spark.read.parquet(os.path.join(data_dir, "ranking_weights.parquet")), {"control": BEST})
    known = {r[0] for r in con.execute("SELECT user_id FROM user_state").fetchall()}
    recs = con.execute("SELECT user_id, recommended_user_id, score FROM rec_state").fetchall()
    want = {(u, c): s for u, c, s in fold(recs, list(events.values()), known, weights)}
    grown = os.path.join(workdir, "grown")
    grown_tables(data_dir, grown, events.values())
    names, rows = duck_rows(grown, REFERENCE_SQL["recommendation_job"])
    served = known | {r[0] for r in duck(grown).execute("SELECT unnest([user_a, user_b]) FROM connections WHERE user_a + user_b IS NOT NULL").fetchall()}
    want |= {(r["user_id"], r["recommended_user_id"]): r["recommendation_score"]
             for r in (dict(zip(names, row)) for row in rows) if r["user_id"] in served}

    record = os.path.join(workdir, "best_weights")
    write_json_record(spark, BEST, record)
    for _ in range(2):  # a second cycle without new events changes nothing
        got = {(r[0], r[1]): r[2] for r in live_cycle(spark, data_dir, out, record).collect()}
        assert got.keys() == want.keys()
        assert all(got[key] is None if want[key] is None else got[key] == pytest.approx(want[key]) for key in want)
    assert read_published(spark, os.path.join(out, "refresh", "served", "rec_state")).count() == len(want)
