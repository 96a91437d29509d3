"""Live follow events: the DataFrame evaluation equals applying the events
one at a time, however the stream is cut into micro-batches."""

import os
import random
import shutil

import duckdb
import pytest

from tidegraph.functions.weights import resolve_weights
from tidegraph.sources.tables import SCHEMAS
from tidegraph.streaming.live_updates import LiveUpdateJob, propagate_recommendations

WEIGHTS = resolve_weights()  # control 0.5, treatment 0.5 for w_mutual unless overridden
WEIGHTS["treatment"]["w_mutual"] = 0.4


def fold(rec_rows, events, known, weights, k=5):
    """Apply events one at a time, as the served store would."""
    recs = {}
    for user, cand, score in rec_rows:
        recs.setdefault(user, {})[cand] = score
    for a, b in events:
        if a not in known:
            continue
        top = sorted([kv for kv in recs.get(b, {}).items() if kv[1] is not None], key=lambda kv: (-kv[1], kv[0]))[:k]
        w = weights["control" if a % 2 == 0 else "treatment"]["w_mutual"]
        for cand, score in top:
            if cand != a:
                recs.setdefault(a, {})
                if recs[a].get(cand, 0.0) is not None:  # a stored pair without a score stays so
                    recs[a][cand] = recs[a].get(cand, 0.0) + score * w
    return sorted((u, c, s) for u, m in recs.items() for c, s in m.items())


def run(spark, rec_rows, events, known):
    recs = spark.createDataFrame(rec_rows, SCHEMAS["rec_state"])
    users = spark.createDataFrame([(u, "", "", 0.0) for u in known], SCHEMAS["user_state"])
    ev = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(events)], "seq bigint, user_a bigint, user_b bigint")
    out = propagate_recommendations(recs, ev, users, WEIGHTS).collect()
    return sorted((r.user_id, r.recommended_user_id, r.score) for r in out)


SEED = [(1, 2, 85.0), (1, 3, 40.0)]
KNOWN = [1, 2, 3, 4]


@pytest.mark.parametrize("events", [
    [(3, 1)],
    [(3, 1), (3, 1)],
    [(3, 1), (4, 3)],          # the second event reads user 3's list as written by the first
    [(4, 3), (3, 1)],          # here it does not
    [(1, 1), (2, 1), (1, 2)],  # a self-follow reads the list before its own write
    [(9, 1), (3, 9)],          # an unknown follower passes nothing on
])
def test_batch_equals_sequential_fold(spark, events):
    got = run(spark, SEED, events, KNOWN)
    expected = fold(SEED, events, set(KNOWN), WEIGHTS)
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    for g, e in zip(got, expected):
        assert g[2] == pytest.approx(e[2])


def test_chain_of_dependent_events(spark):
    # each follower's list feeds the next event: a chain five events deep
    seed = [(10, 20, 5.0), (10, 21, 4.0), (11, 22, 3.0)]
    events = [(12, 10), (13, 12), (14, 13), (15, 14), (16, 15), (12, 11)]
    known = list(range(10, 17))
    got = run(spark, seed, events, known)
    expected = fold(seed, events, set(known), WEIGHTS)
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert [g[2] for g in got] == pytest.approx([e[2] for e in expected])


@pytest.mark.parametrize("pattern", ["hub", "follow back", "random"])
def test_ten_thousand_events_of_one_account(spark, pattern):
    rng = random.Random(4)
    known = list(range(6000))
    seed = [(u, 10_000 + rng.randrange(50), float(rng.randrange(1, 9))) for u in known for _ in range(3)]
    seed = [(u, c, s) for (u, c), s in {(u, c): s for u, c, s in seed}.items()]
    if pattern == "hub":
        events = [(i % 5999 + 1, 0) for i in range(10_000)]
    elif pattern == "follow back":  # every event reads what the one before has written
        events = [pair for i in range(1, 5001) for pair in ((i, 0), (0, i))]
    else:
        events = [(rng.choice([0, rng.randrange(40)]), rng.randrange(60)) for _ in range(300)]
    weights = {arm: dict(WEIGHTS[arm], w_mutual=w) for arm, w in (("control", 0.01), ("treatment", -0.02))}
    recs = spark.createDataFrame(seed, SCHEMAS["rec_state"])
    users = spark.createDataFrame([(u, "", "", 0.0) for u in known], SCHEMAS["user_state"])
    ev = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(events)], "seq bigint, user_a bigint, user_b bigint")
    got = {(r.user_id, r.recommended_user_id): r.score for r in propagate_recommendations(recs, ev, users, weights).collect()}
    want = {(u, c): s for u, c, s in fold(seed, events, set(known), weights)}
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key], rel=1e-9, abs=1e-12) for key in want)


def _split_events(data_dir, target, pieces):
    con = duckdb.connect()
    src = os.path.join(data_dir, "edge_events.parquet")
    n = con.execute(f"SELECT count(*) FROM read_parquet('{src}')").fetchone()[0]
    size = -(-n // pieces)
    os.makedirs(target)
    for i in range(pieces):
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}', file_row_number=true) "
                    f"WHERE file_row_number >= {i * size} AND file_row_number < {(i + 1) * size} "
                    f"ORDER BY file_row_number) "
                    f"TO '{target}/part-{i:03d}.parquet' (FORMAT parquet)")
        # file times order the arrival of the pieces
        os.utime(f"{target}/part-{i:03d}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_cut_into_micro_batches_and_restarted(spark, data_root, workdir):
    data_dir = os.path.join(data_root, "odd")
    source = os.path.join(workdir, "landing")
    _split_events(data_dir, source, 4)
    con = duckdb.connect()
    events = con.execute(f"SELECT event_id, user_a, user_b FROM read_parquet('{data_dir}/edge_events.parquet')").fetchall()
    seen, ordered = set(), []
    for eid, a, b in events:
        if eid not in seen and a is not None and b is not None:
            seen.add(eid)
            ordered.append((a, b))
    known = {r[0] for r in con.execute(f"SELECT user_id FROM read_parquet('{data_dir}/user_state.parquet')").fetchall()}
    recs = con.execute(f"SELECT user_id, recommended_user_id, score FROM read_parquet('{data_dir}/rec_state.parquet')").fetchall()
    weights = resolve_weights(spark.read.parquet(os.path.join(data_dir, "ranking_weights.parquet")))
    expected = fold(recs, ordered, known, weights)

    out = os.path.join(workdir, "live")
    job = LiveUpdateJob(spark, data_dir, out, keep_lists=True, compact_every=2)
    job.run(source, max_files_per_trigger=1)
    again = LiveUpdateJob(spark, data_dir, out, keep_lists=True)
    again.run(source, max_files_per_trigger=1)   # a restart finds nothing new
    touched = spark.read.parquet(*[os.path.join(out, "rec_changes", name) for name in os.listdir(os.path.join(out, "rec_changes"))])
    assert touched.count() <= 5 * len(ordered)  # batches write what they change
    got = sorted(tuple(r) for r in again.current("rec_state").collect())
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    for g, e in zip(got, expected):
        assert g[2] == pytest.approx(e[2]) if e[2] is not None else g[2] is None

    from tidegraph.operators.serving import recommendation_lists
    lists = sorted((r.user_id, r.recs_json) for r in again.current("rec_lists").collect())
    rebuilt = sorted((r.user_id, r.recs_json) for r in recommendation_lists(again.current("rec_state"), 5).collect())
    assert lists == rebuilt
