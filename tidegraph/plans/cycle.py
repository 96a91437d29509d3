"""The service cycle: live updates between two refreshes, then a refresh that takes them over."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidegraph.operators.graph import follow_edges
from tidegraph.plans.jobs import load_weights, refresh
from tidegraph.session import scratch_dir
from tidegraph.sources.sinks import read_published, replace_table
from tidegraph.sources.tables import read_table, table_path
from tidegraph.streaming.edges import edge_history, ingest_edges
from tidegraph.streaming.live_updates import LiveUpdateJob


def live_cycle(spark: SparkSession, data_dir: str, out_dir: str | None = None, best_weights: str | None = None,
               source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the follow events that have arrived, then refresh everything from the grown history.

    Events come from ``source`` (by default the ``edge_events`` table).  They are
    appended to the follow history and applied to both served tables, which are
    published at once; the refresh then replaces the score of every pair that it
    finds and leaves all others with their live score.  ``best_weights`` is the
    record of a weight search and gives the control weights of all steps.

    Call it again with the same ``out_dir`` for the next cycle: it takes in new
    events only and builds on the tables that the last refresh left.  Returns the
    served recommendations.
    """
    out = out_dir or scratch_dir(spark, "live_cycle")
    source = source or table_path(data_dir, "edge_events")
    ingest_edges(spark, source, os.path.join(out, "history"), max_files_per_trigger)
    live = LiveUpdateJob(spark, data_dir, os.path.join(out, "live"), weights=lambda: load_weights(spark, data_dir, best_weights=best_weights))
    live.run(source, max_files_per_trigger)
    served = os.path.join(out, "refresh", "served")
    for name in ("user_state", "rec_state"):
        replace_table(spark, live.current(name), os.path.join(served, name))
    edges = follow_edges(edge_history(spark, read_table(spark, data_dir, "connections"), os.path.join(out, "history")))
    recs = refresh(spark, data_dir, os.path.join(out, "refresh"), best_weights, edges)
    live.save_state(live.last_batch(), read_published(spark, os.path.join(served, "user_state")), recs)
    return recs
