"""Live follow events applied to the served state.

For each follow event ``(a, b)``, in arrival order:

1. the followee ``b`` gains 0.02 served influence score;
2. ``b``'s five best current recommendations (score descending, ties by
   candidate id), minus ``a`` itself, pass to ``a``: each candidate ``c``
   adds ``score(b, c) * w_mutual(arm of a)`` to the pair ``(a, c)``.

Events whose follower is not a served user pass nothing on.  A stored
recommendation without a score is never passed on and stays as it is.

An event reads ``b``'s list as left by every earlier event, so order matters, but
only between accounts that are both followed and following within a micro-batch.
Such accounts are grouped with those they exchange lists with, and each group's
events are replayed in order; all other events are independent of each other.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegraph.functions.columns import arm_of
from tidegraph.functions.weights import resolve_weights, weight_column
from tidegraph.operators.serving import recommendation_lists
from tidegraph.session import materialize
from tidegraph.sources.tables import read_table
from tidegraph.streaming.batches import batch_ids, batch_path, read_batches, write_batch
from tidegraph.streaming.edges import bump_scores
from tidegraph.streaming.sources import ORDER_COLUMNS, arrival_order, read_stream

PAIR = ["user_id", "recommended_user_id"]
CHANGE_SCHEMA = "user_id bigint, recommended_user_id bigint, delta double"
LIST_SCHEMA = ("batch bigint, cache_key string, user_id bigint, "
               "recs array<struct<recommended_user_id:bigint,score:double>>, recs_json string")
# Micro-batches between two whole copies of the served tables.
COMPACT_EVERY = 50


class _List:
    """One account's recommendations, with its best ``k`` at hand."""

    def __init__(self, k: int):
        self.k, self.scores, self.top, self.stale = k, {}, [], False

    def add(self, candidate: int, delta: float | None) -> None:
        old = self.scores.get(candidate, 0.0)
        if old is None or delta is None:  # a pair without a score stays so
            self.scores[candidate] = None
            return
        self.scores[candidate] = old + delta
        if candidate not in self.top:
            self.top.append(candidate)
        elif delta < 0:  # one from outside the best may now belong to them
            self.stale = True
        if not self.stale:
            self.top = sorted(self.top, key=self._order)[:self.k]

    def best(self) -> list[tuple[int, float]]:
        if self.stale:
            self.top = heapq.nsmallest(self.k, (c for c, score in self.scores.items() if score is not None), key=self._order)
            self.stale = False
        return [(c, self.scores[c]) for c in self.top]

    def _order(self, candidate: int) -> tuple[float, int]:
        return -self.scores[candidate], candidate


def _replay(timeline: DataFrame, k: int) -> DataFrame:
    """What the events of a timeline pass on: ``(seq, user_id, recommended_user_id, delta)``.

    Rows of a group come in order of ``seq``.  A row with a ``follower`` is an
    event: that account takes over the best of ``account``'s list, times
    ``weight``, and if it is ``linked`` its own list, which later events read,
    grows too.  A row without adds ``delta`` to the list of ``account``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, lists = None, {}
        for batch in batches:
            out = []
            for own, seq, account, candidate, delta, follower, weight, linked in zip(*(c.to_pylist() for c in batch.columns)):
                if own != group:
                    group, lists = own, {}
                if follower is None:
                    lists.setdefault(account, _List(k)).add(candidate, delta)
                    continue
                passed = [(c, score * weight) for c, score in lists[account].best() if c != follower] if account in lists else []
                out += [(seq, follower, c, change) for c, change in passed]
                if linked:
                    for c, change in passed:
                        lists.setdefault(follower, _List(k)).add(c, change)
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(
                (pa.int64(), pa.int64(), pa.int64(), pa.float64()))], ["seq", *PAIR, "delta"])

    columns = ["grp", "seq", "account", "candidate", "delta", "follower", "weight", "linked"]
    ordered = timeline.select(*columns).repartition("grp").sortWithinPartitions("grp", "seq", F.col("follower").isNotNull(), "candidate")
    return ordered.mapInArrow(run, "seq bigint, " + CHANGE_SCHEMA)


def _linked_groups(links: DataFrame) -> DataFrame:
    """``(account, grp)``: accounts joined by a chain of ``links (a, b)`` share the group of their smallest id."""
    both = materialize(links.select(F.inline(F.array(F.struct(F.col("a").alias("account"), F.col("b").alias("other")),
                                                     F.struct(F.col("b").alias("account"), F.col("a").alias("other"))))).distinct())
    groups = materialize(both.groupBy("account").agg(F.least("account", F.min("other")).alias("grp")))
    while True:
        near = both.join(groups.select(F.col("account").alias("other"), "grp"), "other").select("account", "grp")
        # The group of the account that names a group is a shortcut along the chain.
        further = groups.join(groups.select(F.col("account").alias("grp"), F.col("grp").alias("next")), "grp").select("account", F.col("next").alias("grp"))
        smallest = near.union(further).groupBy("account").agg(F.min("grp").alias("low"))
        joined = materialize(groups.join(smallest, "account").select("account", F.least("grp", "low").alias("grp"),
                                                                     (F.col("low") < F.col("grp")).alias("moved")))
        groups = joined.select("account", "grp")
        if joined.where("moved").isEmpty():
            return groups


def passed_recommendations(rec_state: DataFrame, events: DataFrame, served_users: DataFrame, weights: dict, k: int = 5) -> DataFrame:
    """``(user_id, recommended_user_id, delta)``: what the events ``(seq, user_a, user_b)`` add to served
    recommendations when applied in ``seq`` order, each seeing the writes of all earlier ones."""
    known = events.join(served_users.select(F.col("user_id").alias("user_a")), "user_a", "left_semi").withColumn("arm", arm_of("user_a"))
    followers = known.select(F.col("user_a").alias("account")).distinct().withColumn("writes", F.lit(True))
    reads = materialize(known.select("seq", F.col("user_b").alias("account"), F.col("user_a").alias("follower"),
                                     weight_column(weights, "w_mutual", "arm").alias("weight"))
                        .join(followers, "account", "left"))
    nothing = [F.lit(None).cast(kind).alias(name) for kind, name in (("bigint", "follower"), ("double", "weight"), ("boolean", "linked"))]
    event = [F.lit(None).cast("bigint").alias("candidate"), F.lit(None).cast("double").alias("delta"), "follower", "weight"]

    def stored(accounts: DataFrame) -> DataFrame:
        """The served lists of ``accounts (account, grp)`` as they were before all events."""
        rows = rec_state.select(F.col("user_id").alias("account"), F.col("recommended_user_id").alias("candidate"), F.col("score").alias("delta"))
        return rows.join(accounts, "account").select("grp", F.lit(-1).cast("bigint").alias("seq"), "account", "candidate", "delta", *nothing)

    alone = reads.where("writes IS NULL")
    settled = materialize(_replay(
        alone.select(F.col("account").alias("grp"), "seq", "account", *event, F.lit(False).alias("linked"))
        .unionByName(stored(alone.select("account", F.col("account").alias("grp")).distinct())), k))
    chained = reads.where("writes")
    if chained.isEmpty():
        return settled.groupBy(*PAIR).agg(F.sum("delta").alias("delta"))
    read = chained.select(F.col("account").alias("follower")).distinct().withColumn("linked", F.lit(True))
    chained = materialize(chained.join(read, "follower", "left").withColumn("linked", F.coalesce("linked", F.lit(False))))
    groups = _linked_groups(chained.select(F.col("account").alias("a"), F.when(F.col("linked"), F.col("follower")).otherwise(F.col("account")).alias("b")))
    received = (settled.join(groups, F.col("user_id") == F.col("account"))
                .select("grp", "seq", "account", F.col("recommended_user_id").alias("candidate"), "delta", *nothing))
    replayed = _replay(chained.join(groups, "account").select("grp", "seq", "account", *event, "linked")
                       .unionByName(stored(groups)).unionByName(received), k)
    return settled.unionByName(replayed).groupBy(*PAIR).agg(F.sum("delta").alias("delta"))


def add_changes(rec_state: DataFrame, changes: DataFrame) -> DataFrame:
    """``rec_state`` with all ``changes`` added; a stored pair without a score stays so."""
    added = changes.groupBy(*PAIR).agg(F.sum("delta").alias("delta"))
    return (rec_state.select(*PAIR, "score", F.lit(True).alias("stored")).join(added, PAIR, "full_outer")
            .select(*PAIR, F.when(F.col("delta").isNull() | F.col("stored") & F.col("score").isNull(), F.col("score"))
                    .otherwise(F.coalesce("score", F.lit(0.0)) + F.col("delta")).alias("score")))


def propagate_recommendations(rec_state: DataFrame, events: DataFrame, served_users: DataFrame, weights: dict, k: int = 5) -> DataFrame:
    """``rec_state`` after applying the follow events ``(seq, user_a, user_b)`` in ``seq`` order."""
    return add_changes(rec_state, passed_recommendations(rec_state, events, served_users, weights, k))


def new_events(stream: DataFrame) -> DataFrame:
    """Each event id's first arrival, with the times its rows were first and last taken in.

    Both times are equal in the micro-batch that brings an event, and differ
    when a later one repeats it.
    """
    row = F.struct(*ORDER_COLUMNS, "ts", "user_a", "user_b")
    return (stream.withColumn("taken", F.current_timestamp()).groupBy("event_id")
            .agg(F.min(row).alias("first"), F.min("taken").alias("first_taken"), F.max("taken").alias("last_taken")))


class LiveUpdateJob:
    """Apply live follow events to served state, one micro-batch at a time.

    A micro-batch writes what it changes: under ``out_dir``, ``influence_bumps``
    (events per followee), ``rec_changes`` (additions to recommendations),
    ``changed_users``, ``quarantine`` (events with a null endpoint) and, with
    ``keep_lists``, the rebuilt ``rec_lists``.  Every ``compact_every``
    micro-batches, and at the end of a run over the files present, the served
    tables are written whole, so that later readers add up few changes.

    ``weights`` gives the ranking weights and is asked in every micro-batch; by
    default they come from the ``ranking_weights`` table.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str, keep_lists: bool = False, k: int = 5,
                 weights: Callable[[], dict] | None = None, compact_every: int = COMPACT_EVERY):
        self.spark, self.data_dir, self.out_dir, self.keep_lists, self.k = spark, data_dir, out_dir, keep_lists, k
        self.weights = weights or (lambda: resolve_weights(read_table(spark, data_dir, "ranking_weights")))
        self.compact_every = compact_every

    def _path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def current(self, name: str, before: int | None = None) -> DataFrame:
        """``user_state``, ``rec_state`` or ``rec_lists`` after all micro-batches (those below ``before``)."""
        if name == "rec_lists":
            return self._lists()
        whole = [b for b in batch_ids(self.spark, self._path(name)) if before is None or b < before]
        base = self.spark.read.parquet(batch_path(self._path(name), whole[-1])) if whole else read_table(self.spark, self.data_dir, name)
        since = {"before": before, "after": whole[-1] if whole else None}
        if name == "user_state":
            return bump_scores(base, read_batches(self.spark, self._path("influence_bumps"), "user_id bigint, events bigint", **since))
        return add_changes(base, read_batches(self.spark, self._path("rec_changes"), CHANGE_SCHEMA, **since))

    def _lists(self) -> DataFrame:
        first = recommendation_lists(read_table(self.spark, self.data_dir, "rec_state"), self.k)
        rebuilt = read_batches(self.spark, self._path("rec_lists"), LIST_SCHEMA)
        newest = rebuilt.groupBy("user_id").agg(F.max_by(F.struct(*first.columns), "batch").alias("row")).select("row.*")
        return first.join(newest, "user_id", "left_anti").select(*first.columns).unionByName(newest)

    def save_state(self, batch_id: int, user_state: DataFrame | None = None, rec_state: DataFrame | None = None) -> None:
        """Write the served tables whole, as they are after ``batch_id``, or as given; later events build on them."""
        for name, table in (("user_state", user_state), ("rec_state", rec_state)):
            write_batch(self.current(name, before=batch_id + 1) if table is None else table, self._path(name), batch_id)

    def last_batch(self) -> int:
        """The newest micro-batch with events, -1 before the first."""
        return max(batch_ids(self.spark, self._path("changed_users")), default=-1)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the events that ``batch`` (see ``new_events``) brings for the first time."""
        arrived = materialize(batch.where("first_taken = last_taken").select("event_id", "first.*").orderBy(*arrival_order(), "event_id")
                              .withColumn("seq", F.monotonically_increasing_id()))
        if arrived.isEmpty():
            return
        complete = F.col("user_a").isNotNull() & F.col("user_b").isNotNull()
        write_batch(arrived.where(~complete).select("event_id", "ts", "user_a", "user_b"), self._path("quarantine"), batch_id)
        events = arrived.where(complete).select("seq", "user_a", "user_b")
        write_batch(events.groupBy(F.col("user_b").alias("user_id")).agg(F.count("*").alias("events")), self._path("influence_bumps"), batch_id)
        write_batch(passed_recommendations(self.current("rec_state", batch_id), events, self.current("user_state", batch_id), self.weights(), self.k),
                    self._path("rec_changes"), batch_id)
        changed = events.select(F.explode(F.array("user_a", "user_b")).alias("user_id")).distinct()
        if self.keep_lists:
            recs = self.current("rec_state", batch_id + 1).join(changed, "user_id", "left_semi")
            write_batch(recommendation_lists(recs, self.k).select(F.lit(batch_id).cast("bigint").alias("batch"), "*"), self._path("rec_lists"), batch_id)
        write_batch(changed, self._path("changed_users"), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.save_state(batch_id)

    def run(self, source: str, max_files_per_trigger: int | None = None, available_now: bool = True):
        events = new_events(read_stream(self.spark, source, "edge_events", max_files_per_trigger))
        writer = (events.writeStream.outputMode("update").foreachBatch(self.apply)
                  .option("checkpointLocation", self._path("_checkpoint")))
        if available_now:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        if available_now:
            query.awaitTermination()
            if self.last_batch() not in batch_ids(self.spark, self._path("rec_state")):
                self.save_state(self.last_batch())
        return query
