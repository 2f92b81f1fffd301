"""Sliding-window rate limiting replayed over a request log.

A rule allows ``N`` hits per ``W`` seconds per client. For each hit, taken in time order
(ties by event id), the rules that apply to its route are checked in order: recorded
hits whose age is at least ``W`` expire; if ``N`` remain the hit is rejected by that rule
with a retry delay of ``W`` minus the age of the oldest remaining hit, rounded up to
whole seconds, and no later rule is checked; otherwise the hit is recorded and the next
rule is checked. Earlier rules keep their record when a later one rejects.

Only recorded hits count, so the decision is a recurrence over each client's hits and
cannot be written as a windowed count. Two things keep it distributed:

- Idle gaps split a client's hits into independent segments. When a client's previous
  hit is at least the largest window ``Wmax`` old, every recorded hit has expired, so the
  fold restarts from empty state. Such a gap can only fall at the start of a slot of
  width ``Wmax`` (two hits in one slot are closer than ``Wmax``), so segments are found
  on a per-(client, slot) table -- one row per active slot, bounded by time rather than
  by traffic -- and a busy client that pauses is spread over many tasks.
- The log is hash-partitioned by (client, segment) and sorted within partitions;
  ``mapInPandas`` folds each segment in order while Arrow batches stream through, so a
  task holds the live hits of one segment (at most ``N`` per rule), never a whole group.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.functions.tasks import ship_with_tasks
from roomledger.operators.limits import DEFAULT_SCOPE, Limit

ship_with_tasks(__name__)
ship_with_tasks("roomledger.operators.limits")

MICROS = 1_000_000

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("client", T.StringType()),
        T.StructField("admitted", T.BooleanType()),
        T.StructField("rejected_by", T.LongType()),
        T.StructField("retry_after_s", T.LongType()),
        T.StructField("_ts", T.LongType()),
    ]
)


def _rule_order(lim: Limit) -> tuple[int, int]:
    return (lim.rule_order, lim.rule_id if lim.rule_id is not None else -1)


class RulePlan:
    """The ordered rules of each route: the default scope first, then the route's own."""

    def __init__(self, limits: Iterable[Limit]):
        limits = list(limits)
        order = _rule_order
        self.default = sorted((x for x in limits if x.scope == DEFAULT_SCOPE), key=order)
        routes: dict[str, list[Limit]] = {}
        for lim in limits:
            if lim.scope != DEFAULT_SCOPE:
                routes.setdefault(lim.scope, []).append(lim)
        self.routes = {k: self.default + sorted(v, key=order) for k, v in routes.items()}
        windows = [x.window_seconds for x in limits]
        self.max_window_seconds = max(windows) if windows else 0

    def rules_for(self, route: str | None) -> list[Limit]:
        return self.routes.get(route, self.default)


def decide(recorded: dict, plan: RulePlan, ts: int, route: str | None) -> tuple[bool, int | None, int | None]:
    """Decide one hit at ``ts`` (microseconds): admitted, rejecting rule, seconds to wait.

    ``recorded`` keeps, for each count, the times of as many hits as the rule allows. The hit is
    over the limit exactly if the first of these is younger than the window.
    """
    for rule in plan.rules_for(route):
        window = rule.window_seconds * MICROS
        times = recorded.setdefault(rule.bucket, deque(maxlen=rule.max_hits))
        if len(times) == rule.max_hits:
            free_at = (times[0] if times else ts) + window
            if free_at > ts:
                return False, rule.rule_id, -((ts - free_at) // MICROS)
        times.append(ts)
    return True, None, None


def _fold_partition(plan: RulePlan):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = object()
        state: dict = {}
        for pdf in batches:
            n = len(pdf)
            clients = pdf["client"].to_numpy(dtype=object)
            segments = pdf["_segment"].to_numpy(dtype=np.int64)
            stamps = pdf["_ts"].to_numpy(dtype=np.int64).tolist()
            routes = pdf["route"].to_numpy(dtype=object)
            rejected = np.zeros(n, dtype=bool)
            rule_ids = np.zeros(n, dtype=np.int64)
            no_rule = np.zeros(n, dtype=bool)
            retry = np.zeros(n, dtype=np.int64)
            for i in range(n):
                key = (clients[i], segments[i])
                if key != current:
                    current = key
                    state = {}
                ok, rule_id, wait = decide(state, plan, stamps[i], routes[i])
                if not ok:
                    rejected[i] = True
                    retry[i] = wait
                    if rule_id is None:
                        no_rule[i] = True
                    else:
                        rule_ids[i] = rule_id
            yield pd.DataFrame(
                {
                    "event_id": pdf["event_id"],
                    "client": pdf["client"],
                    "admitted": ~rejected,
                    "rejected_by": pd.arrays.IntegerArray(rule_ids, ~rejected | no_rule),
                    "retry_after_s": pd.arrays.IntegerArray(retry, ~rejected),
                    "_ts": pdf["_ts"],
                }
            )

    return fold


def _segments(prepared: DataFrame, max_window_us: int) -> DataFrame:
    """Add ``_segment``: the first slot of the client's run of hits without an idle gap."""
    slot = F.floor(F.col("_ts") / F.lit(max_window_us)).cast("long")
    hits = prepared.withColumn("_slot", slot)
    slots = hits.groupBy("_ck", "_slot").agg(F.min("_ts").alias("_first"), F.max("_ts").alias("_last"))
    before = slots.select("_ck", (F.col("_slot") + 1).alias("_slot"), F.col("_last").alias("_prev_last"))
    starts = slots.join(before, ["_ck", "_slot"], "left").select(
        "_ck",
        "_slot",
        (F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") >= F.lit(max_window_us))).alias(
            "_starts"
        ),
    )
    so_far = Window.partitionBy("_ck").orderBy("_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = starts.select("_ck", "_slot", F.max(F.when(F.col("_starts"), F.col("_slot"))).over(so_far).alias("_segment"))
    return hits.join(segments, ["_ck", "_slot"]).drop("_slot")


def runs_of_hits(hits: DataFrame, plan: RulePlan) -> DataFrame:
    """``hits`` with time in microseconds and ``_segment``: what tells a client's runs of hits apart."""
    prepared = hits.select(
        F.col("event_id").cast("long").alias("event_id"),
        F.col("client").cast("string").alias("client"),
        F.col("route").cast("string").alias("route"),
        F.unix_micros(F.col("ts").cast("timestamp")).alias("_ts"),
    )
    # Grouping key that keeps a NULL client apart from every text.
    prepared = prepared.withColumn("_ck", F.struct(F.col("client").isNull().alias("n"), F.coalesce("client", F.lit(""))))
    max_window_us = plan.max_window_seconds * MICROS
    if max_window_us > 0:
        return _segments(prepared, max_window_us)
    return prepared.withColumn("_segment", F.lit(0).cast("long"))


def decide_runs(runs: DataFrame, plan: RulePlan) -> DataFrame:
    """Decisions on every hit, each run folded in one task."""
    ordered = runs.repartition("client", "_segment").sortWithinPartitions("client", "_segment", "_ts", "event_id")
    return ordered.select("event_id", "client", "route", "_ts", "_segment").mapInPandas(_fold_partition(plan), DECISION_SCHEMA)


def throttle(hits: DataFrame, limits: Iterable[Limit], with_time: bool = False) -> DataFrame:
    """Replay ``hits`` (``event_id``, ``client``, ``route``, ``ts``) through ``limits``.

    Returns one row per hit: ``event_id``, ``client``, ``admitted``, ``rejected_by`` (the
    rule id, NULL for built-in rules) and ``retry_after_s``, both NULL when admitted;
    with ``with_time`` also the hit's ``ts``.
    """
    plan = RulePlan(limits)
    decided = decide_runs(runs_of_hits(hits, plan), plan)
    cols = ["event_id", "client", "admitted", "rejected_by", "retry_after_s"]
    if with_time:
        return decided.select(*cols, F.timestamp_micros("_ts").alias("ts"))
    return decided.select(*cols)
