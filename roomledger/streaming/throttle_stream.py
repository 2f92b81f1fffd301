"""The sliding-window throttle over a stream of requests, with a bound on lateness.

Requests arrive in ``received_at`` order. A request received more than ``lateness``
after its ``ts`` is late: it gets no decision, takes no quota and is written to a side
table by a second query. Every other request is decided exactly as the batch throttle
decides it, in event-time order:

- the watermark follows ``received_at`` (a one-second delay tolerates ties between
  micro-batches). Once the watermark is at ``w``, every request not yet seen has
  ``received_at >= w`` and, if it is not late, ``ts >= w - lateness``; so buffered
  requests with ``ts`` below that horizon can be decided for good;
- clients are dealt into groups by a hash, since a call of Python for each client would take
  far longer than its few requests. Per group, ``applyInPandasWithState`` keeps the undecided
  requests and each client's live hits of each rule bucket, decides what the horizon allows, and
  sets an event-time timeout for the rest; a client whose hits have all expired is dropped from the state.

Rows without a client act as heartbeats: they only move the watermark, which lets a
replay of a finished feed decide its last requests.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from roomledger.functions.tasks import ship_with_tasks
from roomledger.operators.limits import Limit
from roomledger.operators.throttle import MICROS, RulePlan, decide

ship_with_tasks(__name__)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("client", T.StringType()),
        T.StructField("admitted", T.BooleanType()),
        T.StructField("rejected_by", T.LongType()),
        T.StructField("retry_after_s", T.LongType()),
    ]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("pending_client", T.ArrayType(T.StringType())),
        T.StructField("pending_id", T.ArrayType(T.LongType())),
        T.StructField("pending_ts", T.ArrayType(T.LongType())),
        T.StructField("pending_route", T.ArrayType(T.StringType())),
        T.StructField("bucket_client", T.ArrayType(T.StringType())),
        T.StructField("bucket_scope", T.ArrayType(T.StringType())),
        T.StructField("bucket_hits", T.ArrayType(T.LongType())),
        T.StructField("bucket_window", T.ArrayType(T.LongType())),
        T.StructField("bucket_log", T.ArrayType(T.ArrayType(T.LongType()))),
    ]
)

# Groups that the clients are dealt into. A checkpoint holds for one number only.
CLIENT_GROUPS = 512
# The group of rows without a client.
HEARTBEATS = -1
WATERMARK_DELAY = "1 second"
_DELAY_MICROS = MICROS


def _load(state) -> tuple[list[tuple], dict[str, dict]]:
    """Undecided requests (time, id, client, route), and the live hits of each client by rule bucket."""
    if not state.exists:
        return [], {}
    (clients, ids, stamps, routes, owners, scopes, hits, windows, logs) = state.get
    recorded: dict[str, dict] = {}
    for owner, s, n, w, log in zip(owners, scopes, hits, windows, logs):
        recorded.setdefault(owner, {})[s, int(n), int(w)] = deque(log, maxlen=int(n))
    return list(zip(stamps, ids, clients, routes)), recorded


def _save(state, pending: list[tuple], live: list[tuple]) -> None:
    stamps, ids, clients, routes = map(list, zip(*pending)) if pending else ([], [], [], [])
    owners, buckets, logs = map(list, zip(*live)) if live else ([], [], [])
    scopes, hits, windows = map(list, zip(*buckets)) if buckets else ([], [], [])
    state.update((clients, ids, stamps, routes, owners, scopes, hits, windows, list(map(list, logs))))


def _step(plan: RulePlan, lateness_us: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if key[0] == HEARTBEATS:
            for _ in batches:
                pass
            return
        pending, recorded = _load(state)
        for pdf in batches:
            ids, stamps = map(int, pdf["event_id"].tolist()), map(int, pdf["_ts"].tolist())
            pending.extend(zip(stamps, ids, pdf["client"].tolist(), pdf["route"].tolist()))
        watermark_ms = state.getCurrentWatermarkMs()
        horizon = watermark_ms * 1000 - lateness_us
        ready = sorted((x for x in pending if x[0] < horizon), key=lambda x: x[:2])
        pending = [x for x in pending if x[0] >= horizon]
        decided = [decide(recorded.setdefault(client, {}), plan, ts, route) for ts, _, client, route in ready]
        # Live hits matter until they expire; after that they go, and with the last of them the client.
        live = [
            (client, bucket, log)
            for client, buckets in recorded.items()
            for bucket, log in buckets.items()
            if log and log[-1] + bucket[2] * MICROS > horizon
        ]
        if pending or live:
            _save(state, pending, live)
            due = min([x[0] for x in pending] + [log[-1] + bucket[2] * MICROS for _, bucket, log in live])
            state.setTimeoutTimestamp(max((due + lateness_us + _DELAY_MICROS) // 1000 + 1, watermark_ms + 1))
        elif state.exists:
            state.remove()
        if ready:
            yield pd.DataFrame(
                {
                    "event_id": pd.array([x[1] for x in ready], dtype="Int64"),
                    "client": [x[2] for x in ready],
                    "admitted": [x[0] for x in decided],
                    "rejected_by": pd.array([x[1] for x in decided], dtype="Int64"),
                    "retry_after_s": pd.array([x[2] for x in decided], dtype="Int64"),
                }
            )

    return step


def split_late(requests: DataFrame, lateness_seconds: int) -> tuple[DataFrame, DataFrame]:
    """(on time, late) requests: late when received more than ``lateness`` after ``ts``."""
    lag = F.unix_micros("received_at") - F.unix_micros("ts")
    late = lag > F.lit(lateness_seconds * MICROS)
    heartbeat = F.col("client").isNull()
    return requests.where(heartbeat | ~late), requests.where(~heartbeat & late)


def throttle_decisions(requests: DataFrame, limits: Iterable[Limit], lateness_seconds: int) -> DataFrame:
    """Streaming decisions for on-time requests (``event_id``, ``client``, ``route``,
    ``ts``, ``received_at``); one output row per request once the watermark passes it."""
    plan = RulePlan(limits)
    group = F.when(F.col("client").isNull(), HEARTBEATS).otherwise(F.pmod(F.xxhash64("client"), F.lit(CLIENT_GROUPS)))
    prepared = requests.select(
        "event_id", "client", "route", F.unix_micros("ts").alias("_ts"), "received_at", group.alias("client_group")
    ).withWatermark("received_at", WATERMARK_DELAY)
    return prepared.groupBy("client_group").applyInPandasWithState(
        _step(plan, lateness_seconds * MICROS),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def start_throttle_stream(
    requests: DataFrame,
    limits: Iterable[Limit],
    lateness_seconds: int,
    decisions_path: str,
    late_path: str,
    checkpoint_root: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the decision query and the late-request query; both write Parquet tables."""
    on_time, late = split_late(requests, lateness_seconds)
    decided = throttle_decisions(on_time, limits, lateness_seconds)

    def run(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("path", path).option(
            "checkpointLocation", f"{checkpoint_root}/{name}"
        ).outputMode("append")
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    late_rows = late.select("event_id", "client", "route", "ts", "received_at")
    return run(decided, decisions_path, "decisions"), run(late_rows, late_path, "late")
