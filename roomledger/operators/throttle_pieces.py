"""The sliding-window throttle for clients too busy for one task.

:func:`roomledger.operators.throttle.throttle` replays each run of a client's hits (up to a pause as long as
the largest window) in one task. Here, a longer run is cut into pieces of neighbouring hits that are
replayed side by side. What a piece needs from those before it is its start state: the hits that each
rule has recorded and not yet forgotten. All pieces first assume that there are none. Each piece
tells what its rules recorded; together these give every piece's start state, and the pieces for which it differs
from the assumed one are replayed again, until none differs. Then each piece has started from what
the pieces before it really recorded, so the outcome is that of one replay.

Every round settles at least one more piece of each run, and most rounds settle many. Only while a limit
with a long window stays exhausted does each piece have to wait for the one before.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.tasks import ship_with_tasks
from roomledger.operators.limits import Limit
from roomledger.operators.throttle import MICROS, RulePlan, decide, decide_runs, runs_of_hits
from roomledger.sources.readers import new_output_dir

#: Hits that are worth a task of their own, however small the log.
LEAST_PIECE = 1_000

_RUN = ["client", "_segment"]
_LOGS = "array<struct<scope: string, max_hits: long, window: long, times: array<long>>>"
#: A piece's decisions, and one closing row (``event_id`` is NULL) with its ``hits`` and what its rules ``recorded``.
_REPLAYED = (
    "event_id long, client string, admitted boolean, rejected_by long, retry_after_s long, _ts long, "
    f"_segment long, piece int, hits long, recorded {_LOGS}"
)
_NAMES = ["event_id", "client", "admitted", "rejected_by", "retry_after_s", "_ts", "_segment", "piece", "hits", "recorded"]
_STARTS = f"client string, _segment long, piece int, start {_LOGS}"


@dataclass(frozen=True)
class Replay:
    """Decisions on all hits, and how long runs were divided (``client``, ``piece``, ``hits``)."""

    decisions: DataFrame
    pieces: DataFrame


def _logs(recorded: dict, since: int | None = None) -> list[dict]:
    """Recorded times by rule bucket in a fixed order; with ``since``, those from then on only."""
    logs = []
    for (scope, max_hits, window), times in sorted(recorded.items()):
        kept = [t for t in times if since is None or t >= since]
        if kept:
            logs.append({"scope": scope, "max_hits": max_hits, "window": window, "times": kept})
    return logs


def _recorded(logs: Iterable[dict] | None) -> dict:
    return {(x["scope"], int(x["max_hits"]), int(x["window"])): deque(map(int, x["times"]), int(x["max_hits"])) for x in (logs if logs is not None else ())}


def _replay_pieces(plan: RulePlan):
    """Replay sorted pieces; a row without ``event_id`` before a piece's hits holds its start state."""

    def closing(key: tuple, first: int, hits: int, state: dict) -> pd.DataFrame:
        client, segment, piece = key
        return pd.DataFrame([(None, client, None, None, None, first, segment, piece, hits, _logs(state, first))], columns=_NAMES, dtype=object)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, first, hits, state = None, 0, 0, {}
        for pdf in batches:
            made = []
            for client, segment, piece, event_id, ts, route, start in zip(
                *(pdf[c] for c in ("client", "_segment", "piece", "event_id", "_ts", "route", "start"))
            ):
                if (client, segment, piece) != key:
                    if hits:
                        yield closing(key, first, hits, state)
                    key, hits, state = (client, segment, piece), 0, {}
                if pd.isna(event_id):
                    state = _recorded(start)
                    continue
                first = first if hits else ts
                hits += 1
                made.append((int(event_id), client, *decide(state, plan, ts, route), ts, segment, piece, None, None))
            if made:
                yield pd.DataFrame(made, columns=_NAMES).astype({"rejected_by": "Int64", "retry_after_s": "Int64"})
        if hits:
            yield closing(key, first, hits, state)

    return replay


def _pass_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The start state of each piece from what the pieces before it recorded; rows are sorted by run and piece."""
    run, state = None, {}
    for pdf in batches:
        starts = []
        for client, segment, piece, first, recorded in zip(*(pdf[c] for c in ("client", "_segment", "piece", "_ts", "recorded"))):
            if (client, segment) != run:
                run, state = (client, segment), {}
            for bucket in [b for b, times in state.items() if times[-1] + b[2] * MICROS <= first]:
                del state[bucket]
            live = {b: [t for t in times if t + b[2] * MICROS > first] for b, times in state.items()}
            starts.append((client, segment, piece, _logs(live)))
            for bucket, times in _recorded(recorded).items():
                state.setdefault(bucket, deque(maxlen=bucket[1])).extend(times)
        yield pd.DataFrame(starts, columns=["client", "_segment", "piece", "start"])


def _of_pieces(rows: DataFrame, pieces: list[tuple], *also: str) -> DataFrame:
    """``rows`` of the given pieces; there are few, whatever the number of hits."""
    names = [*_RUN, "piece", *also]
    schema = ", ".join(f"{n} {'string' if n == 'client' else 'long'}" for n in names)
    wanted = F.broadcast(rows.sparkSession.createDataFrame(pieces, schema))
    same = [rows[n].eqNullSafe(wanted[n]) for n in names]
    return rows.where(F.col("piece").isin(sorted({p[2] for p in pieces}))).join(wanted, same, "left_semi")


def throttle_in_pieces(hits: DataFrame, limits: Iterable[Limit], piece_hits: int | None = None) -> Replay:
    """Replay ``hits`` (``event_id``, ``client``, ``route``, ``ts``) through ``limits``.

    Decisions are those of :func:`~roomledger.operators.throttle.throttle`. Runs of more than ``piece_hits``
    are divided; by default what each core would get of the whole log. Hits of one microsecond stay together.
    """
    spark, plan = hits.sparkSession, RulePlan(limits)
    root = new_output_dir(spark, "throttle")
    runs_of_hits(hits, plan).drop("_ck").write.parquet(f"{root}/hits")
    logged = spark.read.parquet(f"{root}/hits")
    if piece_hits is None:
        piece_hits = max(LEAST_PIECE, logged.count() // spark.sparkContext.defaultParallelism)
    # There are at most as many long runs as pieces.
    long_runs = logged.groupBy(*_RUN).count().where(F.col("count") > piece_hits).checkpoint()
    n_long = long_runs.agg(F.sum("count")).first()[0] or 0
    is_long = [logged[c].eqNullSafe(long_runs[c]) for c in _RUN]
    decided = ["event_id", "client", "admitted", "rejected_by", "retry_after_s"]
    short = decide_runs(logged.join(F.broadcast(long_runs), is_long, "left_anti"), plan).select(decided)
    if not n_long:
        return Replay(short, spark.createDataFrame([], "client string, piece int, hits long"))

    chosen = logged.join(F.broadcast(long_runs), is_long, "left_semi")
    ranged = chosen.repartitionByRange(-(-n_long // piece_hits), *_RUN, "_ts").withColumn("piece", F.spark_partition_id())
    ranged.write.partitionBy("piece").parquet(f"{root}/pieces")
    stored = spark.read.parquet(f"{root}/pieces").withColumn("start", F.lit(None).cast(_LOGS))

    def replay(rows: DataFrame, number: int) -> None:
        order = [*_RUN, "piece"]
        dealt = rows.repartition("piece").sortWithinPartitions(*order, F.col("event_id").isNotNull(), "_ts", "event_id")
        dealt.mapInPandas(_replay_pieces(plan), _REPLAYED).write.parquet(f"{root}/replayed/round={number}")

    replay(stored, 0)
    latest: dict[tuple, tuple[int, int]] = {}
    number = 0
    while True:
        replayed = spark.read.schema(f"{_REPLAYED}, round int").parquet(f"{root}/replayed")
        closing = replayed.where("event_id IS NULL")
        if latest:
            closing = _of_pieces(closing, [(*piece, last) for piece, (last, _) in latest.items()], "round")
        ordered = closing.repartition(*_RUN).sortWithinPartitions(*_RUN, "piece")
        ordered.mapInPandas(_pass_on, _STARTS).write.parquet(f"{root}/starts/round={number}")
        starts = spark.read.parquet(f"{root}/starts/round={number}")
        none = F.xxhash64(F.lit("[]"))
        digests = starts.select(*_RUN, "piece", F.xxhash64(F.to_json("start")), none).collect()  # one row a piece
        wrong = [(tuple(row[:3]), row[3]) for row in digests if latest.get(tuple(row[:3]), (0, row[4]))[1] != row[3]]
        latest = {tuple(row[:3]): latest.get(tuple(row[:3]), (0, row[4])) for row in digests}
        if not wrong:
            break
        number += 1
        latest |= {piece: (number, digest) for piece, digest in wrong}
        again = [piece for piece, _ in wrong]
        replay(_of_pieces(stored, again).unionByName(_of_pieces(starts, again), allowMissingColumns=True), number)
    final = _of_pieces(replayed, [(*piece, last) for piece, (last, _) in latest.items()], "round")
    pieces = final.where("event_id IS NULL").select("client", "piece", "hits")
    count, largest = pieces.agg(F.count("*"), F.max("hits")).first()
    logging.getLogger(__name__).info("%d long runs in %d pieces of up to %d hits, settled in %d rounds", long_runs.count(), count, largest, number + 1)
    return Replay(short.unionByName(final.where("event_id IS NOT NULL").select(decided)), pieces)


ship_with_tasks(__name__)
