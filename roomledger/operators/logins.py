"""Report requests beside their client's latest login, to find those that no live access token explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.operators.request_audit import ROUTE_PARAMS

LOGIN_ROUTE = "/api/auth/login"
#: Seconds for which an access token is accepted.
TOKEN_SECONDS = 3600
#: Seconds of a slot, by which the requests of a busy client are divided among tasks.
SLOT_SECONDS = 3600


def latest_logins(hits: DataFrame, token_seconds: int = TOKEN_SECONDS) -> DataFrame:
    """``event_id``, ``client``, ``login_id`` and ``token_live`` of every report request.

    ``hits`` has ``event_id``, ``client``, ``route`` and ``ts``. The login is the client's latest before the
    request, however old, by time and then id. The log does not say which logins succeeded, so all count.
    Requests without a time have no login.

    Each slot of a client gets the last login of earlier slots as one more row, so that it can be
    read by itself; no task needs all requests of a client.
    """
    login = (F.col("route") == LOGIN_ROUTE) & F.col("ts").isNotNull()
    rows = hits.where(login | F.col("route").isin(*ROUTE_PARAMS)).select(
        "client",
        F.floor(F.unix_seconds("ts") / SLOT_SECONDS).alias("slot"),
        F.struct("ts", "event_id").alias("at"),
        F.when(login, F.struct("ts", "event_id")).alias("login"),
        (F.col("route") != LOGIN_ROUTE).alias("request"),
    )
    by_slot = rows.groupBy("client", "slot").agg(F.max("login").alias("last"))
    before = Window.partitionBy("client").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_slot.select("client", "slot", F.max("last").over(before).alias("login")).where("login IS NOT NULL")
    carried = carried.select("client", "slot", F.col("login").alias("at"), "login", F.lit(False).alias("request"))

    earlier = Window.partitionBy("client", "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.unionAll(carried).withColumn("latest", F.last("login", ignorenulls=True).over(earlier)).where("request")
    age = F.unix_seconds("at.ts") - F.unix_seconds("latest.ts")
    return found.select(
        F.col("at.event_id").alias("event_id"),
        "client",
        F.col("latest.event_id").alias("login_id"),
        F.coalesce(age < token_seconds, F.lit(False)).alias("token_live"),
    )
