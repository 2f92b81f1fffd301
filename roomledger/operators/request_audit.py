"""Validation of report requests found in the request log.

Each report route accepts a fixed set of query parameters; this module checks the
logged query strings the way the service validates them and lists what is wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.columns import strip_text
from roomledger.functions.requests import iso_date, params
from roomledger.operators.kpis import METRICS

DATE_FIELDS = ("created", "checkin")
MONTH_WINDOWS = ("this_year", "last_12_months")

# Parameters of each report route: name -> (required, kind).
ROUTE_PARAMS = {
    "/api/metrics": {
        "date_from": (False, "date"),
        "date_to": (False, "date"),
        "date_field": (False, "date_field"),
    },
    "/api/metrics/monthly": {
        "metric": (True, "metric"),
        "range": (False, "range"),
        "date_field": (False, "date_field"),
    },
    "/api/services": {
        "date_from": (False, "date"),
        "date_to": (False, "date"),
        "page": (False, "page"),
        "page_size": (False, "page_size"),
    },
    "/api/services/monthly": {
        "service_type": (True, "text"),
        "range": (False, "range"),
    },
}

_AT_LEAST_ONE = r"^0*[1-9][0-9]*\z"
_ONE_TO_200 = r"^0*([1-9][0-9]?|1[0-9]{2}|200)\z"


def value_ok(kind: str, v: Column) -> Column:
    """Whether a present value is acceptable for a parameter of ``kind``."""
    if kind == "date":
        return iso_date(v).isNotNull()
    if kind == "date_field":
        return v.isin(*DATE_FIELDS)
    if kind == "metric":
        return v.isin(*METRICS)
    if kind == "range":
        return v.isin(*MONTH_WINDOWS)
    if kind == "page":
        return v.rlike(_AT_LEAST_ONE)
    if kind == "page_size":
        return v.rlike(_ONE_TO_200)
    if kind == "text":
        return strip_text(v) != F.lit("")
    raise ValueError(kind)


def _bad_names(route: str) -> Column:
    names = []
    for name, (required, kind) in sorted(ROUTE_PARAMS[route].items()):
        v = F.col(name)
        bad = v.isNull() if required else F.lit(False)
        bad = F.when(v.isNull(), bad).otherwise(~F.coalesce(value_ok(kind, v), F.lit(False)))
        names.append(F.when(bad, F.lit(name)))
    return F.array_compact(F.array(*names))


def audit_requests(hits: DataFrame) -> DataFrame:
    """One row per report request: ``event_id``, ``route``, ``bad_params`` (sorted),
    ``valid`` and ``reversed`` (both dates valid and ``date_from`` after ``date_to``)."""
    names = tuple(sorted({n for spec in ROUTE_PARAMS.values() for n in spec}))
    reports = params(hits.where(F.col("route").isin(*ROUTE_PARAMS)), "query", names, ("event_id", "route"))
    bad = F.lit(None).cast("array<string>")
    for route in ROUTE_PARAMS:
        bad = F.when(F.col("route") == F.lit(route), _bad_names(route)).otherwise(bad)
    lo = iso_date(F.col("date_from"))
    hi = iso_date(F.col("date_to"))
    has_dates = F.col("route").isin("/api/metrics", "/api/services")
    checked = reports.select(
        "event_id",
        "route",
        F.array_sort(bad).alias("bad_params"),
        F.coalesce(has_dates & (lo > hi), F.lit(False)).alias("reversed"),
    )
    return checked.select("event_id", "route", "bad_params", (F.size("bad_params") == 0).alias("valid"), "reversed")


def check_date_ranges(hits: DataFrame) -> DataFrame:
    """The date range of each range report's request, with the first problem by the date form's rules.

    The form sends well-formed dates up to the end of the current month, in order. An absent or
    empty date is no bound. ``problem`` is NULL if the form could have sent the range.
    """
    wanted = hits.where(F.col("route").isin("/api/metrics", "/api/services"))
    month_end = F.last_day(F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int")))
    wanted = wanted.withColumn("month_end", month_end)
    given = params(wanted, "query", ("date_from", "date_to"), ("event_id", "route", "month_end"))
    bounds = given.withColumns({"_from": iso_date(F.col("date_from")), "_to": iso_date(F.col("date_to"))})
    malformed = lambda text, day: (F.col(text) != "") & F.col(day).isNull()
    problem = (
        F.when(malformed("date_from", "_from"), "from_malformed")
        .when(malformed("date_to", "_to"), "to_malformed")
        .when(F.col("_from") > F.col("month_end"), "from_future")
        .when(F.col("_to") > F.col("month_end"), "to_future")
        .when(F.col("_from") > F.col("_to"), "reversed")
    )
    return bounds.select("event_id", "route", F.col("_from").alias("date_from"), F.col("_to").alias("date_to"), problem.alias("problem"))
