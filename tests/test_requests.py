"""Client keys, query-string parsing and the request audit against plain-Python checks."""

import datetime as dt
import re
from urllib.parse import unquote_plus

from pyspark.sql import functions as F

from roomledger.operators.kpis import METRICS
from roomledger.operators.request_audit import ROUTE_PARAMS, audit_requests
from roomledger.plans import requests
from roomledger.sources.readers import read_table


def _date_ok(v):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def _ok(kind, v):
    if kind == "date":
        return _date_ok(v) is not None
    if kind == "date_field":
        return v in ("created", "checkin")
    if kind == "metric":
        return v in METRICS
    if kind == "range":
        return v in ("this_year", "last_12_months")
    if kind == "page":
        return bool(re.fullmatch(r"[0-9]+", v)) and int(v) >= 1
    if kind == "page_size":
        return bool(re.fullmatch(r"[0-9]+", v)) and 1 <= int(v) <= 200
    if kind == "text":
        return v.strip() != ""
    raise ValueError(kind)


def parse_query(query):
    """Pieces split on '&' and at the first '='; keys as written, values decoded, last wins."""
    params = {}
    for piece in (query or "").split("&"):
        if piece:
            key, _, value = piece.partition("=")
            params[key] = unquote_plus(value)
    return params


def audit_in_python(route, query):
    params = parse_query(query)
    bad = []
    for name, (required, kind) in ROUTE_PARAMS[route].items():
        if name not in params:
            if required:
                bad.append(name)
        elif not _ok(kind, params[name]):
            bad.append(name)
    lo, hi = (_date_ok(params.get(k, "")) for k in ("date_from", "date_to"))
    reversed_ = route in ("/api/metrics", "/api/services") and lo is not None and hi is not None and lo > hi
    return sorted(bad), not bad, reversed_


def test_audit_matches_python_parser(spark, sf001):
    hits = read_table(spark, sf001, "hits")
    got = {r["event_id"]: (list(r["bad_params"]), r["valid"], r["reversed"]) for r in audit_requests(hits).collect()}
    rows = hits.where(hits.route.isin(*ROUTE_PARAMS)).select("event_id", "route", "query").collect()
    assert len(got) == len(rows)
    for r in rows:
        assert got[r["event_id"]] == audit_in_python(r["route"], r["query"]), (r["route"], r["query"])


def test_audit_edge_queries(spark):
    # Made-up query strings covering malformed escapes, repeated keys and blank values.
    rows = [
        (1, "/api/metrics", "date_from=2025-02-30&date_to=2025-01-01"),
        (2, "/api/metrics", "date_from=2025-03-01&date_to=2025-01-01&date_field=checkin"),
        (3, "/api/metrics/monthly", "range=this_year"),
        (4, "/api/services", "page=0&page_size=201"),
        (5, "/api/services", "page=007&page_size=0200"),
        (6, "/api/services/monthly", "service_type=+&range=this_year"),
        (7, "/api/services/monthly", "service_type=%D0%A1%D0%9F%D0%90"),
        (8, "/api/metrics", "date_field=created&date_field=bogus"),
        (9, "/api/metrics", "date_from"),
        (10, "/api/metrics", None),
        (11, "/api/metrics/monthly", "metric=revenue&range=%zz"),
        (12, "/api/metrics/monthly", "metric%3Drevenue&metr%69c=revenue"),
    ]
    hits = spark.createDataFrame(rows, "event_id long, route string, query string")
    got = {r["event_id"]: (list(r["bad_params"]), r["valid"], r["reversed"]) for r in audit_requests(hits).collect()}
    assert got[1] == (["date_from"], False, False)
    assert got[2] == ([], True, True)
    assert got[3] == (["metric"], False, False)
    assert got[4] == (["page", "page_size"], False, False)
    assert got[5] == ([], True, False)
    assert got[6] == (["service_type"], False, False)
    assert got[7] == ([], True, False)
    assert got[8] == (["date_field"], False, False)
    assert got[9] == (["date_from"], False, False)
    assert got[10] == ([], True, False)
    assert got[11] == (["range"], False, False)
    assert got[12] == (["metric"], False, False)
    for event_id, route, query in rows:
        assert got[event_id] == audit_in_python(route, query)


def test_client_keys_edge_rows(spark):
    # Made-up header values.
    rows = [
        (1, " 198.51.100.7 , 10.0.0.1", "10.8.0.2"),
        (2, "", "10.8.0.3"),
        (3, None, ""),
        (4, None, None),
        (5, " , 10.0.0.1", "10.8.0.2"),
        (6, "\t2001:db8::1 ", None),
    ]
    hits = spark.createDataFrame(rows, "event_id long, forwarded_for string, peer_host string")
    from pyspark.sql import functions as F

    from roomledger.functions.requests import client_key

    got = dict(hits.select("event_id", client_key(F.col("forwarded_for"), F.col("peer_host"))).collect())
    assert got == {1: "198.51.100.7", 2: "10.8.0.3", 3: "anonymous", 4: "anonymous", 5: "", 6: "2001:db8::1"}


def test_parse_limit_rules_flags_malformed(spark, sf001):
    parsed = {r["rule_id"]: (r["valid"], r["max_hits"], r["window_seconds"])
              for r in requests.parse_limit_rules(spark, sf001).collect()}
    texts = {r["rule_id"]: r["limit_text"] for r in read_table(spark, sf001, "limit_rules").collect()}
    units = {"s": 1, "sec": 1, "second": 1, "seconds": 1, "m": 60, "min": 60, "minute": 60, "minutes": 60,
             "h": 3600, "hour": 3600, "hours": 3600, "d": 86400, "day": 86400, "days": 86400}
    for rule_id, text in texts.items():
        if "/" in text:
            count, unit = text.split("/", 1)
            ok = bool(re.fullmatch(r"[0-9]+", count.strip())) and unit.strip().lower() in units
        else:
            ok = False
        expected = (True, int(count.strip()), units[unit.strip().lower()]) if ok else (False, None, None)
        assert parsed[rule_id] == expected, text


def test_numbers_and_dates_end_where_the_text_ends(spark):
    from roomledger.functions.requests import iso_date
    from roomledger.operators.request_audit import value_ok

    rows = spark.createDataFrame([("5\n", "0000-01-01"), ("5", "0001-01-01")], "n string, d string")
    got = rows.select(value_ok("page", F.col("n")), value_ok("page_size", F.col("n")), iso_date(F.col("d")).isNotNull())
    assert [tuple(r) for r in got.collect()] == [(False, False, False), (True, True, True)]


def test_a_count_beyond_64_bits_is_malformed(spark):
    from roomledger.operators.limits import parse_limit_rules

    rules = spark.createDataFrame([(1, "default", "99999999999999999999/min", 1)], "rule_id long, scope string, limit_text string, rule_order int")
    assert [r["valid"] for r in parse_limit_rules(rules).collect()] == [False]
