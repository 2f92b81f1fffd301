"""The sliding-window throttle against a brute-force replay and the documented example."""

import datetime as dt
import math

import pytest

from roomledger.operators.limits import BUILT_IN_LIMITS, DEFAULT_SCOPE, Limit, valid_limits
from roomledger.operators import limits as lim
from roomledger.operators.throttle import throttle
from roomledger.plans import requests
from roomledger.sources.readers import read_table

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 3, 1, tzinfo=UTC)


def brute_force(rows, limits):
    """Replay by rescanning every recorded hit of a bucket: no deque, no expiry."""
    default = sorted([x for x in limits if x.scope == DEFAULT_SCOPE], key=lambda x: (x.rule_order, x.rule_id or -1))
    out = {}
    recorded = {}
    for event_id, client, route, ts in sorted(rows, key=lambda r: (r[1], r[3], r[0])):
        own = sorted([x for x in limits if x.scope == route and route != DEFAULT_SCOPE],
                     key=lambda x: (x.rule_order, x.rule_id or -1))
        t = ts.timestamp() if isinstance(ts, dt.datetime) else ts
        decision = (True, None, None)
        for rule in default + own:
            key = (client, rule.scope, rule.max_hits, rule.window_seconds)
            live = [h for h in recorded.get(key, []) if round((t - h) * 1e6) < rule.window_seconds * 1e6]
            if len(live) >= rule.max_hits:
                wait = rule.window_seconds - (t - min(live)) if live else rule.window_seconds
                decision = (False, rule.rule_id, math.ceil(round(wait * 1e6) / 1e6))
                break
            recorded.setdefault(key, []).append(t)
        out[event_id] = decision
    return out


def _decisions(df):
    return {r["event_id"]: (r["admitted"], r["rejected_by"], r["retry_after_s"]) for r in df.collect()}


def _hits(spark, rows):
    return spark.createDataFrame(rows, "event_id long, client string, route string, ts timestamp")


def test_documented_login_example(spark):
    seconds = [0, 1, 2, 3, 4, 5, 59.5, 60, 60.5, 61]
    rows = [(i, "198.51.100.7", "/api/auth/login", BASE + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    got = _decisions(throttle(_hits(spark, rows), BUILT_IN_LIMITS))
    assert [got[i][0] for i in range(10)] == [True] * 5 + [False, False, True, False, True]
    assert [got[i][2] for i in range(10)] == [None] * 5 + [55, 1, None, 1, None]


def test_earlier_rule_keeps_its_record_when_a_later_rejects(spark):
    limits = [Limit(DEFAULT_SCOPE, 3, 60, 1, 1), Limit("/login", 1, 60, 2, 1)]
    rows = [(i, "c", "/login", BASE + dt.timedelta(seconds=i)) for i in range(3)]
    rows.append((3, "c", "/other", BASE + dt.timedelta(seconds=3)))
    got = _decisions(throttle(_hits(spark, rows), limits))
    assert got[0] == (True, None, None)
    assert got[1][:2] == (False, 2)
    assert got[2][:2] == (False, 2)
    # The two rejected login hits still used the default quota of 3.
    assert got[3] == (False, 1, 57)


def test_equal_rules_share_one_count(spark):
    limits = [Limit(DEFAULT_SCOPE, 2, 60, 1, 1), Limit(DEFAULT_SCOPE, 2, 60, 2, 2)]
    rows = [(i, "c", "/x", BASE + dt.timedelta(seconds=i)) for i in range(2)]
    got = _decisions(throttle(_hits(spark, rows), limits))
    # The first hit is recorded twice in the shared bucket, so the second is rejected.
    assert got[0] == (True, None, None)
    assert got[1][:2] == (False, 1)


def test_ties_in_time_are_broken_by_event_id(spark):
    same = BASE + dt.timedelta(microseconds=7)
    rows = [(5, "c", "/x", same), (3, "c", "/x", same), (4, "c", "/x", same)]
    got = _decisions(throttle(_hits(spark, rows), [Limit(DEFAULT_SCOPE, 2, 1, 9, 1)]))
    assert got[3][0] and got[4][0] and not got[5][0]
    assert got[5] == (False, 9, 1)


@pytest.mark.parametrize("limits", [BUILT_IN_LIMITS, (Limit(DEFAULT_SCOPE, 3, 86400),)], ids=["built_in", "daily"])
def test_matches_brute_force_on_odd_log(spark, odd, limits):
    hits = requests.hits_with_clients(spark, odd).select("event_id", "client", "route", "ts")
    rows = [tuple(r) for r in hits.collect()]
    expected = brute_force(rows, limits)
    assert _decisions(throttle(hits, limits)) == expected


def test_configured_rules_match_brute_force(spark, odd):
    rules = valid_limits(lim.parse_limit_rules(read_table(spark, odd, "limit_rules")))
    assert rules
    hits = requests.hits_with_clients(spark, odd).select("event_id", "client", "route", "ts")
    expected = brute_force([tuple(r) for r in hits.collect()], rules)
    assert _decisions(throttle(hits, rules)) == expected


def test_rejections_by_client_add_up(spark, sf001):
    daily = requests.throttle_rejections_by_client(spark, sf001)
    decisions = requests.throttle_default_limits(spark, sf001)
    totals = daily.groupBy().sum("hits", "rejected").first()
    assert totals[0] == decisions.count()
    assert totals[1] == decisions.where("NOT admitted").count()


def test_idle_gaps_split_a_busy_client(spark):
    from roomledger.operators.throttle import _segments
    from pyspark.sql import functions as F

    # A made-up busy client: bursts of 30 hits a second apart, separated by idle gaps.
    rows, eid = [], 0
    for burst in range(6):
        start = BASE + dt.timedelta(minutes=10 * burst, seconds=burst * 7)
        for k in range(30):
            rows.append((eid, "busy", "/api/auth/login", start + dt.timedelta(seconds=k)))
            eid += 1
    rows.append((eid, "busy", "/api/metrics", BASE + dt.timedelta(minutes=10, seconds=-20)))
    hits = _hits(spark, rows)
    prepared = hits.select(
        "event_id", "client", "route", F.unix_micros("ts").alias("_ts"),
        F.struct(F.lit(False).alias("n"), F.col("client")).alias("_ck"),
    )
    segments = _segments(prepared, 60 * 1_000_000).select("_segment").distinct().count()
    assert segments == 6
    expected = brute_force([tuple(r) for r in hits.collect()], BUILT_IN_LIMITS)
    assert _decisions(throttle(hits, BUILT_IN_LIMITS)) == expected


def test_thousands_of_rules(spark):
    from roomledger.operators.limits import parse_limit_rules
    from roomledger.operators.throttle import throttle

    rules = spark.range(12_000).selectExpr("id AS rule_id", "concat('/r', id) AS scope", "'1/min' AS limit_text", "1 AS rule_order")
    hits = spark.createDataFrame(
        [(1, "a", "/r11999", "2025-01-01 00:00:00"), (2, "a", "/r11999", "2025-01-01 00:00:10"), (3, "a", "/r5", "2025-01-01 00:00:20")],
        "event_id long, client string, route string, ts string",
    )
    got = {r["event_id"]: (r["admitted"], r["rejected_by"], r["retry_after_s"]) for r in throttle(hits, valid_limits(parse_limit_rules(rules))).collect()}
    assert got == {1: (True, None, None), 2: (False, 11_999, 50), 3: (True, None, None)}
