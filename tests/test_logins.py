"""Latest login of report requests, on a few made-up requests."""

import datetime as dt

from roomledger.operators.logins import latest_logins

LOGIN, REPORT = "/api/auth/login", "/api/metrics"


def test_latest_login_by_hand(spark):
    at = lambda hour, minute=0, second=0, micro=0: dt.datetime(2025, 3, 1, hour, minute, second, micro, tzinfo=dt.timezone.utc)
    rows = [
        (1, "a", REPORT, at(8)),  # before any login
        (2, "a", LOGIN, at(9, 0, 0, 900_000)),
        (3, "a", REPORT, at(9, 59, 59)),
        (4, "a", REPORT, at(10, 0, 0, 100_000)),  # 3600 whole seconds after the login, though less by the clock
        (5, "a", REPORT, at(23)),  # the login is never too old to be named
        (6, "b", REPORT, at(9, 30)),  # another client's login says nothing
        (8, "b", LOGIN, at(11)),
        (7, "b", REPORT, at(11)),  # at the same time, the smaller id came first
        (9, "b", REPORT, at(11)),
        (10, "b", LOGIN, at(11, 5)),
        (11, "b", "/api/services", at(11, 6)),
        (12, "b", "/api/services/", at(11, 7)),  # not a report route as written
        (13, "b", REPORT, None),
        (14, "b", LOGIN, None),
        (15, "", REPORT, at(12)),
    ]
    found = latest_logins(spark.createDataFrame(rows, "event_id long, client string, route string, ts timestamp"))
    assert {r["event_id"]: (r["client"], r["login_id"], r["token_live"]) for r in found.collect()} == {
        1: ("a", None, False), 3: ("a", 2, True), 4: ("a", 2, False), 5: ("a", 2, False),
        6: ("b", None, False), 7: ("b", None, False), 9: ("b", 8, True), 11: ("b", 10, True),
        13: ("b", None, False), 15: ("", None, False),
    }
