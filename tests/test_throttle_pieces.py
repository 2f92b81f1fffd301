"""Busy clients replayed in pieces give the decisions of one replay."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from roomledger.operators.limits import BUILT_IN_LIMITS, DEFAULT_SCOPE, Limit
from roomledger.operators.throttle import throttle
from roomledger.operators.throttle_pieces import throttle_in_pieces
from roomledger.plans import requests
from tests.test_throttle import BASE, _decisions, _hits, brute_force

LIMITS = {
    "built in": BUILT_IN_LIMITS,
    "long window": (Limit(DEFAULT_SCOPE, 40, 3600, 1, 1), Limit("/a", 3, 60, 2, 1)),
    "one at a time": (Limit(DEFAULT_SCOPE, 1, 60, 1, 1),),
    "none allowed": (Limit(DEFAULT_SCOPE, 0, 600, 1, 1),),
    "no limits": (),
}


@pytest.mark.parametrize("limits", LIMITS.values(), ids=LIMITS)
def test_a_client_that_never_pauses(spark, limits):
    # Made-up traffic: one client without a pause, others (one without a name) now and then, many equal times.
    draw = random.Random(5)
    rows = [(k, "busy", draw.choice(["/a", "/b", None]), BASE + dt.timedelta(seconds=draw.randint(0, 7200))) for k in range(1500)]
    rows += [(2000 + k, draw.choice([None, "", "calm"]), "/a", BASE + dt.timedelta(seconds=60 * k)) for k in range(60)]
    replay = throttle_in_pieces(_hits(spark, rows), limits, piece_hits=200)
    expected = brute_force([(a, str(b), c, d) for a, b, c, d in rows], limits)
    assert _decisions(replay.decisions) == expected
    pieces = [r["hits"] for r in replay.pieces.where("client = 'busy'").collect()]
    assert sum(pieces) == 1500 and len(pieces) >= 5 and max(pieces) < 600


def test_gateway_log_equals_one_replay(spark, sf001):
    hits = requests.hits_with_clients(spark, sf001, "gateway_hits")
    rules = requests.configured_limits(spark, sf001)
    replay = throttle_in_pieces(hits, rules)
    whole = throttle(hits, rules)
    assert replay.decisions.exceptAll(whole).isEmpty() and whole.exceptAll(replay.decisions).isEmpty()
    assert replay.pieces.groupBy("client").count().agg(F.max("count")).first()[0] > 1


def test_short_logs_need_no_pieces(spark):
    rows = [(k, "c", "/a", BASE) for k in range(3)]
    assert throttle_in_pieces(_hits(spark, rows), BUILT_IN_LIMITS).decisions.count() == 3
    assert throttle_in_pieces(_hits(spark, rows).limit(0), BUILT_IN_LIMITS).decisions.count() == 0
