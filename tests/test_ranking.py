"""Ranks over ranges of rows, and changes of the daily table by load day; made-up rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from roomledger.operators.guest_value import guest_value_ranking
from roomledger.operators.ranking import ranked
from roomledger.operators.service_history import add_changes
from roomledger.sources.schemas import SERVICE_LINES


def test_ranks_and_running_totals_over_many_ranges(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 3).alias("part"), (F.col("id") * 37 % 50).alias("amount"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = ranked(rows, [F.desc("amount"), F.asc("id")], "amount", by=("part",)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for part in range(3):
        own = sorted((r for r in got if r["part"] == part), key=lambda r: r["rank"])
        assert [r["id"] for r in own] == sorted((r["id"] for r in own), key=lambda k: (-(k * 37 % 50), k))
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1)) and {r["total_items"] for r in own} == {len(own)}
        running = 0
        for r in own:
            running += r["amount"]
            assert r["_running"] == running
        assert {r["_overall"] for r in own} == {running}


def test_guest_value(spark):
    bookings = spark.createDataFrame([(1, 7, "10"), (2, 7, None), (3, 8, "30"), (4, None, "99"), (5, 9, "-20")], "booking_id long, guest_id long, total_amount string")
    lines = spark.createDataFrame([(1, "5"), (1, "6"), (2, None), (4, "1"), (None, "2"), (77, "3")], "booking_id long, total_amount string")
    money = lambda df: df.withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)"))
    got = [tuple(r) for r in guest_value_ranking(money(bookings), money(lines)).orderBy("rank").collect()]
    d = lambda x: Decimal(x).quantize(Decimal("0.01"))
    assert got == [(1, 8, 1, d(30), d(0), 1.5), (2, 7, 2, d(10), d(11), 2.0), (3, 9, 1, d(-20), d(0), 1.0)]


def test_changes_are_added_load_by_load(spark, scratch):
    T = dt.datetime
    line = lambda key, day, kind, amount, loaded: (key, 1, T(2025, 6, day), kind, 1, Decimal(1), Decimal(amount), loaded)
    first = [line(1, 1, "Spa", 10, T(2025, 6, 2)), line(2, 1, "Spa", 5, T(2025, 6, 2)), line(2, 1, "Spa", 6, T(2025, 6, 2, 9))]
    later = [line(1, 3, "Bar", 10, T(2025, 6, 4)), first[1], line(2, 1, "Spa", 6, T(2025, 6, 5)), line(3, 1, None, 0, T(2025, 6, 5))]
    path = f"{scratch}/changes"
    rows = lambda given: spark.createDataFrame(given, SERVICE_LINES)
    day, d = dt.date, lambda x: Decimal(x).quantize(Decimal("0.01"))
    expected = {(day(2025, 6, 2), day(2025, 6, 1), "Spa", d(16), 2)}
    assert {tuple(r) for r in add_changes(spark, rows(first), path).collect()} == expected
    expected |= {
        (day(2025, 6, 4), day(2025, 6, 1), "Spa", d(-10), -1),
        (day(2025, 6, 4), day(2025, 6, 3), "Bar", d(10), 1),
        (day(2025, 6, 5), day(2025, 6, 1), None, d(0), 1),
    }
    for _ in range(2):
        got = add_changes(spark, rows(first + later), path).collect()
        assert len(got) == 4 and {tuple(r) for r in got} == expected
