"""Service revenue by its link to bookings."""

import datetime as dt
from decimal import Decimal

from roomledger.operators.service_lines import latest_columns
from roomledger.operators.service_links import service_links_by_month

LINES = "line_id long, booking_id long, consumed_at timestamp_ntz, total_amount decimal(18,2), loaded_at timestamp_ntz"


def test_links_with_repeated_bookings_and_without_broadcast(spark, capsys):
    day = dt.datetime(2025, 3, 4)
    rows = [
        (1, 9, day, Decimal(5), day),
        (1, 1, day, Decimal(7), day + dt.timedelta(1)),  # the version that counts
        (2, 1, day, None, day),
        (3, None, day, Decimal(2), day),
        (4, None, day, Decimal(3), day),
        (5, 8, day, Decimal(11), day),
        (6, 1, None, Decimal(13), day),
        (7, 2, dt.datetime(2025, 4, 1), Decimal(1), day),
    ]
    bookings = spark.createDataFrame([(1,), (1,), (2,), (None,)], "booking_id long")
    lines = latest_columns(spark.createDataFrame(rows, LINES), ("booking_id", "consumed_at", "total_amount"))
    found = service_links_by_month(lines, bookings)
    assert sorted(tuple(r) for r in found.collect()) == [
        (dt.date(2025, 3, 1), 7.0, 2, 1, 5.0, 2, 11.0, 1),
        (dt.date(2025, 4, 1), 1.0, 1, 1, 0.0, 0, 0.0, 0),
    ]
    found.explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and "SortAggregate" not in plan
