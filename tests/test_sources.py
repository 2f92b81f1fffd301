"""Declared-schema readers and the booking fact table."""

import datetime as dt

import pytest

from roomledger.sources import bookings
from roomledger.sources.readers import SchemaMismatch, read_table


def test_type_mismatch_fails_before_reading(spark, scratch):
    # Made-up bookings whose amount was exported as a double instead of a decimal.
    spark.createDataFrame(
        [(1, None, dt.datetime(2025, 1, 2), dt.date(2025, 1, 1), 10.5, "1 СЕЗОН", None)],
        "booking_id long, guest_id long, created_at timestamp_ntz, checkin_date date, "
        "total_amount double, loyalty_level string, bonus_spent decimal(18,2)",
    ).write.parquet(f"{scratch}/guests.parquet")
    with pytest.raises(SchemaMismatch, match="total_amount"):
        read_table(spark, scratch, "guests")


def test_booking_facts_round_trip_by_month(spark, odd, scratch):
    guests = read_table(spark, odd, "guests")
    facts = bookings.booking_facts(guests)
    bookings.write_booking_facts(facts, f"{scratch}/facts")
    back = bookings.read_booking_facts(spark, f"{scratch}/facts")
    assert back.schema == bookings.BOOKING_FACTS or back.columns == bookings.BOOKING_FACTS.fieldNames()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, facts.collect()))
    assert back.where("checkout_month IS NULL").count() == guests.where("created_at IS NULL").count()
