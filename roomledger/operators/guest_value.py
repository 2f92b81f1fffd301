"""What each guest is worth: revenue of all their bookings, their extra services, and their place among all guests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.columns import share
from roomledger.operators.ranking import ranked


def guest_value_ranking(bookings: DataFrame, lines: DataFrame) -> DataFrame:
    """Guests by revenue, ties by id, with the share of all revenue that the guests up to each one bring.

    ``lines`` are current service lines with ``booking_id`` and ``total_amount``. Lines that lead to no known guest
    count for nobody. Services are not part of the revenue.
    """
    by_booking = lines.where("booking_id IS NOT NULL").groupBy("booking_id").agg(F.sum("total_amount").alias("_services"))
    known = bookings.where("guest_id IS NOT NULL").select("booking_id", "guest_id", "total_amount")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    guests = known.join(by_booking, "booking_id", "left").groupBy("guest_id").agg(
        F.count("*").alias("bookings"), money("total_amount").alias("revenue"), money("_services").alias("services_amount")
    )
    placed = ranked(guests, [F.col("revenue").desc(), F.col("guest_id").asc()], "revenue")
    return placed.select(
        "rank", "guest_id", "bookings", "revenue", "services_amount", share(F.col("_running"), F.col("_overall")).alias("cumulative_share")
    )
