"""Reports on guests' stays: occupancy of every night and returning guests.

Both take ``bookings`` as the reports do. Rows are counted by their dates before they are spread
over nights or months, so what follows grows with the calendar and not with the bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.columns import month_start


def nightly_occupancy(bookings: DataFrame) -> DataFrame:
    """Occupied rooms, room revenue and average rate of each night with a guest.

    A booking takes one room from its arrival day up to the night before its check-out day, and
    each of these nights has an equal part of its value (NULL adds 0). Bookings that lack a date or
    have no night are left out.
    """
    stays = bookings.select("checkin_date", F.to_date("created_at").alias("_out"), "total_amount")
    stays = stays.where(F.col("checkin_date") < F.col("_out")).groupBy("checkin_date", "_out")
    alike = stays.agg(F.count("*").alias("_rooms"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("_value"))
    nights = alike.select(
        F.explode(F.sequence("checkin_date", F.date_sub("_out", 1))).alias("night"),
        "_rooms",
        (F.col("_value") / F.datediff("_out", "checkin_date")).alias("_part"),
    )
    occupied = nights.groupBy("night").agg(F.sum("_rooms").alias("occupied_rooms"), F.sum("_part").alias("room_revenue"))
    return occupied.withColumn("average_rate", F.col("room_revenue") / F.col("occupied_rooms"))


def guest_return_cohorts(bookings: DataFrame) -> DataFrame:
    """Guests by the month of their first check-out: who comes back in which month, and their revenue.

    One row for each cohort and month in which one of its guests checked out. Bookings without a
    guest or a check-out time are left out.
    """
    known = bookings.where("guest_id IS NOT NULL AND created_at IS NOT NULL")
    months = known.groupBy("guest_id", month_start(F.col("created_at")).alias("month")).agg(
        F.count("*").alias("_bookings"), F.sum("total_amount").alias("_revenue")
    )
    placed = months.withColumn("cohort", F.min("month").over(Window.partitionBy("guest_id")))
    active = placed.groupBy("cohort", "month").agg(
        F.count("*").alias("active_guests"),
        F.sum("_bookings").alias("bookings"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
    # All guests of a cohort are active in its first month.
    guests = F.first("active_guests").over(Window.partitionBy("cohort").orderBy("month"))
    return active.withColumn("cohort_guests", guests).select(
        "cohort",
        "month",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_guests",
        "active_guests",
        "bookings",
        "revenue",
        (F.col("active_guests") / F.col("cohort_guests")).alias("return_share"),
    )
