"""Extra-service revenue by how it links to bookings.

Each current service line either names a booking that exists (linked), names no booking
(a walk-in: NULL ``booking_id``) or names a booking that is not in the booking table
(orphan, to be chased at the source). Per consumption month the report gives the revenue
and line count of each kind and the number of distinct bookings with services.

Lines are first added up by month and booking, so that the walk-in lines (12% or so, all with
a NULL key) are one row a month when they meet the bookings. That join is by merge: the booking
keys grow with the table and would not fit every task's memory as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.columns import month_start


def service_links_by_month(current_lines: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per consumption month: linked, walk-in and orphan service revenue and lines.

    ``current_lines`` has ``booking_id``, ``consumed_at`` and ``total_amount`` (one row
    per line, current version); ``bookings`` has ``booking_id``. Lines without a
    consumption time are left out.
    """
    amount = F.coalesce(F.col("total_amount"), F.lit(0)).cast("decimal(38,2)")
    by_booking = (
        current_lines.where(F.col("consumed_at").isNotNull())
        .groupBy(month_start(F.col("consumed_at")).alias("month"), "booking_id")
        .agg(F.sum(amount).alias("amount"), F.count(F.lit(1)).alias("lines"))
    )
    known = bookings.select("booking_id").distinct().withColumn("known", F.lit(True))
    tagged = by_booking.join(known.hint("merge"), "booking_id", "left").withColumn(
        "kind",
        F.when(F.col("booking_id").isNull(), "walk_in").when(F.col("known"), "linked").otherwise("orphan"),
    )

    def total(name: str, column: str):
        return F.sum(F.when(F.col("kind") == F.lit(name), F.col(column)))

    def lines(name: str):
        return F.coalesce(total(name, "lines"), F.lit(0)).alias(f"{name}_lines")

    return tagged.groupBy("month").agg(
        total("linked", "amount").cast("double").alias("linked_amount"),
        lines("linked"),
        F.count_if(F.col("kind") == F.lit("linked")).alias("linked_bookings"),
        total("walk_in", "amount").cast("double").alias("walk_in_amount"),
        lines("walk_in"),
        total("orphan", "amount").cast("double").alias("orphan_amount"),
        lines("orphan"),
    ).select(
        "month",
        F.coalesce("linked_amount", F.lit(0.0)).alias("linked_amount"),
        "linked_lines",
        "linked_bookings",
        F.coalesce("walk_in_amount", F.lit(0.0)).alias("walk_in_amount"),
        "walk_in_lines",
        F.coalesce("orphan_amount", F.lit(0.0)).alias("orphan_amount"),
        "orphan_lines",
    )
