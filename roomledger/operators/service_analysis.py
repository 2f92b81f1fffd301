"""Analyses of extra services: categories bought together, and revenue restated after a month's close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.functions.columns import category_label, month_start


def service_pairs(current: DataFrame) -> DataFrame:
    """Categories found in one booking, and how much more often than chance (``lift``).

    ``current`` has ``booking_id``, ``service_type`` and ``total_amount`` of current service lines;
    walk-in lines and lines without revenue are left out. Bookings with the same set of categories
    are counted first, so pairs are made once for each different set.
    """
    bought = current.where("booking_id IS NOT NULL AND total_amount > 0")
    label = category_label(F.col("service_type")).alias("category")
    baskets = bought.select("booking_id", label).groupBy("booking_id").agg(F.array_sort(F.collect_set("category")).alias("basket"))
    baskets = baskets.groupBy("basket").agg(F.count("*").alias("n"))
    # A category paired with itself counts the bookings that have it.
    pair = lambda a, k: F.transform(F.slice("basket", k + 1, F.size("basket")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = baskets.select(F.explode(F.flatten(F.transform("basket", pair))).alias("p"), "n")
    counts = pairs.groupBy("p.a", "p.b").agg(F.sum("n").alias("n"))
    single = counts.where("a = b")
    both = counts.where("a < b").select(F.col("a").alias("service_a"), F.col("b").alias("service_b"), F.col("n").alias("bookings_both"))
    both = both.join(single.select(F.col("a").alias("service_a"), F.col("n").alias("bookings_a")), "service_a")
    both = both.join(single.select(F.col("a").alias("service_b"), F.col("n").alias("bookings_b")), "service_b")
    total = baskets.agg(F.sum("n").cast("double")).scalar()
    lift = F.col("bookings_both") * total / F.col("bookings_a") / F.col("bookings_b")
    return both.select("service_a", "service_b", "bookings_a", "bookings_b", "bookings_both", lift.alias("lift"))


def service_revenue_restated(lines: DataFrame) -> DataFrame:
    """Each month's service revenue as known when the month closed, and as known now.

    ``lines`` holds every delivered version of each line. A version is in force from its
    ``loaded_at`` until the next one's. The change is split into lines that were first loaded after
    the close, and corrections of the others (moves between months included).
    """
    versions = lines.select("line_id", "loaded_at", "consumed_at", "total_amount").dropDuplicates(["line_id", "loaded_at"])
    of_line = Window.partitionBy("line_id")
    in_force = versions.select(
        month_start(F.col("consumed_at")).alias("month"),
        F.coalesce("total_amount", F.lit(0)).alias("amount"),
        "loaded_at",
        F.lead("loaded_at").over(of_line.orderBy("loaded_at")).alias("until"),
        F.min("loaded_at").over(of_line).alias("first_loaded"),
    ).where("month IS NOT NULL")
    close = F.add_months("month", 1).cast("timestamp_ntz")
    current = F.col("until").isNull()
    at_close = (F.col("loaded_at") < close) & (current | (F.col("until") >= close))
    late = current & (F.col("first_loaded") >= close)
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    months = in_force.where(at_close | current).groupBy("month").agg(
        total(at_close).alias("reported_amount"),
        F.count_if(late).alias("late_lines"),
        total(late).alias("late_amount"),
        total(current).alias("current_amount"),
    )
    corrected = F.col("current_amount") - F.col("reported_amount") - F.col("late_amount")
    return months.select(
        "month", "reported_amount", "late_lines", "late_amount", corrected.cast("decimal(28,2)").alias("corrected_amount"), "current_amount"
    )
