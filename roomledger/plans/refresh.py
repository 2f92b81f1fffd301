"""The nightly refresh of the dashboard: clean tables of both booking systems and of services, and all monthly answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators import kpis
from roomledger.operators.periods import DateField, MonthWindow
from roomledger.sources import conform, releases
from roomledger.sources.daily_services import write_daily_services
from roomledger.sources.readers import new_output_dir, read_table

AS_OF = dt.date(2025, 10, 15)


def bookings_of_both_systems(guests: DataFrame, dump: DataFrame) -> DataFrame:
    """Typed bookings of both systems in one shape, repeated rows kept; ``system`` tells where each is from."""
    columns = ["guest_id", "created_at", "checkin_date", "total_amount", "loyalty_level", "bonus_spent"]
    own = guests.select(F.lit("guests").alias("system"), F.col("booking_id").cast("string").alias("booking_ref"), *columns)
    typed = conform.conform_guest_dump(dump).withColumn("guest_id", F.lit(None).cast("long"))
    return own.unionByName(typed.select(F.lit("guest_dump").alias("system"), "booking_ref", *columns))


def monthly_answers(bookings: DataFrame, services: DataFrame, as_of: dt.date) -> DataFrame:
    """Every monthly answer on the day ``as_of``: both ranges, both date fields and all KPIs, each with its total."""
    month = dt.date(as_of.year, as_of.month, 1)
    windows = [(w.value, f.value, month) for w in MonthWindow for f in DateField]
    found = kpis.answers_for_windows(
        kpis.measures_by_month(bookings, services),
        bookings.sparkSession.createDataFrame(windows, "range string, date_field string, as_of_month date"),
    )
    keys = ["range", "date_field", "metric"]
    totals = found.groupBy(*keys).agg(F.first("aggregate").alias("value"))
    points = found.select(*keys, "month", F.lit(False).alias("is_total"), "value")
    return points.unionByName(totals.select(*keys, F.lit(None).cast("date").alias("month"), F.lit(True).alias("is_total"), "value"))


def refresh_dashboard(spark: SparkSession, data_dir: str, root: str, as_of: dt.date = AS_OF) -> releases.TableSet:
    """Write ``bookings``, ``rejected_values``, ``daily_services`` and ``monthly_answers``, and publish them together.

    Readers of ``root`` have the tables of the refresh before until all of these are complete. The answers come
    from the stored tables. A refresh that was stopped leaves nothing visible and can simply run again.
    """
    tables = releases.draft(root)
    dump = read_table(spark, data_dir, "guest_dump")
    bookings = tables.write("bookings", bookings_of_both_systems(read_table(spark, data_dir, "guests"), dump))
    tables.write("rejected_values", conform.conform_rejects(dump))
    services = write_daily_services(tables, read_table(spark, data_dir, "service_lines"))
    tables.write("monthly_answers", monthly_answers(bookings, services, as_of))
    releases.publish(spark, root, tables, as_of.isoformat())
    return tables


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monthly answers as of 2025-10-15, read from the tables that a refresh has published."""
    root = new_output_dir(spark, "dashboard")
    refresh_dashboard(spark, data_dir, root)
    return releases.published(spark, root).read(spark, "monthly_answers")
