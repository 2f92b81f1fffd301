"""Table jobs: the booking fact table, the conformed text export, current service lines
and the daily service table.

Each job takes ``(spark, data_dir)``, reads its inputs with declared schemas and writes
its tables into a fresh folder under the session's work folder (the shared
``spark.checkpoint.dir``); the returned DataFrame reads the written table back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators.service_lines import monthly_totals, service_facts
from roomledger.sources import bookings, conform, service_store
from roomledger.sources.readers import new_output_dir, read_table

# Load time that splits the service lines into a first load and a late batch.
REFRESH_CUTOFF = dt.datetime(2025, 7, 1)


def booking_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings with stay length, repeat flag and check-out month, stored by month."""
    path = new_output_dir(spark, "booking_facts")
    bookings.write_booking_facts(bookings.booking_facts(read_table(spark, data_dir, "guests")), path)
    return bookings.read_booking_facts(spark, path)


def conformed_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed text export, without writing anything."""
    return conform.conform_guest_dump(read_table(spark, data_dir, "guest_dump"))


def conform_guest_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the text export; rows with a rejected value also go to a quarantine table."""
    dump = read_table(spark, data_dir, "guest_dump")
    root = new_output_dir(spark, "guest_dump")
    dump.where(conform.has_reject(dump)).write.mode("errorifexists").parquet(f"{root}/quarantine")
    conform.conform_guest_dump(dump).write.mode("errorifexists").parquet(f"{root}/conformed")
    return spark.read.parquet(f"{root}/conformed")


def conform_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present export value that could not be typed."""
    return conform.conform_rejects(read_table(spark, data_dir, "guest_dump"))


def service_lines_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each service line, brought into a stored table."""
    store = service_store.ServiceStore(new_output_dir(spark, "service_lines_current"))
    service_store.apply_lines(spark, read_table(spark, data_dir, "service_lines"), store)
    return service_store.read_current_lines(spark, store)


def _stored_rollup(spark: SparkSession, lines: DataFrame) -> DataFrame:
    store = service_store.ServiceStore(new_output_dir(spark, "service_store"))
    service_store.apply_lines(spark, lines, store)
    return service_store.read_daily_services(spark, store)


def daily_service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily service table from all service lines."""
    return _stored_rollup(spark, read_table(spark, data_dir, "service_lines"))


def daily_service_rollup_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per category from the stored daily table, checked against the raw lines."""
    lines = read_table(spark, data_dir, "service_lines")
    stored = monthly_totals(_stored_rollup(spark, lines)).checkpoint()
    raw = monthly_totals(service_facts(lines))
    if not stored.exceptAll(raw).isEmpty() or not raw.exceptAll(stored).isEmpty():
        raise RuntimeError("the stored daily table differs from the service lines")
    return stored


def daily_service_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from lines loaded before the cutoff, then refresh it with the rest."""
    lines = read_table(spark, data_dir, "service_lines")
    cutoff = F.lit(REFRESH_CUTOFF.isoformat(sep=" ")).cast("timestamp_ntz")
    store = service_store.ServiceStore(new_output_dir(spark, "service_store"))
    service_store.apply_lines(spark, lines.where(F.col("loaded_at") < cutoff), store)
    service_store.apply_lines(spark, lines.where(F.col("loaded_at") >= cutoff), store)
    return service_store.read_daily_services(spark, store)
