"""Analyses beyond the dashboard, as jobs ``job(spark, data_dir)`` over a folder of tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators import forecast, guest_value, logins, request_audit, service_analysis, service_history, stays
from roomledger.operators.service_lines import latest_columns
from roomledger.plans.requests import hits_with_clients
from roomledger.sources.readers import new_output_dir, read_table


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied rooms, room revenue and average rate of every night."""
    return stays.nightly_occupancy(read_table(spark, data_dir, "guests"))


def guest_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many guests of each first month come back in later months, and what they spend."""
    return stays.guest_return_cohorts(read_table(spark, data_dir, "guests"))


def service_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which extra services guests buy together during one booking."""
    lines = read_table(spark, data_dir, "service_lines")
    return service_analysis.service_pairs(latest_columns(lines, ("booking_id", "service_type", "total_amount")))


def service_revenue_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's service revenue moved after the month closed."""
    return service_analysis.service_revenue_restated(read_table(spark, data_dir, "service_lines"))


def date_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges of logged report requests that the dashboard's own form would not send."""
    return request_audit.check_date_ranges(read_table(spark, data_dir, "hits"))


def guest_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every guest by the revenue of all their bookings, with the share that the best guests bring."""
    lines = latest_columns(read_table(spark, data_dir, "service_lines"), ("booking_id", "total_amount"))
    return guest_value.guest_value_ranking(read_table(spark, data_dir, "guests"), lines)


def service_rollup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each day's load changed in the daily service table, stored so that later loads can be added."""
    return service_history.add_changes(spark, read_table(spark, data_dir, "service_lines"), new_output_dir(spark, "rollup_changes"))


def revenue_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 7, 1), days: int = 184) -> DataFrame:
    """Booking revenue of each of ``days`` days from ``as_of`` on, beside last year's and what really came.

    The fitted model and the forecasts are stored; the log has their place and both total errors.
    """
    bookings = read_table(spark, data_dir, "guests")
    stored = new_output_dir(spark, "revenue_forecast")
    forecast.fit(bookings, as_of).write.parquet(f"{stored}/model")
    forecast.forecast(bookings, spark.read.parquet(f"{stored}/model"), as_of, days).write.parquet(f"{stored}/days")
    found = spark.read.parquet(f"{stored}/days")
    errors = forecast.total_errors(found).first()
    logging.getLogger(__name__).info("%s: total error %.2f, of last year's figures %.2f", stored, *errors)
    return found


def requests_without_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest login of each logged report request's client, and whether its token was still live."""
    return logins.latest_logins(hits_with_clients(spark, data_dir))
