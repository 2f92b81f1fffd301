"""Dashboard reports as jobs over a folder of tables.

Each job takes ``(spark, data_dir)``, reads ``guests`` and ``service_lines`` with
their declared schemas and answers one report with the dashboard's parameters: the
first half of 2025 for range reports, 2025-10-15 as "today" for month windows.
Service revenue comes from the daily service table, which counts the current version of each line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators import kpi_ranges, kpis, request_answers, service_links, services
from roomledger.operators.periods import (
    DateField,
    MonthWindow,
    Period,
    current_month,
    month_window,
    previous_month,
)
from roomledger.operators.service_lines import latest_columns
from roomledger.sources import conform
from roomledger.sources.daily_services import daily_services
from roomledger.sources.readers import read_table

FIRST_HALF_2025 = Period(dt.date(2025, 1, 1), dt.date(2025, 6, 30))
AS_OF = dt.date(2025, 10, 15)
BOOKING_COLUMNS = ("created_at", "checkin_date", "total_amount", "loyalty_level", "bonus_spent")


def load_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guests")


def load_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service revenue by day and category, from the stored daily table."""
    return daily_services(spark, data_dir)


def summary_job(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    date_field: DateField | str = DateField.created,
) -> DataFrame:
    """The nine KPIs for ``period``, taking the bounds and the date field as arguments."""
    return kpis.kpi_summary(
        load_bookings(spark, data_dir), load_services(spark, data_dir), period, date_field
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs for check-outs in the first half of 2025."""
    return summary_job(spark, data_dir, FIRST_HALF_2025)


def kpi_summary_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs for arrivals in the first half of 2025."""
    return summary_job(spark, data_dir, FIRST_HALF_2025, DateField.checkin)


def kpi_summary_open_ended(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs over the whole history, rows with missing dates included."""
    return summary_job(spark, data_dir, Period())


def kpi_summary_from_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs from 2025-07-01 on, no upper bound."""
    return summary_job(spark, data_dir, Period(dt.date(2025, 7, 1), None))


def kpi_summary_reversed(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs for bounds given in the wrong order; they are swapped and echoed."""
    asked = Period(dt.date(2025, 6, 30), dt.date(2025, 1, 1))
    used = asked.normalized()
    return kpis.with_bounds(summary_job(spark, data_dir, asked), used)


def kpi_summary_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs for a month after all data: one row of zeros."""
    return summary_job(spark, data_dir, Period(dt.date(2030, 1, 1), dt.date(2030, 1, 31)))


def kpi_current_month(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """KPIs for the whole calendar month of ``as_of``."""
    period = current_month(as_of)
    return kpis.with_bounds(summary_job(spark, data_dir, period), period)


def kpi_previous_month(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """KPIs for the whole calendar month before the month of ``as_of``."""
    period = previous_month(as_of)
    return kpis.with_bounds(summary_job(spark, data_dir, period), period)


def monthly_job(
    spark: SparkSession,
    data_dir: str,
    window: MonthWindow | str,
    as_of: dt.date = AS_OF,
    date_field: DateField | str = DateField.created,
) -> DataFrame:
    """Base measures per month of a named window, gaps filled with zeros."""
    first, last = month_window(window, as_of)
    return kpis.monthly_kpis(spark, load_bookings(spark, data_dir), load_services(spark, data_dir), first, last, date_field)


def monthly_kpis_this_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_job(spark, data_dir, MonthWindow.this_year)


def monthly_kpis_last_12(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_job(spark, data_dir, MonthWindow.last_12_months)


def monthly_kpis_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_job(spark, data_dir, MonthWindow.this_year, date_field=DateField.checkin)


def monthly_kpis_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures for every month from the first to the last with a booking or line."""
    return kpis.monthly_kpis_full_history(load_bookings(spark, data_dir), load_services(spark, data_dir))


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each KPI month by month over this year."""
    return kpis.metric_series(monthly_kpis_this_year(spark, data_dir))


def metric_series_last_12(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.metric_series(monthly_kpis_last_12(spark, data_dir))


def metric_series_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.metric_series(monthly_kpis_checkin(spark, data_dir))


def period_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """This year's monthly rows folded into one value per KPI."""
    return kpis.period_aggregate(monthly_kpis_this_year(spark, data_dir))


def period_aggregate_last_12(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.period_aggregate(monthly_kpis_last_12(spark, data_dir))


def series_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each KPI series newest first, with the period aggregate as a last row.

    The monthly rows are computed once and feed both the points and the fold.
    """
    monthly = monthly_kpis_this_year(spark, data_dir)
    return kpis.series_with_total(kpis.metric_series(monthly), kpis.period_aggregate(monthly)).select(
        "metric", "position", "month", "value", "is_total"
    )


def ranking_job(spark: SparkSession, data_dir: str, period: Period, page: int, page_size: int) -> DataFrame:
    return services.service_ranking(load_services(spark, data_dir), period, page, page_size)


def service_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of 50 categories for the first half of 2025, with a totals row."""
    return ranking_job(spark, data_dir, FIRST_HALF_2025, 1, 50)


def service_ranking_page_2(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking_job(spark, data_dir, FIRST_HALF_2025, 2, 10)


def service_ranking_past_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking_job(spark, data_dir, FIRST_HALF_2025, 99, 50)


def service_ranking_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category over all time, no paging."""
    return services.service_ranking_full(load_services(spark, data_dir))


def service_ranking_by_month(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """The ranking of each month of ``year`` that has lines."""
    period = Period(dt.date(year, 1, 1), dt.date(year, 12, 31))
    return services.service_ranking_by_month(load_services(spark, data_dir), period)


def series_job(
    spark: SparkSession,
    data_dir: str,
    service_type: str,
    window: MonthWindow | str,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    first, last = month_window(window, as_of)
    return services.service_series(spark, load_services(spark, data_dir), service_type, first, last)


def service_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spa revenue this year; the padded argument is stripped."""
    return series_job(spark, data_dir, " СПА ", MonthWindow.this_year)


def service_series_uncategorised(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_job(spark, data_dir, "Без категории", MonthWindow.this_year)


def service_series_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_job(spark, data_dir, "spa", MonthWindow.last_12_months)


def service_series_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    first, last = month_window(MonthWindow.last_12_months, AS_OF)
    return services.service_series_all_categories(load_services(spark, data_dir), first, last)


def service_series_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spa series newest first, the window total as a last row."""
    series = service_series(spark, data_dir)
    aggregate = series.agg(F.sum("value").alias("value"))
    return kpis.series_with_total(series.select("month", "value"), aggregate, keys=()).select(
        "position", "month", "value", "is_total"
    )


def kpi_for_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI summary of every valid logged summary request, from its query string."""
    hits = read_table(spark, data_dir, "hits")
    return kpi_ranges.kpis_for_logged_requests(hits, load_bookings(spark, data_dir), load_services(spark, data_dir))


def kpi_for_logged_monthly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly series and period value of every valid logged monthly request, from its query string."""
    measures = kpis.measures_by_month(load_bookings(spark, data_dir), load_services(spark, data_dir))
    return request_answers.monthly_answers_for_requests(read_table(spark, data_dir, "hits"), measures)


def kpi_summary_with_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs for the first half of 2025 over both property systems' bookings."""
    dump = conform.conform_guest_dump(read_table(spark, data_dir, "guest_dump"))
    both = load_bookings(spark, data_dir).select(*BOOKING_COLUMNS).unionByName(dump.select(*BOOKING_COLUMNS))
    return kpis.kpi_summary(both, load_services(spark, data_dir), FIRST_HALF_2025)


def service_links_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service revenue per month split into booking-linked, walk-in and orphan lines."""
    lines = latest_columns(read_table(spark, data_dir, "service_lines"), ("booking_id", "consumed_at", "total_amount"))
    return service_links.service_links_by_month(lines, load_bookings(spark, data_dir))
