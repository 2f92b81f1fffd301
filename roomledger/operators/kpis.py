"""Booking KPIs: the summary for a period, monthly measures, series and period folds.

Inputs:

- ``bookings``: ``created_at`` (timestamp_ntz), ``checkin_date`` (date),
  ``total_amount``, ``loyalty_level``, ``bonus_spent``.
- ``services``: ``consumption_date`` (date), ``service_type``, ``total_amount``; raw
  current lines projected to these columns or the daily rollup, which gives the same
  answers.

Bookings and services are never joined row to row. Each report projects both facts to a
common shape, unions them and aggregates once, so there is no join at all and each side
is partially aggregated before its single shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.functions.columns import (
    REPEAT_TIERS,
    is_repeat_guest,
    month_start,
    share,
    stay_days,
)
from roomledger.operators.periods import (
    DateField,
    MonthWindow,
    Period,
    in_period,
    month_spine,
    spine_between,
    window_period,
)

# The nine KPIs, in the dashboard's order.
METRICS = (
    "revenue",
    "avg_check",
    "bookings_count",
    "level2plus_share",
    "min_booking",
    "max_booking",
    "avg_stay_days",
    "bonus_payment_share",
    "services_share",
)

# Output order of the one-row summary.
SUMMARY_COLUMNS = (
    "revenue",
    "bookings_count",
    "avg_check",
    "level2plus_share",
    "min_booking",
    "max_booking",
    "avg_stay_days",
    "bonus_payment_share",
    "services_share",
)

MONTHLY_COLUMNS = (
    "month",
    "bookings_count",
    "revenue",
    "min_booking",
    "max_booking",
    "avg_check",
    "lvl2p",
    "avg_stay_days",
    "bonus_spent_sum",
    "services_amount",
)

def _no_decimal() -> Column:
    return F.lit(None).cast("decimal(28,2)")


def _booking_rows(bookings: DataFrame, tiers: tuple[str, ...]) -> list[Column]:
    return [
        F.lit(1).cast("long").alias("_booking"),
        F.col("total_amount").cast("decimal(28,2)").alias("_amount"),
        is_repeat_guest(F.col("loyalty_level"), tiers).cast("long").alias("_repeat"),
        stay_days(F.col("created_at"), F.col("checkin_date")).cast("long").alias("_stay"),
        F.col("bonus_spent").cast("decimal(28,2)").alias("_bonus"),
        _no_decimal().alias("_service"),
    ]


def _service_rows() -> list[Column]:
    return [
        F.lit(0).cast("long").alias("_booking"),
        _no_decimal().alias("_amount"),
        F.lit(None).cast("long").alias("_repeat"),
        F.lit(None).cast("long").alias("_stay"),
        _no_decimal().alias("_bonus"),
        F.col("total_amount").cast("decimal(28,2)").alias("_service"),
    ]


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _base_measures() -> list[Column]:
    """Aggregates A1-A8 and the services total over the unioned rows."""
    return [
        _zero(F.sum("_booking")).cast("long").alias("bookings_count"),
        _zero(F.sum("_amount")).cast("double").alias("revenue"),
        _zero(F.min("_amount")).cast("double").alias("min_booking"),
        _zero(F.max("_amount")).cast("double").alias("max_booking"),
        share(F.sum("_amount"), F.count("_amount")).alias("avg_check"),
        _zero(F.sum("_repeat")).cast("long").alias("lvl2p"),
        share(F.sum("_stay"), F.count("_stay")).alias("avg_stay_days"),
        _zero(F.sum("_bonus")).cast("double").alias("bonus_spent_sum"),
        _zero(F.sum("_service")).cast("double").alias("services_amount"),
    ]


def _kpis_from_measures() -> list[Column]:
    """The nine KPIs from one row of base measures (R1 and the monthly points)."""
    return [
        F.col("revenue"),
        F.col("bookings_count"),
        F.col("avg_check"),
        share(F.col("lvl2p"), F.col("bookings_count")).alias("level2plus_share"),
        F.col("min_booking"),
        F.col("max_booking"),
        F.col("avg_stay_days"),
        share(F.col("bonus_spent_sum"), F.col("revenue")).alias("bonus_payment_share"),
        share(F.col("services_amount"), F.col("revenue")).alias("services_share"),
    ]


def kpi_summary(
    bookings: DataFrame,
    services: DataFrame,
    period: Period = Period(),
    date_field: DateField | str = DateField.created,
    tiers: tuple[str, ...] = REPEAT_TIERS,
    strict: bool = False,
) -> DataFrame:
    """Nine booking KPIs for a period: always exactly one row.

    Bookings are chosen by ``date_field`` (check-out time or arrival day); services
    always by consumption day. Reversed bounds are swapped (or rejected when
    ``strict``). With no bookings every column is 0.
    """
    period = period.normalized(strict)
    field = DateField.parse(date_field)
    chosen = bookings.where(in_period(F.col(field.column), period, field is DateField.created))
    used = services.where(in_period(F.col("consumption_date"), period, timestamp=False))
    rows = chosen.select(*_booking_rows(chosen, tiers)).unionByName(used.select(*_service_rows()))
    return rows.agg(*_base_measures()).select(*_kpis_from_measures()).select(*SUMMARY_COLUMNS)


def with_bounds(summary: DataFrame, period: Period) -> DataFrame:
    """Prefix a summary with the bounds actually used."""
    return summary.select(
        F.lit(period.date_from).cast("date").alias("date_from"),
        F.lit(period.date_to).cast("date").alias("date_to"),
        "*",
    )


def monthly_kpis_over(
    bookings: DataFrame,
    services: DataFrame,
    spine: DataFrame,
    period: Period | None,
    date_field: DateField | str = DateField.created,
    tiers: tuple[str, ...] = REPEAT_TIERS,
) -> DataFrame:
    """Base measures per month of ``spine``; months without rows are all zeros.

    Bookings are bucketed by the month of ``date_field``, services by the month of their
    consumption day. ``period`` restricts both facts (pushed to the scans); with
    ``None`` every row with a month counts.
    """
    field = DateField.parse(date_field)
    bcol = F.col(field.column)
    if period is not None:
        bookings = bookings.where(in_period(bcol, period, field is DateField.created))
        services = services.where(in_period(F.col("consumption_date"), period, timestamp=False))
    b = bookings.where(bcol.isNotNull()).select(
        month_start(bcol).alias("month"), *_booking_rows(bookings, tiers)
    )
    s = services.where(F.col("consumption_date").isNotNull()).select(
        month_start(F.col("consumption_date")).alias("month"), *_service_rows()
    )
    gaps = spine.select(
        F.col("month"),
        F.lit(0).cast("long").alias("_booking"),
        _no_decimal().alias("_amount"),
        F.lit(None).cast("long").alias("_repeat"),
        F.lit(None).cast("long").alias("_stay"),
        _no_decimal().alias("_bonus"),
        _no_decimal().alias("_service"),
    )
    # The spine must cover every month of ``period``; its rows only fill the gaps.
    monthly = b.unionByName(s).unionByName(gaps).groupBy("month").agg(*_base_measures())
    return monthly.select(*MONTHLY_COLUMNS)


def monthly_kpis(
    spark: SparkSession,
    bookings: DataFrame,
    services: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
    date_field: DateField | str = DateField.created,
    tiers: tuple[str, ...] = REPEAT_TIERS,
) -> DataFrame:
    """Base measures for every month ``first_month`` .. ``last_month`` (first days)."""
    spine = month_spine(spark, first_month, last_month)
    return monthly_kpis_over(
        bookings, services, spine, window_period(first_month, last_month), date_field, tiers
    )


def measures_by_month(bookings: DataFrame, services: DataFrame) -> DataFrame:
    """Base measures of every month with rows, for each date field: ``date_field`` and the monthly columns.

    Both facts are read once, whatever the number of windows that are folded from the result.
    """
    months = [F.struct(F.lit(f.value).alias("date_field"), month_start(F.col(f.column)).alias("month")) for f in DateField]
    b = bookings.select(F.explode(F.array(*months)).alias("_m"), *_booking_rows(bookings, REPEAT_TIERS))
    month = month_start(F.col("consumption_date"))
    by_service = [F.struct(F.lit(f.value).alias("date_field"), month.alias("month")) for f in DateField]
    s = services.select(F.explode(F.array(*by_service)).alias("_m"), *_service_rows())
    rows = b.unionByName(s).where(F.col("_m.month").isNotNull())
    return rows.groupBy("_m.date_field", "_m.month").agg(*_base_measures()).select("date_field", *MONTHLY_COLUMNS)


def answers_for_windows(measures: DataFrame, windows: DataFrame) -> DataFrame:
    """Monthly values and the period value of every KPI in each of many month windows.

    ``windows`` has ``range``, ``date_field`` and ``as_of_month``. Returns these with ``metric``, ``month``,
    ``value`` and ``aggregate`` (the value over the window), for every month of the window.
    """
    keys = ("range", "date_field", "as_of_month")
    this_year = F.col("range") == F.lit(MonthWindow.this_year.value)
    first = F.when(this_year, F.trunc("as_of_month", "year")).otherwise(F.add_months("as_of_month", -11))
    months = windows.select(*keys, F.explode(F.sequence(first, F.col("as_of_month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(measures, ["date_field", "month"], "left").select(
        *keys, "month", *[F.coalesce(F.col(c), F.lit(0)).cast(measures.schema[c].dataType).alias(c) for c in MONTHLY_COLUMNS if c != "month"]
    )
    aggregate = period_aggregate(filled, keys=keys).withColumnRenamed("value", "aggregate")
    return metric_series(filled, keys=keys).join(aggregate, [*keys, "metric"])


def monthly_kpis_full_history(
    bookings: DataFrame,
    services: DataFrame,
    date_field: DateField | str = DateField.created,
    tiers: tuple[str, ...] = REPEAT_TIERS,
) -> DataFrame:
    """Base measures for every month from the first to the last month with data.

    The bounds are found by one aggregate on Spark; the spine is generated from them
    without a round trip through the driver.
    """
    field = DateField.parse(date_field)
    days = bookings.select(F.to_date(F.col(field.column)).alias("d")).unionByName(
        services.select(F.col("consumption_date").alias("d"))
    )
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    spine = spine_between(bounds, "lo", "hi")
    return monthly_kpis_over(bookings, services, spine, None, field, tiers)


def monthly_points(monthly: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The nine KPIs of each month as columns (``keys``, month plus nine)."""
    return monthly.select(*keys, F.col("month"), *_kpis_from_measures()).select(
        *keys, "month", *[F.col(m).cast("double").alias(m) for m in METRICS]
    )


def metric_series(monthly: DataFrame, metrics: tuple[str, ...] = METRICS, keys: tuple[str, ...] = ()) -> DataFrame:
    """Long rows ``(keys, month, metric, value)``: each KPI month by month."""
    points = monthly_points(monthly, keys)
    return points.unpivot([*keys, "month"], list(metrics), "metric", "value").select(
        *keys, "month", "metric", F.col("value").cast("double").alias("value")
    )


def period_aggregate_wide(monthly: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Fold monthly rows into one value per KPI, one row (for each of ``keys``) with nine columns.

    Sums for revenue and bookings; over months with bookings, ratios of sums, the
    booking-weighted stay and the extremes; over months with positive revenue only,
    numerator too, the bonus and services shares. 0 when no month qualifies.
    """
    has_bookings = F.col("bookings_count") > 0
    positive = F.col("revenue") > 0
    n = F.sum(F.when(has_bookings, F.col("bookings_count")))
    return monthly.groupBy(*keys).agg(
        _zero(F.sum("revenue")).cast("double").alias("revenue"),
        share(F.sum(F.when(has_bookings, F.col("revenue"))), n).alias("avg_check"),
        _zero(F.sum("bookings_count")).cast("double").alias("bookings_count"),
        share(F.sum(F.when(has_bookings, F.col("lvl2p"))), n).alias("level2plus_share"),
        _zero(F.min(F.when(has_bookings, F.col("min_booking")))).cast("double").alias("min_booking"),
        _zero(F.max(F.when(has_bookings, F.col("max_booking")))).cast("double").alias("max_booking"),
        share(
            F.sum(F.when(has_bookings, F.col("avg_stay_days") * F.col("bookings_count"))), n
        ).alias("avg_stay_days"),
        share(
            F.sum(F.when(positive, F.col("bonus_spent_sum"))), F.sum(F.when(positive, F.col("revenue")))
        ).alias("bonus_payment_share"),
        share(
            F.sum(F.when(positive, F.col("services_amount"))), F.sum(F.when(positive, F.col("revenue")))
        ).alias("services_share"),
    )


def period_aggregate(monthly: DataFrame, metrics: tuple[str, ...] = METRICS, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows ``(keys, metric, value)``: the period fold of each KPI."""
    return period_aggregate_wide(monthly, keys).unpivot(list(keys), list(metrics), "metric", "value")


def series_with_total(series: DataFrame, aggregate: DataFrame, keys: tuple[str, ...] = ("metric",)) -> DataFrame:
    """Dashboard table: newest month first, numbered, then the aggregate as a last row.

    ``series`` has ``keys``, ``month`` and ``value``; ``aggregate`` has ``keys`` and
    ``value``. Both are unioned and numbered by one window per series (a handful of
    months each), the total sorting after every month.
    """
    rows = series.select(
        *keys, F.col("month"), F.col("value").cast("double").alias("value"), F.lit(False).alias("is_total")
    )
    totals = aggregate.select(
        *keys,
        F.lit(None).cast("date").alias("month"),
        F.col("value").cast("double").alias("value"),
        F.lit(True).alias("is_total"),
    )
    w = Window.partitionBy(*keys).orderBy(F.col("is_total"), F.col("month").desc_nulls_last())
    return rows.unionByName(totals).select(
        *keys,
        F.row_number().over(w).cast("long").alias("position"),
        "month",
        "value",
        "is_total",
    )
