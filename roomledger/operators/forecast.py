"""Booking revenue of coming days, from a yearly curve through past check-outs.

The curve has a level and a few yearly waves. It runs through the middle of the daily revenues (least
absolute error), so that a group booking of millions does not lift all days around its date.
Bookings are summed by day on the cluster; the fit sees one number for each day of a bounded history.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Days before the first forecast day that the curve is fitted on, at most.
HISTORY_DAYS = 4 * 365 + 1
#: Waves a year, from one to this many.
WAVES = 2
YEAR = 365.25
#: Days between a day and the one of the last year that it is compared with: whole weeks.
LAST_YEAR = 364
#: Steps of the fit, and the share of the mean revenue below which an error weighs no more.
STEPS = 200
LEAST_ERROR = 1e-4


def daily_revenue(bookings: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """``day`` and ``revenue`` of check-outs from ``first`` to before ``end``; NULL amounts add 0."""
    at = lambda day: F.lit(day.isoformat()).cast("timestamp_ntz")
    chosen = bookings.where((F.col("created_at") >= at(first)) & (F.col("created_at") < at(end)))
    revenue = F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double")
    return chosen.groupBy(F.to_date("created_at").alias("day")).agg(revenue.alias("revenue"))


def fit(bookings: DataFrame, as_of: dt.date) -> DataFrame:
    """The curve as rows ``wave``, ``sine`` and ``cosine``, from check-outs before ``as_of`` alone.

    Wave 0 has the level as its cosine. Days without a booking count as 0 from the first booking on.
    Without a booking the curve is 0.
    """
    known = {r["day"]: r["revenue"] for r in daily_revenue(bookings, as_of - dt.timedelta(HISTORY_DAYS), as_of).collect()}
    start = min(known, default=as_of)
    days = [start + dt.timedelta(k) for k in range((as_of - start).days)]
    revenue = np.array([known.get(day, 0.0) for day in days])
    # Waves that the history does not cover once can't be told from its level.
    waves = WAVES if len(days) >= YEAR else 0
    angle = 2 * np.pi * np.array([day.toordinal() for day in days]) / YEAR
    design = np.column_stack([np.ones(len(days)), *(f(k * angle) for k in range(1, waves + 1) for f in (np.sin, np.cos))])
    level, *rest = _least_absolute(design, revenue).tolist() if days else [0.0]
    rows = [(0, 0.0, level), *((k + 1, *rest[2 * k : 2 * k + 2]) for k in range(waves))]
    return bookings.sparkSession.createDataFrame(rows, "wave int, sine double, cosine double")


def _least_absolute(design: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Coefficients with the least sum of absolute errors, by least squares weighted anew in each step."""
    least = LEAST_ERROR * np.abs(wanted).mean() + 1e-9
    weights = np.ones(len(wanted))
    for _ in range(STEPS):
        root = np.sqrt(weights)
        found = np.linalg.lstsq(design * root[:, None], wanted * root, rcond=None)[0]
        weights = least / np.maximum(np.abs(wanted - design @ found), least)
    return found


def _curve(day: Column, model: DataFrame) -> Column:
    """The model's value on a day, 0 at least."""
    angle = F.datediff(day, F.lit("0001-01-01").cast("date")) + 1
    value = F.lit(0.0)
    for row in model.orderBy("wave").collect():  # one row a wave
        turned = angle * (2 * np.pi * row["wave"] / YEAR)
        value += F.lit(row["sine"]) * F.sin(turned) + F.lit(row["cosine"]) * F.cos(turned)
    return F.greatest(value, F.lit(0.0))


def forecast(bookings: DataFrame, model: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """``day``, ``forecast``, ``actual`` and ``baseline`` of each of ``days`` days from ``as_of`` on.

    ``actual`` is what the day's check-outs brought, ``baseline`` what those of 364 days before did;
    both are 0 without bookings.
    """
    end = as_of + dt.timedelta(days)
    known = daily_revenue(bookings, as_of - dt.timedelta(LAST_YEAR), end)
    spine = _spine(bookings.sparkSession, as_of, end)
    parts = [
        spine.select("day", F.lit(0.0).alias("actual"), F.lit(0.0).alias("baseline")),
        known.select("day", "revenue", F.lit(0.0)),
        known.select(F.date_add("day", LAST_YEAR), F.lit(0.0), "revenue"),
    ]
    summed = parts[0].unionAll(parts[1]).unionAll(parts[2]).where((F.col("day") >= F.lit(as_of)) & (F.col("day") < F.lit(end)))
    summed = summed.groupBy("day").agg(F.sum("actual").alias("actual"), F.sum("baseline").alias("baseline"))
    return summed.select("day", _curve(F.col("day"), model).alias("forecast"), "actual", "baseline")


def _spine(spark: SparkSession, first: dt.date, end: dt.date) -> DataFrame:
    return spark.range((end - first).days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))


def total_errors(forecasts: DataFrame) -> DataFrame:
    """One row: the absolute errors of ``forecast`` and of ``baseline``, each summed over all days."""
    error = lambda name: F.coalesce(F.sum(F.abs(F.col(name) - F.col("actual"))), F.lit(0.0)).alias(f"{name}_error")
    return forecasts.agg(error("forecast"), error("baseline"))
