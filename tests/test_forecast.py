"""Revenue forecast: figures by hand, independence of later rows, and its error beside last year's."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomledger.operators import forecast
from roomledger.plans import analysis
from roomledger.sources.readers import read_table

AS_OF = dt.date(2025, 7, 1)
COLUMNS = "created_at timestamp_ntz, total_amount decimal(18,2)"


def _bookings(spark, rows):
    return spark.createDataFrame([(at, None if x is None else Decimal(x)) for at, x in rows], COLUMNS)


def test_actual_and_baseline_by_hand(spark):
    at = lambda day, hour=12: dt.datetime.combine(day, dt.time(hour))
    rows = [
        (at(AS_OF, 0), 10), (at(AS_OF, 23), 5), (at(AS_OF), None), (None, 1000),
        (at(AS_OF + dt.timedelta(2)), 7), (at(AS_OF + dt.timedelta(3)), 99),
        (at(AS_OF - dt.timedelta(364), 0), 3), (at(AS_OF - dt.timedelta(365), 23), 50), (at(AS_OF - dt.timedelta(363)), -4),
    ]
    bookings = _bookings(spark, rows)
    found = forecast.forecast(bookings, forecast.fit(bookings, AS_OF), AS_OF, 3)
    figures = {r["day"]: (r["actual"], r["baseline"]) for r in found.collect()}
    assert figures == {AS_OF: (15, 3), AS_OF + dt.timedelta(1): (0, -4), AS_OF + dt.timedelta(2): (7, 0)}
    # Nearly all past days brought nothing, and so does the curve.
    assert [round(r["forecast"], 2) for r in found.collect()] == [0, 0, 0]
    assert forecast.total_errors(found).first().asDict() == pytest.approx({"forecast_error": 22, "baseline_error": 23}, abs=0.1)


def test_curve_follows_the_season_and_not_single_group_bookings(spark):
    days = [AS_OF - dt.timedelta(k) for k in range(1, 1100)]
    season = lambda day: 1000 + 400 * np.sin(2 * np.pi * day.toordinal() / 365.25)
    rows = [(dt.datetime.combine(day, dt.time(9)), f"{season(day):.2f}") for day in days]
    rows += [(dt.datetime.combine(day, dt.time(10)), "5000000") for day in days[::50]]
    bookings = _bookings(spark, rows)
    found = forecast.forecast(bookings, forecast.fit(bookings, AS_OF), AS_OF, 200).collect()
    assert len(found) == 200
    assert max(abs(r["forecast"] - season(r["day"])) for r in found) < 5


@pytest.mark.parametrize("days", [0, 30])
def test_no_or_little_history(spark, days):
    bookings = _bookings(spark, [(dt.datetime.combine(AS_OF - dt.timedelta(k + 1), dt.time()), 8) for k in range(days)])
    found = forecast.forecast(bookings, forecast.fit(bookings, AS_OF), AS_OF, 5).collect()
    assert [round(r["forecast"], 6) for r in found] == [8.0 if days else 0.0] * 5


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_error_is_below_last_years(spark, data_root, scale):
    found = analysis.revenue_forecast(spark, os.path.join(data_root, scale))
    errors = forecast.total_errors(found).first()
    assert found.count() == 184 and errors["forecast_error"] < errors["baseline_error"]


def test_later_rows_change_no_forecast(spark, sf001):
    bookings = read_table(spark, sf001, "guests")
    later = F.col("created_at") >= F.lit(AS_OF.isoformat()).cast("timestamp_ntz")
    changed = bookings.withColumn("total_amount", F.when(later, F.lit(1)).otherwise(F.col("total_amount")).cast("decimal(18,2)"))
    models = [forecast.fit(rows.repartition(5), AS_OF).collect() for rows in (bookings, changed, bookings.where(~later))]
    assert models[0] == models[1] == models[2]
