"""Hand-built bookings and services with every edge the reports must handle."""

import datetime as dt
from decimal import Decimal

import pytest

from roomledger.operators import kpis, services
from roomledger.operators.periods import DateField, Period, month_window
from roomledger.sources.schemas import GUESTS

D = dt.date
T = dt.datetime


def _bookings(spark, extra=()):
    rows = [
        (T(2024, 1, 1, 0, 0), D(2023, 12, 30), 100, "2 СЕЗОНА", 10),
        (T(2024, 1, 31, 23, 59, 59, 999999), D(2024, 1, 27), 300, "1 СЕЗОН", None),
        (T(2024, 1, 15, 12, 0), None, None, "3 СЕЗОНА", 5),
        (T(2024, 3, 1, 0, 0), D(2024, 2, 28), 200, "4 СЕЗОНА", 20),
        (T(2024, 3, 10, 9, 0), D(2024, 3, 11), 400, None, 0),
        (T(2024, 4, 5, 10, 0), D(2024, 4, 2), -50, "2 сезона", 7),
        (None, D(2024, 1, 10), 1000, "5 СЕЗОНОВ", None),
        *extra,
    ]
    data = [
        (i, None, c, ci, None if a is None else Decimal(a), lvl, None if b is None else Decimal(b))
        for i, (c, ci, a, lvl, b) in enumerate(rows)
    ]
    return spark.createDataFrame(data, GUESTS)


def _services(spark):
    rows = [
        (D(2024, 1, 1), "Spa", 40),
        (D(2024, 1, 31), "Bar", 40),
        (D(2024, 1, 20), None, 10),
        (D(2024, 1, 21), "Без категории", 5),
        (D(2024, 1, 22), "", 3),
        (D(2024, 1, 23), " Spa ", 2),
        (D(2024, 2, 29), "Spa", 50),
        (D(2024, 3, 5), "Bar", None),
        (D(2024, 3, 6), "Spa", 60),
        (D(2024, 4, 2), "Bar", 30),
    ]
    data = [(d, t, None if a is None else Decimal(a)) for d, t, a in rows]
    return spark.createDataFrame(data, "consumption_date date, service_type string, total_amount decimal(18,2)")


def _row(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def _check(got, expected):
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-12), k


def test_summary_without_bounds(spark):
    got = _row(kpis.kpi_summary(_bookings(spark), _services(spark)))
    _check(got, {"revenue": 1950, "bookings_count": 7, "avg_check": 325, "level2plus_share": 3 / 7,
                 "min_booking": -50, "max_booking": 1000, "avg_stay_days": 2,
                 "bonus_payment_share": 42 / 1950, "services_share": 240 / 1950})


def test_summary_january_to_may(spark):
    got = _row(kpis.kpi_summary(_bookings(spark), _services(spark), Period(D(2024, 1, 1), D(2024, 5, 31))))
    _check(got, {"revenue": 950, "bookings_count": 6, "avg_check": 190, "level2plus_share": 1 / 2,
                 "min_booking": -50, "max_booking": 400, "avg_stay_days": 2,
                 "bonus_payment_share": 42 / 950, "services_share": 240 / 950})


def test_summary_of_an_empty_month_is_zeros(spark):
    got = _row(kpis.kpi_summary(_bookings(spark), _services(spark), Period(D(2024, 2, 1), D(2024, 2, 29))))
    assert all(v == 0 for v in got.values())


def test_summary_by_arrival_day(spark):
    got = _row(kpis.kpi_summary(_bookings(spark), _services(spark), Period(D(2024, 1, 1), D(2024, 1, 31)),
                                DateField.checkin))
    _check(got, {"revenue": 1300, "bookings_count": 2, "avg_check": 650, "level2plus_share": 0,
                 "min_booking": 300, "max_booking": 1000, "avg_stay_days": 4,
                 "bonus_payment_share": 0, "services_share": 100 / 1300})


def test_reversed_bounds_are_swapped_or_rejected(spark):
    b, s = _bookings(spark), _services(spark)
    fwd = _row(kpis.kpi_summary(b, s, Period(D(2024, 1, 1), D(2024, 5, 31))))
    rev = _row(kpis.kpi_summary(b, s, Period(D(2024, 5, 31), D(2024, 1, 1))))
    assert fwd == rev
    with pytest.raises(ValueError):
        kpis.kpi_summary(b, s, Period(D(2024, 5, 31), D(2024, 1, 1)), strict=True)


def _monthly(spark, as_of, bookings=None):
    first, last = month_window("this_year", as_of)
    return kpis.monthly_kpis(spark, bookings or _bookings(spark), _services(spark), first, last)


def test_monthly_points(spark):
    series = kpis.metric_series(_monthly(spark, D(2024, 5, 15)))
    got = {(r["month"], r["metric"]): r["value"] for r in series.collect()}
    expected = {
        D(2024, 1, 1): [400, 3, 200, 2 / 3, 100, 300, 3, 15 / 400, 100 / 400],
        D(2024, 2, 1): [0] * 9,
        D(2024, 3, 1): [600, 2, 300, 1 / 2, 200, 400, 1 / 2, 20 / 600, 60 / 600],
        D(2024, 4, 1): [-50, 1, -50, 0, -50, -50, 3, -7 / 50, -30 / 50],
        D(2024, 5, 1): [0] * 9,
    }
    names = ["revenue", "bookings_count", "avg_check", "level2plus_share", "min_booking", "max_booking",
             "avg_stay_days", "bonus_payment_share", "services_share"]
    assert len(got) == 45
    for month, values in expected.items():
        for name, v in zip(names, values):
            assert got[(month, name)] == pytest.approx(v, abs=1e-12), (month, name)


def test_period_fold_differs_from_summary(spark):
    agg = {r["metric"]: r["value"] for r in kpis.period_aggregate(_monthly(spark, D(2024, 5, 15))).collect()}
    _check(agg, {"revenue": 950, "bookings_count": 6, "avg_check": 950 / 6, "level2plus_share": 1 / 2,
                 "min_booking": -50, "max_booking": 400, "avg_stay_days": 13 / 6,
                 "bonus_payment_share": 35 / 1000, "services_share": 160 / 1000})


def test_empty_months_do_not_feed_extremes(spark):
    agg = {r["metric"]: r["value"] for r in kpis.period_aggregate(_monthly(spark, D(2024, 3, 15))).collect()}
    assert agg["min_booking"] == 100
    extra = [(T(2024, 2, 10, 12, 0), D(2024, 2, 8), None, None, None)]
    agg = {r["metric"]: r["value"] for r in
           kpis.period_aggregate(_monthly(spark, D(2024, 3, 15), _bookings(spark, extra))).collect()}
    assert agg["min_booking"] == 0


def test_month_window_includes_days_after_as_of(spark):
    rows = {r["month"]: r["bookings_count"] for r in _monthly(spark, D(2024, 3, 2)).collect()}
    assert rows[D(2024, 3, 1)] == 2


def test_series_with_total_orders_newest_first(spark):
    monthly = _monthly(spark, D(2024, 5, 15))
    table = kpis.series_with_total(kpis.metric_series(monthly), kpis.period_aggregate(monthly))
    rev = sorted((r["position"], r["month"], r["value"], r["is_total"])
                 for r in table.where("metric = 'revenue'").collect())
    assert [r[1] for r in rev] == [D(2024, 5, 1), D(2024, 4, 1), D(2024, 3, 1), D(2024, 2, 1), D(2024, 1, 1), None]
    assert rev[-1] == (6, None, 950, True)


def test_ranking_keeps_raw_categories_apart(spark):
    rows = services.service_ranking(_services(spark), Period(D(2024, 1, 1), D(2024, 1, 31))).collect()
    items = [(r["rank"], r["service_type"], r["total_amount"], r["share"]) for r in rows if not r["is_summary"]]
    assert items == [
        (1, "Bar", 40, 0.4),
        (2, "Spa", 40, 0.4),
        (3, "Без категории", 15, 0.15),
        (4, "Без категории", 3, 0.03),
        (5, "Spa", 2, 0.02),
    ]
    summary = [r for r in rows if r["is_summary"]]
    assert [(r["total_items"], r["overall_amount"]) for r in summary] == [(5, 100)]
    assert all(r["total_items"] == 5 and r["overall_amount"] == 100 for r in rows)


def test_ranking_pages(spark):
    period = Period(D(2024, 1, 1), D(2024, 1, 31))
    page2 = services.service_ranking(_services(spark), period, page=2, page_size=2).collect()
    assert sorted(r["rank"] for r in page2 if not r["is_summary"]) == [3, 4]
    far = services.service_ranking(_services(spark), period, page=9, page_size=2).collect()
    assert [(r["is_summary"], r["total_items"], r["overall_amount"]) for r in far] == [(True, 5, 100)]
    with pytest.raises(ValueError):
        services.service_ranking(_services(spark), period, page=0)
    with pytest.raises(ValueError):
        services.service_ranking(_services(spark), period, page_size=201)


def test_ranking_of_nothing_is_a_totals_row(spark):
    rows = services.service_ranking(_services(spark), Period(D(2030, 1, 1), D(2030, 1, 31))).collect()
    assert [(r["is_summary"], r["total_items"], r["overall_amount"]) for r in rows] == [(True, 0, 0)]


def _series(spark, name):
    rows = services.service_series(spark, _services(spark), name, D(2024, 1, 1), D(2024, 5, 1)).collect()
    return [r["value"] for r in sorted(rows, key=lambda r: r["month"])], {r["aggregate"] for r in rows}


def test_service_series(spark):
    assert _series(spark, "Spa") == ([40, 50, 60, 0, 0], {150})
    assert _series(spark, " Spa ") == ([40, 50, 60, 0, 0], {150})
    assert _series(spark, "Без категории") == ([15, 0, 0, 0, 0], {15})
    assert _series(spark, "spa") == ([0, 0, 0, 0, 0], {0})
    with pytest.raises(ValueError):
        _series(spark, "   ")


def test_strict_bounds_reject_dates_after_this_month():
    assert Period(D(2024, 1, 1), D(2024, 5, 31)).normalized(strict=True, as_of=D(2024, 5, 15))
    with pytest.raises(ValueError):
        Period(D(2024, 1, 1), D(2024, 6, 1)).normalized(strict=True, as_of=D(2024, 5, 15))
    assert Period(D(2024, 6, 1), D(2024, 1, 1)).normalized(as_of=D(2024, 5, 15)) == Period(D(2024, 1, 1), D(2024, 6, 1))
