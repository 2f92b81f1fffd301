"""The dashboard's nightly refresh, its publishing in one step, and answers for many month windows at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roomledger.operators import kpis
from roomledger.operators.periods import DateField, MonthWindow, month_window
from roomledger.operators.service_lines import service_facts
from roomledger.plans import refresh, reports
from roomledger.sources import conform, releases
from roomledger.sources.readers import read_table
from tests.helpers import same_rows


def _one_window(spark, bookings, services, window, field, as_of):
    """The series and totals of one window, each computed from the facts by itself."""
    monthly = kpis.monthly_kpis(spark, bookings, services, *month_window(window, as_of), field)
    series = [(r["metric"], r["month"], False, r["value"]) for r in kpis.metric_series(monthly).collect()]
    return series + [(r["metric"], None, True, r["value"]) for r in kpis.period_aggregate(monthly).collect()]


def test_answers_equal_those_from_raw_tables(spark, odd):
    answers = refresh.dashboard_refresh(spark, odd).collect()
    dump = conform.conform_guest_dump(read_table(spark, odd, "guest_dump"))
    columns = ["created_at", "checkin_date", "total_amount", "loyalty_level", "bonus_spent"]
    bookings = read_table(spark, odd, "guests").select(columns).unionByName(dump.select(columns))
    services = service_facts(read_table(spark, odd, "service_lines"))
    assert len(answers) == 2 * 9 * (10 + 12 + 2)
    for window in MonthWindow:
        for field in DateField:
            got = [(r["metric"], r["month"], r["is_total"], r["value"]) for r in answers if (r["range"], r["date_field"]) == (window.value, field.value)]
            assert not same_rows(got, _one_window(spark, bookings, services, window, field, refresh.AS_OF))


@pytest.mark.parametrize("stop_at", ["bookings", "rejected_values", "daily_services", "monthly_answers", "publish"])
def test_a_stopped_refresh_shows_nothing_and_can_run_again(spark, odd, scratch, monkeypatch, stop_at):
    write, publish = releases.TableSet.write, releases.publish
    old = releases.draft(scratch)
    old.write("monthly_answers", spark.range(1))
    publish(spark, scratch, old)

    def stopping(tables, name, df):
        if name == stop_at:
            raise KeyboardInterrupt
        return write(tables, name, df.limit(5))

    def not_published(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(releases.TableSet, "write", stopping)
        patched.setattr(releases, "publish", not_published)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_dashboard(spark, odd, scratch)
    assert releases.published(spark, scratch) == old
    if stop_at == "publish":
        tables = refresh.refresh_dashboard(spark, odd, scratch)
        assert releases.published(spark, scratch) == tables
        assert tables.read(spark, "bookings").count() == read_table(spark, odd, "guests").count() + read_table(spark, odd, "guest_dump").count()
        assert tables.read(spark, "rejected_values").count() == conform.conform_rejects(read_table(spark, odd, "guest_dump")).count()


def test_logged_monthly_requests(spark, sf001):
    answers = reports.kpi_for_logged_monthly_requests(spark, sf001).cache()
    audit = reports.request_answers.audit_requests(read_table(spark, sf001, "hits")).where("valid AND route = '/api/metrics/monthly'")
    assert answers.select("event_id").distinct().count() == audit.count() > 0
    assert answers.groupBy("event_id", "month").count().where("count > 1").isEmpty()
    bookings, services = reports.load_bookings(spark, sf001), reports.load_services(spark, sf001)
    hits = read_table(spark, sf001, "hits").select("event_id", F.to_date("ts").alias("day"))
    one_each = answers.join(hits, "event_id").groupBy("range", "date_field").agg(F.min(F.struct("event_id", "day", "metric")).alias("r")).collect()
    assert one_each
    for window, field, (event_id, day, metric) in one_each:
        got = answers.where(F.col("event_id") == event_id).select("metric", "month", F.lit(False), "value").collect()
        total = {r["aggregate"] for r in answers.where(F.col("event_id") == event_id).collect()}
        expected = [r for r in _one_window(spark, bookings, services, window, field, day) if r[0] == metric]
        assert not same_rows([*map(tuple, got), (metric, None, True, total.pop())], expected) and not total


def test_answers_of_made_up_requests(spark):
    # Made-up bookings and requests; each value is worked out by hand.
    day = dt.datetime(2025, 2, 3, 12)
    bookings = spark.createDataFrame(
        [(day, dt.date(2025, 1, 31), "100", "2 СЕЗОНА", "10"), (dt.datetime(2025, 1, 5), dt.date(2025, 1, 1), "50", None, None)],
        "created_at timestamp_ntz, checkin_date date, total_amount string, loyalty_level string, bonus_spent string",
    )
    services = spark.createDataFrame([(dt.date(2025, 2, 1), "30")], "consumption_date date, total_amount string")
    queries = ["metric=revenue", "metric=revenue&date_field=checkin", "metric=services_share&range=last_12_months", "metric=none"]
    hits = spark.createDataFrame(
        [(k, "/api/metrics/monthly", q, dt.datetime(2025, 2, 28, tzinfo=dt.timezone.utc)) for k, q in enumerate(queries)],
        "event_id long, route string, query string, ts timestamp",
    )
    found = reports.request_answers.monthly_answers_for_requests(hits, kpis.measures_by_month(bookings, services)).collect()
    values = {}
    for r in sorted(found, key=lambda r: (r["event_id"], r["month"])):
        values.setdefault(r["event_id"], []).append((r["value"], r["aggregate"]))
    assert values[0] == [(50.0, 150.0), (100.0, 150.0)]
    assert values[1] == [(150.0, 150.0), (0.0, 150.0)]
    assert values[2] == [(0.0, 0.2)] * 11 + [(0.3, 0.2)]
    assert set(values) == {0, 1, 2}
