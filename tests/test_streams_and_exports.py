"""The streaming throttle, the JSON exports and the many-range KPI job."""

import datetime as dt
import json

from roomledger.operators import kpi_ranges, kpis
from roomledger.operators.limits import BUILT_IN_LIMITS
from roomledger.operators.periods import DateField, Period
from roomledger.operators.throttle import throttle
from roomledger.plans import exports, reports
from roomledger.streaming import throttle_stream
from roomledger.streaming.staging import ordered_parts

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 5, 1, tzinfo=UTC)


def _requests(spark):
    rows = []
    for i in range(40):
        ts = BASE + dt.timedelta(seconds=i * 2)
        rows.append((i, "c1", "/api/auth/login", ts, ts + dt.timedelta(seconds=1)))
    for i in range(40, 160):
        ts = BASE + dt.timedelta(seconds=(i - 40) * 0.3)
        rows.append((i, "c2", "/api/metrics", ts, ts + dt.timedelta(seconds=30)))
    # Late: received more than ten minutes after they happened.
    rows.append((500, "c1", "/api/auth/login", BASE + dt.timedelta(seconds=5), BASE + dt.timedelta(minutes=30)))
    rows.append((501, "c2", "/api/metrics", BASE, BASE + dt.timedelta(hours=2)))
    return rows


SCHEMA = "event_id long, client string, route string, ts timestamp, received_at timestamp"


def _write_feed(spark, rows, path):
    rows = sorted(rows, key=lambda r: (r[4], r[0]))
    for start in range(0, len(rows), 50):
        spark.createDataFrame(rows[start:start + 50], SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _heartbeat(spark, path):
    end = BASE + dt.timedelta(days=1)
    spark.createDataFrame([(None, None, None, end, end)], SCHEMA).write.mode("append").parquet(path)


def _run(spark, feed, root):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed)
    q1, q2 = throttle_stream.start_throttle_stream(
        stream, BUILT_IN_LIMITS, 600, f"{root}/decisions", f"{root}/late", f"{root}/checkpoint"
    )
    q1.awaitTermination()
    q2.awaitTermination()


def test_stream_equals_batch_on_time_and_sets_late_aside(spark, scratch):
    rows = _requests(spark)
    feed = f"{scratch}/feed"
    _write_feed(spark, rows, feed)
    _heartbeat(spark, feed)
    _run(spark, feed, scratch)
    got = {r["event_id"]: tuple(r) for r in spark.read.parquet(f"{scratch}/decisions").collect()}
    on_time = spark.createDataFrame([r for r in rows if r[0] < 500], SCHEMA)
    expected = {r["event_id"]: tuple(r) for r in throttle(on_time, BUILT_IN_LIMITS).collect()}
    assert got == expected
    assert sorted(r["event_id"] for r in spark.read.parquet(f"{scratch}/late").collect()) == [500, 501]


def test_stream_restart_gives_the_same_result(spark, scratch):
    rows = sorted(_requests(spark), key=lambda r: (r[4], r[0]))
    feed = f"{scratch}/feed"
    _write_feed(spark, rows[:80], feed)
    _run(spark, feed, scratch)
    _write_feed(spark, rows[80:], feed)
    _heartbeat(spark, feed)
    _run(spark, feed, scratch)
    got = {r["event_id"]: tuple(r) for r in spark.read.parquet(f"{scratch}/decisions").collect()}
    on_time = spark.createDataFrame([r for r in rows if r[0] < 500], SCHEMA)
    expected = {r["event_id"]: tuple(r) for r in throttle(on_time, BUILT_IN_LIMITS).collect()}
    assert got == expected


def test_stream_keeps_state_for_groups_of_clients(spark, scratch):
    rows = [(i, f"c{i}", "/api/metrics", BASE, BASE) for i in range(900)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/feed")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/feed")
    query, late = throttle_stream.start_throttle_stream(
        stream, BUILT_IN_LIMITS, 600, f"{scratch}/decisions", f"{scratch}/late", f"{scratch}/checkpoint"
    )
    query.awaitTermination()
    late.awaitTermination()
    kept = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    assert 0 < kept <= throttle_stream.CLIENT_GROUPS


def test_parts_of_a_feed_follow_each_other_and_keep_their_partitions(spark):
    given = spark.range(1000).repartition(4).selectExpr("id", "IF(id = 7, NULL, id div 10) AS at")
    parts = list(ordered_parts(given, "at", 5))
    values = [[r["at"] for r in part.collect()] for part in parts]
    assert sum(map(len, values)) == 1000 and None in values[-1]
    ends = [(min(v), max(v)) for v in ([x for x in part if x is not None] for part in values)]
    assert len(ends) == 5 and all(a[1] < b[0] for a, b in zip(ends, ends[1:]))
    assert all(part.rdd.getNumPartitions() == 4 for part in parts)


def test_kpi_document_echoes_parameters(spark, sf001):
    doc = json.loads(exports.report_json_kpi(spark, sf001).first()["report"])
    row = reports.kpi_summary(spark, sf001).first().asDict()
    assert doc["used_field"] == doc["used_reason"] == "created_at"
    assert (doc["date_from"], doc["date_to"]) == ("2025-01-01", "2025-06-30")
    assert isinstance(doc["bookings_count"], int)
    for k, v in row.items():
        assert doc[k] == v


def test_services_document_lists_the_page(spark, sf001):
    doc = json.loads(exports.report_json_services(spark, sf001).first()["report"])
    rows = reports.service_ranking(spark, sf001).collect()
    page = sorted((r for r in rows if not r["is_summary"]), key=lambda r: r["rank"])
    assert [i["service_type"] for i in doc["items"]] == [r["service_type"] for r in page]
    assert [i["share"] for i in doc["items"]] == [r["share"] for r in page]
    assert doc["pagination"] == {"page": 1, "page_size": 50, "total_items": page[0]["total_items"]}
    assert doc["total_amount"] == page[0]["overall_amount"]


def test_service_series_document_keeps_text(spark, sf001):
    doc = json.loads(exports.report_json_service_series(spark, sf001).first()["report"])
    assert doc["service_type"] == "СПА" and doc["range"] == "this_year"
    series = sorted(reports.service_series(spark, sf001).collect(), key=lambda r: r["month"])
    assert [p["month"] for p in doc["points"]] == [r["month"].isoformat() for r in series]
    assert [p["value"] for p in doc["points"]] == [r["value"] for r in series]
    assert doc["aggregate"] == series[0]["aggregate"]


def test_monthly_documents(spark, sf001):
    docs = {r["metric"]: json.loads(r["report"]) for r in exports.report_json_monthly(spark, sf001).collect()}
    assert sorted(docs) == sorted(kpis.METRICS)
    agg = {r["metric"]: r["value"] for r in reports.period_aggregate(spark, sf001).collect()}
    for metric, doc in docs.items():
        assert doc["aggregate"] == agg[metric]
        assert len(doc["points"]) == 10 and doc["range"] == "this_year" and doc["date_field"] == "created_at"


def test_monthly_documents_keep_their_key(spark, sf001):
    docs = exports.report_json_monthly(spark, sf001)
    assert docs.columns == ["metric", "report"]
    assert all(json.loads(r["report"])["metric"] == r["metric"] for r in docs.collect())


def test_many_ranges_match_one_summary_each(spark, odd):
    b = reports.load_bookings(spark, odd)
    s = reports.load_services(spark, odd)
    D = dt.date
    cases = [
        (D(2024, 2, 10), D(2024, 2, 10), "created"),
        (D(2023, 1, 1), D(2024, 12, 31), "checkin"),
        (None, D(2023, 3, 5), "created"),
        (D(2025, 11, 20), None, "checkin"),
        (None, None, "created"),
        (None, None, "checkin"),
        (D(2030, 1, 1), D(2030, 2, 1), "created"),
        (D(1990, 1, 1), D(1990, 1, 2), "checkin"),
    ]
    ranges = spark.createDataFrame(cases, "date_from date, date_to date, date_field string")
    got = {(r[0], r[1], r[2]): r for r in kpi_ranges.kpis_for_ranges(ranges, b, s).collect()}
    for lo, hi, field in cases:
        one = kpis.kpi_summary(b, s, Period(lo, hi), DateField(field)).first()
        row = got[(lo, hi, field)]
        for k in one.asDict():
            assert abs(row[k] - one[k]) <= 1e-9 * (1 + abs(one[k])), (lo, hi, field, k)


def test_logged_requests_parameters(spark):
    # Made-up query strings.
    rows = [
        (1, "/api/metrics", "date_from=2025-03-01&date_to=2025-01-01"),
        (2, "/api/metrics", "date_field=checkin&date_field=created"),
        (3, "/api/metrics", "date_from="),
        (4, "/api/metrics", "date_to=2025-02-29"),
        (5, "/api/services", "date_from=2025-01-01"),
        (6, "/api/metrics", "date_from=2025%2D01%2D05&x=1"),
    ]
    hits = spark.createDataFrame(rows, "event_id long, route string, query string")
    got = {r["event_id"]: tuple(r)[1:] for r in kpi_ranges.logged_summary_requests(hits).collect()}
    D = dt.date
    assert got == {
        1: (D(2025, 1, 1), D(2025, 3, 1), "created"),
        2: (None, None, "created"),
        6: (D(2025, 1, 5), None, "created"),
    }


def test_reports_plan_stays_in_the_jvm_and_pushes_date_filters(spark, sf001):
    plan = reports.kpi_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
