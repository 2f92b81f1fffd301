"""Current versions of service lines, and the stored daily table that reports read."""

import datetime as dt

from roomledger.operators.periods import Period
from roomledger.operators.service_lines import current_service_facts, service_facts
from roomledger.plans import reports
from roomledger.sources.readers import read_table
from roomledger.sources.schemas import SERVICE_LINES

MARCH = Period(dt.date(2025, 3, 1), dt.date(2025, 3, 31))


def test_corrections_into_and_out_of_a_period(spark):
    # Made-up lines: 1 stays in March, 2 is corrected into it, 3 out of it, 4 never was in it.
    rows = [
        (1, "2025-03-31 23:59:59", "10.00", "2025-04-01 00:00:00"),
        (2, "2025-04-01 00:00:00", "20.00", "2025-04-01 01:00:00"),
        (2, "2025-03-31 12:00:00", "21.00", "2025-04-02 00:00:00"),
        (3, "2025-03-01 00:00:00", "30.00", "2025-03-01 01:00:00"),
        (3, "2025-02-28 00:00:00", "30.00", "2025-03-02 00:00:00"),
        (4, "2025-02-01 00:00:00", "40.00", "2025-02-01 01:00:00"),
        (5, None, "50.00", "2025-03-01 01:00:00"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, consumed_at string, total_amount string, loaded_at string").selectExpr(
        "line_id",
        "CAST(consumed_at AS timestamp_ntz) AS consumed_at",
        "'Spa' AS service_type",
        "CAST(total_amount AS decimal(18,2)) AS total_amount",
        "CAST(loaded_at AS timestamp_ntz) AS loaded_at",
    )
    current = current_service_facts(lines).where("consumption_date BETWEEN '2025-03-01' AND '2025-03-31'")
    assert sorted(float(r.total_amount) for r in current.collect()) == [10.0, 21.0]


def test_reports_read_the_period_of_the_stored_daily_table(spark, sf001):
    plan = reports.summary_job(spark, sf001, MARCH)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert any("GreaterThanOrEqual(consumption_date," in scan for scan in scans), plan
    assert "loaded_at" not in plan


def test_the_daily_table_follows_its_lines(spark, odd, scratch):
    lines = read_table(spark, odd, "service_lines")
    path = f"{scratch}/service_lines.parquet"
    for part in (lines.where("line_id % 2 = 0"), lines.where("line_id % 2 = 1")):
        part.write.mode("append").parquet(path)
        expected = service_facts(spark.read.schema(SERVICE_LINES).parquet(path))
        for _ in range(2):
            found = reports.load_services(spark, scratch)
            assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
