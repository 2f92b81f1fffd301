"""Current lines, the daily table and its refresh, batch and streaming."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roomledger.operators.service_lines import current_service_lines, daily_service_rollup
from roomledger.sources import service_store as store_mod
from roomledger.sources.schemas import SERVICE_LINES
from roomledger.sources.service_store import (
    ServiceStore,
    apply_lines,
    read_current_lines,
    read_daily_services,
)
from roomledger.streaming import service_rollup

T = dt.datetime
CUT = T(2025, 7, 1)


def _line(line_id, consumed, kind, amount, loaded, booking=1):
    return (line_id, booking, consumed, kind, 1, Decimal("1.00"), None if amount is None else Decimal(amount), loaded)


LINES = [
    _line(1, T(2025, 6, 1, 10), "Spa", "10", T(2025, 6, 1, 12)),
    _line(1, T(2025, 6, 1, 10), "Spa", "10", T(2025, 6, 1, 12)),  # re-delivery
    _line(2, T(2025, 6, 1, 11), "Bar", "5", T(2025, 6, 1, 12)),
    _line(2, T(2025, 6, 2, 11), "Bar", "7", T(2025, 7, 3)),  # correction moves it to another day
    _line(3, T(2025, 6, 3, 9), "Spa", "4", T(2025, 6, 3, 10)),
    _line(3, T(2025, 6, 3, 9), " Spa ", "0", T(2025, 7, 2)),  # voided and recategorised
    _line(4, T(2025, 6, 4, 9), "Bar", "3", T(2025, 6, 4, 10)),
    _line(4, T(2025, 6, 5, 9), "Bar", "3", T(2025, 7, 5)),  # day 2025-06-04 is left empty
    _line(5, None, None, None, T(2025, 6, 6)),
    _line(6, T(2025, 5, 1, 9), "Spa", "8", T(2025, 7, 9)),  # arrives months late
    _line(7, T(2025, 6, 1, 9), "Spa", "2", T(2025, 6, 20)),
    _line(7, T(2025, 6, 1, 9), "Spa", "9", T(2025, 6, 10)),  # an older version, stored first
]


def _lines(spark, rows=LINES):
    return spark.createDataFrame(rows, SERVICE_LINES)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _expected(spark):
    return _rows(daily_service_rollup(current_service_lines(_lines(spark))).select(
        "consumption_date", "service_type", "total_amount", "line_count"))


def _split(spark):
    lines = _lines(spark)
    return lines.where(F.col("loaded_at") < F.lit(CUT)), lines.where(F.col("loaded_at") >= F.lit(CUT))


def test_current_lines_keep_latest_version(spark):
    cur = {r["line_id"]: r for r in current_service_lines(_lines(spark)).collect()}
    assert cur[1]["versions"] == 1
    assert cur[2]["versions"] == 2 and cur[2]["total_amount"] == Decimal("7.00")
    assert cur[3]["service_type"] == " Spa " and cur[3]["total_amount"] == Decimal("0.00")
    assert cur[7]["total_amount"] == Decimal("2.00")


def test_refresh_equals_full_rollup(spark, scratch):
    store = ServiceStore(scratch)
    early, late = _split(spark)
    apply_lines(spark, early, store)
    days = {r["day"] for r in apply_lines(spark, late, store).collect()}
    assert {"2025-06-04", "2025-05-01"} <= days
    assert "none" not in days
    assert _rows(read_daily_services(spark, store)) == _expected(spark)
    before = _rows(read_current_lines(spark, store))
    apply_lines(spark, late, store)
    assert _rows(read_daily_services(spark, store)) == _expected(spark)
    assert _rows(read_current_lines(spark, store)) == before


@pytest.mark.parametrize("stop_at", range(4))
@pytest.mark.parametrize("halfway", [False, True])
def test_refresh_stopped_at_any_write_then_rerun(spark, scratch, monkeypatch, stop_at, halfway):
    store = ServiceStore(scratch)
    early, late = _split(spark)
    apply_lines(spark, early, store)
    before = _rows(read_daily_services(spark, store))
    write, commit, calls = store_mod._write, store_mod._commit, []

    def stopping(real):
        def run(df, *args, **kwargs):
            calls.append(real)
            if len(calls) > stop_at:
                if halfway and real is write:
                    real(df.limit(1), *args, **kwargs)
                raise RuntimeError("stopped")
            return real(df, *args, **kwargs)

        return run

    with monkeypatch.context() as patch:
        patch.setattr(store_mod, "_write", stopping(write))
        patch.setattr(store_mod, "_commit", stopping(commit))
        with pytest.raises(RuntimeError):
            apply_lines(spark, late, store)
    assert _rows(read_daily_services(spark, store)) == before
    apply_lines(spark, late, store)
    assert _rows(read_daily_services(spark, store)) == _expected(spark)


def test_current_lines_do_not_depend_on_arrival_order(spark, scratch):
    early, late = _split(spark)
    store = ServiceStore(scratch)
    apply_lines(spark, late, store)
    apply_lines(spark, early, store)  # older versions arrive last
    expected = current_service_lines(_lines(spark))
    assert _rows(read_current_lines(spark, store).select(*expected.columns)) == _rows(expected)


def test_stream_restart_does_not_double_count(spark, scratch):
    store = ServiceStore(f"{scratch}/store")
    feed = f"{scratch}/feed"
    early, late = _split(spark)
    early.write.parquet(feed, mode="append")
    q = service_rollup.start_rollup_stream(
        spark, service_rollup.read_line_stream(spark, feed), store, f"{scratch}/checkpoint"
    )
    q.awaitTermination()
    late.write.parquet(feed, mode="append")
    early.limit(3).write.parquet(feed, mode="append")  # a re-delivery of earlier rows
    q = service_rollup.start_rollup_stream(
        spark, service_rollup.read_line_stream(spark, feed), store, f"{scratch}/checkpoint"
    )
    q.awaitTermination()
    assert _rows(read_daily_services(spark, store)) == _expected(spark)


def test_changes_and_compaction(spark, scratch):
    store = ServiceStore(f"{scratch}/store")
    early, late = _split(spark)
    for batch in (early, late, late):
        apply_lines(spark, batch, store)
    changes = store_mod.read_changes(spark, store)
    assert changes.select("version").distinct().count() == 2  # applying a batch again changes nothing
    summed = changes.groupBy("consumption_date", "service_type").agg(F.sum("total_amount"), F.sum("line_count").alias("n")).where("n > 0")
    expected = [(day, kind, total or Decimal("0.00"), n) for day, kind, total, n in _expected(spark)]
    assert _rows(summed) == sorted(expected, key=repr)
    small = store_mod.compact(spark, store, f"{scratch}/small")
    assert _rows(read_daily_services(spark, small)) == _expected(spark)
    assert _rows(read_current_lines(spark, small)) == _rows(read_current_lines(spark, store))
    versions = [sum(name.startswith("version=") for name in os.listdir(s.path("daily_services"))) for s in (store, small)]
    assert versions == [2, 1]
    apply_lines(spark, _lines(spark, [_line(8, T(2025, 6, 1, 9), "Massage", None, T(2025, 8, 1))]), small)
    assert _rows(read_daily_services(spark, small)) == sorted([*_expected(spark), (dt.date(2025, 6, 1), "Massage", None, 1)], key=repr)


def test_a_read_skips_the_files_of_old_versions(spark, scratch):
    store = ServiceStore(scratch)
    for amount in range(3):
        apply_lines(spark, _lines(spark, [_line(1, T(2025, 6, 1, 10), "Spa", str(amount), T(2025, 7, 1 + amount))]), store)
    plan = read_daily_services(spark, store)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "daily_services" in line]
    assert scans and all("PartitionFilters: [isnotnull(version" in scan and "version#" in scan for scan in scans), plan
    assert [r["total_amount"] for r in read_daily_services(spark, store).collect()] == [Decimal("2.00")]
