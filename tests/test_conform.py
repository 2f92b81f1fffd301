"""Typing of the text export: accepted shapes, rejected values and the three-way law."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from roomledger.sources import conform
from roomledger.sources.schemas import GUEST_DUMP

# Made-up export rows: every accepted shape and the usual bad values.
ROWS = [
    ("A", " 2024-02-29 ", "2024-02-28", "12500", "2 СЕЗОНА", "\t-1.5 ", "f1"),
    ("B", "2024-02-29T10:11:12.123456", "2024-02-30", "12 500,00", None, "nan", "f1"),
    ("C", "2024-03-01 10:00:00.5", "31.01.2024", "12,500.00", "", "inf", "f1"),
    ("D", "2024-02-30 10:00:00", " ", "1_000", "VIP", "1e3", "f1"),
    ("E", "", None, "-0.01", None, "7.", "f2"),
    ("F", "n/a", "NULL", "100.123", None, "  ", "f2"),
    ("F", "n/a", "NULL", "100.123", None, "  ", "f2"),
    ("G", "2024-01-01 24:00:00", "2024-1-01", "99999999999999999", None, "0", "f2"),
]


def test_typed_values(spark):
    dump = spark.createDataFrame(ROWS, GUEST_DUMP)
    got = {r["booking_ref"]: r for r in conform.conform_guest_dump(dump).collect()}
    assert conform.conform_guest_dump(dump).count() == len(ROWS)
    assert got["A"]["created_at"] == dt.datetime(2024, 2, 29)
    assert got["A"]["total_amount"] == Decimal("12500.00")
    assert got["A"]["bonus_spent"] == Decimal("-1.50")
    assert got["B"]["created_at"] == dt.datetime(2024, 2, 29, 10, 11, 12, 123456)
    assert got["B"]["checkin_date"] is None and got["B"]["total_amount"] is None and got["B"]["bonus_spent"] is None
    assert got["C"]["created_at"] == dt.datetime(2024, 3, 1, 10, 0, 0, 500000)
    assert got["C"]["loyalty_level"] == ""
    assert got["D"]["created_at"] is None and got["D"]["total_amount"] is None
    assert got["E"]["total_amount"] == Decimal("-0.01") and got["E"]["bonus_spent"] is None
    assert got["G"]["created_at"] is None and got["G"]["checkin_date"] is None
    assert got["G"]["total_amount"] is None and got["G"]["bonus_spent"] == Decimal("0.00")


def test_rejects_law(spark, odd):
    """Each value is typed, missing, or rejected: exactly one of the three."""
    dump = spark.read.parquet(f"{odd}/guest_dump.parquet").withColumn("_row", F.monotonically_increasing_id())
    typed = conform.conform_guest_dump(dump.drop("_row"))
    rejects = conform.conform_rejects(dump.drop("_row"))
    n_typed = {f: typed.where(F.col(f).isNotNull()).count() for f in conform.TYPED_FIELDS}
    n_missing = {
        f: dump.where(F.col(f).isNull() | (F.regexp_replace(F.col(f), r"(?U)^\s+|\s+$", "") == "")).count()
        for f in conform.TYPED_FIELDS
    }
    n_rejected = {f: rejects.where(F.col("field") == f).count() for f in conform.TYPED_FIELDS}
    total = dump.count()
    for f in conform.TYPED_FIELDS:
        assert n_typed[f] + n_missing[f] + n_rejected[f] == total, f


def test_rejects_keep_raw_text(spark):
    dump = spark.createDataFrame(ROWS, GUEST_DUMP)
    got = {(r["booking_ref"], r["field"]): r["raw_value"] for r in conform.conform_rejects(dump).collect()}
    assert ("A", "bonus_spent") not in got
    assert got[("B", "checkin_date")] == "2024-02-30"
    assert got[("C", "total_amount")] == "12,500.00"
    assert ("E", "created_at") not in got
    assert [k for k in got if k[0] == "F"].count(("F", "created_at")) == 1
    rows_f = conform.conform_rejects(dump).where("booking_ref = 'F' AND field = 'created_at'").count()
    assert rows_f == 2
