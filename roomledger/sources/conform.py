"""Typing of the text export of bookings from the second property system.

Every value of the export is raw text. Values are stripped of surrounding white space;
a value that does not have the accepted shape, or names a day or time that does not
exist, becomes NULL (never 0) and is listed among the rejects for correction at the
source. A value is therefore either typed, missing, or rejected: never two of these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.columns import strip_text
from roomledger.sources.schemas import MONEY

# Accepted shapes: ISO day, optionally with a time and 1 to 6 fraction digits; money
# with an optional minus sign and at most two decimals.
TIMESTAMP_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
DATE_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY_SHAPE = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

TYPED_FIELDS = ("created_at", "checkin_date", "total_amount", "bonus_spent")


def _present(raw: Column) -> Column:
    """The stripped text, NULL when missing or empty."""
    return F.nullif(strip_text(raw), F.lit(""))


def typed_value(field: str, raw: Column) -> Column:
    """The typed value of one export field, NULL when missing or not parseable."""
    v = _present(raw)
    if field == "created_at":
        return F.when(v.rlike(TIMESTAMP_SHAPE), v.try_cast("timestamp_ntz"))
    if field == "checkin_date":
        return F.when(v.rlike(DATE_SHAPE), v.try_cast("date"))
    return F.when(v.rlike(MONEY_SHAPE), v.try_cast(MONEY))


def conform_guest_dump(dump: DataFrame) -> DataFrame:
    """One typed row per export row, repeated rows kept, in the booking schema."""
    return dump.select(
        "booking_ref",
        typed_value("created_at", F.col("created_at")).alias("created_at"),
        typed_value("checkin_date", F.col("checkin_date")).alias("checkin_date"),
        typed_value("total_amount", F.col("total_amount")).alias("total_amount"),
        F.col("loyalty_level"),
        typed_value("bonus_spent", F.col("bonus_spent")).alias("bonus_spent"),
        "source_file",
    )


def _rejected(field: str) -> Column:
    raw = F.col(field)
    bad = _present(raw).isNotNull() & typed_value(field, raw).isNull()
    return F.struct(F.lit(field).alias("field"), raw.alias("raw_value"), bad.alias("bad"))


def conform_rejects(dump: DataFrame) -> DataFrame:
    """Every present value that could not be typed: one row per row and field.

    One pass over the export: the four checks become an array that is filtered and
    exploded, so no field needs a scan of its own.
    """
    checks = F.filter(F.array(*[_rejected(f) for f in TYPED_FIELDS]), lambda x: x["bad"])
    return dump.select("booking_ref", "source_file", F.explode(checks).alias("_r")).select(
        "booking_ref", "source_file", F.col("_r.field").alias("field"), F.col("_r.raw_value").alias("raw_value")
    )


def has_reject(dump: DataFrame) -> Column:
    """True for an export row with at least one rejected value."""
    checks = [_present(F.col(f)).isNotNull() & typed_value(f, F.col(f)).isNull() for f in TYPED_FIELDS]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out
