"""Declared schemas of the input tables.

Reading with a declared schema keeps a job from silently accepting a file whose
columns changed type; :func:`roomledger.sources.readers.read_table` checks the file
against these before any row is read.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
# Sums of money widen to 28 digits, as Spark does for sums of decimal(18,2).
MONEY_SUM = T.DecimalType(28, 2)

GUESTS = T.StructType(
    [
        T.StructField("booking_id", T.LongType()),
        T.StructField("guest_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("checkin_date", T.DateType()),
        T.StructField("total_amount", MONEY),
        T.StructField("loyalty_level", T.StringType()),
        T.StructField("bonus_spent", MONEY),
    ]
)

GUEST_DUMP = T.StructType(
    [
        T.StructField("booking_ref", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("checkin_date", T.StringType()),
        T.StructField("total_amount", T.StringType()),
        T.StructField("loyalty_level", T.StringType()),
        T.StructField("bonus_spent", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

SERVICE_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("booking_id", T.LongType()),
        T.StructField("consumed_at", T.TimestampNTZType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("total_amount", MONEY),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

HITS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("forwarded_for", T.StringType()),
        T.StructField("peer_host", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

GATEWAY_HITS = T.StructType([HITS[name] for name in ("event_id", "ts", "route", "forwarded_for", "peer_host")])

LIMIT_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("scope", T.StringType()),
        T.StructField("limit_text", T.StringType()),
        T.StructField("rule_order", T.IntegerType()),
    ]
)

# Daily service revenue: one row per consumption day and raw category.
DAILY_SERVICES = T.StructType(
    [
        T.StructField("consumption_date", T.DateType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("total_amount", MONEY_SUM),
        T.StructField("line_count", T.LongType()),
    ]
)

TABLES = {
    "guests": GUESTS,
    "guest_dump": GUEST_DUMP,
    "service_lines": SERVICE_LINES,
    "hits": HITS,
    "gateway_hits": GATEWAY_HITS,
    "limit_rules": LIMIT_RULES,
}
