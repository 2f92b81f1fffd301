"""Current service lines and the daily service revenue rollup.

The landing table of service lines holds every delivered version of a line: a
re-delivery repeats a row exactly, a correction repeats the ``line_id`` with a later
``loaded_at``. Everything downstream reads the *current* version of each line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.columns import category_key

_LINE_COLUMNS = (
    "booking_id",
    "consumed_at",
    "service_type",
    "quantity",
    "unit_price",
    "total_amount",
    "loaded_at",
)


def current_service_lines(lines: DataFrame, with_versions: bool = True) -> DataFrame:
    """One row per ``line_id``: the version with the greatest ``loaded_at``.

    A later version wins even when its amount is NULL or 0. ``versions`` counts the
    distinct ``loaded_at`` values of the line. ``max_by`` is a partial aggregate, so each
    map task keeps one candidate per line before the shuffle on ``line_id``.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in _LINE_COLUMNS]), F.col("loaded_at")).alias("_v")
    aggs = [latest]
    if with_versions:
        aggs.append(F.count_distinct("loaded_at").alias("versions"))
    out = lines.groupBy("line_id").agg(*aggs)
    cols = [F.col("line_id")] + [F.col(f"_v.{c}").alias(c) for c in _LINE_COLUMNS]
    if with_versions:
        cols.append(F.col("versions"))
    return out.select(*cols)


def latest_columns(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``line_id`` and the given columns of each line's current version.

    Only ``line_id``, ``loaded_at`` and ``columns`` are scanned.
    """
    # Every column comes from the same row, since all are chosen by the same times. Numbers and times
    # kept apart, and not in a struct, are aggregated by hash, without sorting the versions first.
    latest = [F.max_by(c, "loaded_at").alias(c) for c in columns]
    return lines.select("line_id", "loaded_at", *columns).groupBy("line_id").agg(*latest)


def current_service_facts(lines: DataFrame) -> DataFrame:
    """Current lines reduced to the three columns the reports read.

    Only ``line_id``, ``loaded_at``, ``consumed_at``, ``service_type`` and
    ``total_amount`` are scanned.
    """
    latest = F.max_by(
        F.struct("consumed_at", "service_type", "total_amount"), F.col("loaded_at")
    ).alias("_v")
    return (
        lines.select("line_id", "loaded_at", "consumed_at", "service_type", "total_amount")
        .groupBy("line_id")
        .agg(latest)
        .select(
            F.to_date("_v.consumed_at").alias("consumption_date"),
            F.col("_v.service_type").alias("service_type"),
            F.col("_v.total_amount").alias("total_amount"),
        )
    )


def daily_service_rollup(current: DataFrame) -> DataFrame:
    """One row per consumption day and raw category of current lines.

    ``current`` has ``consumption_date`` (or ``consumed_at``), ``service_type`` and
    ``total_amount``. NULL days and NULL categories form groups of their own; the text
    is not trimmed or folded. ``total_amount`` is NULL when every amount of the group
    is NULL.
    """
    day = (
        F.col("consumption_date")
        if "consumption_date" in current.columns
        else F.to_date("consumed_at")
    )
    return current.groupBy(day.alias("consumption_date"), F.col("service_type")).agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
        F.count(F.lit(1)).alias("line_count"),
    )


def service_facts(lines: DataFrame) -> DataFrame:
    """Daily service revenue computed from raw service lines (current versions only)."""
    return daily_service_rollup(current_service_facts(lines))


def monthly_totals(daily: DataFrame) -> DataFrame:
    """Revenue and lines per month and category of a daily table; NULL counts as uncategorised."""
    month = F.trunc("consumption_date", "month").alias("month")
    return daily.groupBy(month, category_key(F.col("service_type")).alias("service_type")).agg(
        F.sum(F.coalesce("total_amount", F.lit(0))).cast("decimal(28,2)").alias("total_amount"),
        F.sum("line_count").alias("line_count"),
    )
