"""Service reports: the paged ranking of categories and monthly category series.

Input ``services`` has ``consumption_date`` (date), ``service_type`` and
``total_amount``: current service lines projected to these columns, or the daily
rollup. Categories are grouped and ranked on the raw text (NULL taken as the default
label) and only cleaned for display, so ``'Spa'`` and ``' Spa '`` stay two rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.functions.columns import (
    DEFAULT_CATEGORY,
    category_key,
    category_label,
    month_start,
    share,
)
from roomledger.operators.periods import Period, in_period, month_spine, window_period
from roomledger.operators.ranking import ranked

MAX_PAGE_SIZE = 200


def check_page(page: int, page_size: int) -> None:
    """Reject a page below 1 or a page size outside 1..200."""
    if page < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be 1..{MAX_PAGE_SIZE}, got {page_size}")


def category_totals(services: DataFrame, default: str = DEFAULT_CATEGORY) -> DataFrame:
    """Revenue per raw category (``_key``); NULL amounts add 0."""
    return services.groupBy(category_key(F.col("service_type"), default).alias("_key")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("_total")
    )


def _order() -> list[Column]:
    """Revenue descending, ties by raw text in code-point order."""
    return [F.col("_total").desc(), F.col("_key").asc()]


def service_ranking(
    services: DataFrame,
    period: Period = Period(),
    page: int = 1,
    page_size: int = 50,
    default: str = DEFAULT_CATEGORY,
    strict: bool = False,
) -> DataFrame:
    """One page of categories ranked by revenue, then a totals row.

    ``rank`` orders by revenue descending, ties by raw text in code-point order. Shares
    are of the grand total of all categories, which stands on every row with the
    number of categories. The totals row (``is_summary``) is present even for an empty
    period or a page past the end. Only the categories up to the end of the page are brought together.
    """
    check_page(page, page_size)
    period = period.normalized(strict)
    offset = (page - 1) * page_size
    chosen = services.where(in_period(F.col("consumption_date"), period, timestamp=False))
    totals = category_totals(chosen, default)
    overall = totals.agg(F.count("*").alias("total_items"), F.sum("_total").alias("_overall"))
    first = totals.orderBy(*_order()).limit(offset + page_size)
    numbered = first.withColumn("rank", F.row_number().over(Window.orderBy(*_order())).cast("long"))
    # The overall totals are a single row.
    rows = numbered.where(F.col("rank") > offset).join(F.broadcast(overall)).select(
        "rank",
        category_label(F.col("_key"), default).alias("service_type"),
        F.col("_total").cast("double").alias("total_amount"),
        share(F.col("_total"), F.col("_overall")).alias("share"),
        "total_items",
        F.col("_overall").cast("double").alias("overall_amount"),
        F.lit(False).alias("is_summary"),
    )
    summary = totals.agg(
        F.count(F.lit(1)).cast("long").alias("total_items"),
        F.coalesce(F.sum("_total"), F.lit(0)).cast("double").alias("overall_amount"),
    ).select(
        F.lit(None).cast("long").alias("rank"),
        F.lit(None).cast("string").alias("service_type"),
        F.lit(None).cast("double").alias("total_amount"),
        F.lit(None).cast("double").alias("share"),
        "total_items",
        "overall_amount",
        F.lit(True).alias("is_summary"),
    )
    return rows.unionByName(summary)


def service_ranking_full(services: DataFrame, period: Period = Period(), default: str = DEFAULT_CATEGORY) -> DataFrame:
    """Every category ranked, no paging and no totals row."""
    chosen = services.where(in_period(F.col("consumption_date"), period.normalized(), timestamp=False))
    return ranked(category_totals(chosen, default), _order(), "_total").select(
        "rank",
        category_label(F.col("_key"), default).alias("service_type"),
        F.col("_total").cast("double").alias("total_amount"),
        share(F.col("_total"), F.col("_overall")).alias("share"),
    )


def service_ranking_by_month(services: DataFrame, period: Period, default: str = DEFAULT_CATEGORY) -> DataFrame:
    """The full ranking computed separately for each month with lines in ``period``."""
    chosen = services.where(
        in_period(F.col("consumption_date"), period.normalized(), timestamp=False)
        & F.col("consumption_date").isNotNull()
    )
    totals = chosen.groupBy(
        month_start(F.col("consumption_date")).alias("month"),
        category_key(F.col("service_type"), default).alias("_key"),
    ).agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("_total"))
    return ranked(totals, _order(), "_total", by=("month",)).select(
        "month",
        "rank",
        category_label(F.col("_key"), default).alias("service_type"),
        F.col("_total").cast("double").alias("total_amount"),
        share(F.col("_total"), F.col("_overall")).alias("share"),
    )


def normalize_category_argument(service_type: str) -> str:
    """Strip a caller's category argument; a blank one is an error."""
    if service_type is None or not service_type.strip():
        raise ValueError("service_type must not be blank")
    return service_type.strip()


def service_series(
    spark: SparkSession,
    services: DataFrame,
    service_type: str,
    first_month: dt.date,
    last_month: dt.date,
    default: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """Monthly revenue of one category, every month present, with its window total.

    The argument is stripped; the column is not, so a line matches only when its text
    (NULL taken as the default label) equals the stripped argument exactly.
    """
    wanted = normalize_category_argument(service_type)
    period = window_period(first_month, last_month)
    matching = services.where(
        in_period(F.col("consumption_date"), period, timestamp=False)
        & (category_key(F.col("service_type"), default) == F.lit(wanted))
    ).select(month_start(F.col("consumption_date")).alias("month"), F.col("total_amount").cast("decimal(38,2)").alias("_v"))
    gaps = month_spine(spark, first_month, last_month).select("month", F.lit(None).cast("decimal(38,2)").alias("_v"))
    monthly = matching.unionByName(gaps).groupBy("month").agg(
        F.coalesce(F.sum("_v"), F.lit(0)).cast("double").alias("value")
    )
    return monthly.select(
        F.lit(wanted).alias("service_type"),
        "month",
        "value",
        F.sum("value").over(Window.partitionBy()).alias("aggregate"),
    )


def service_series_all_categories(
    services: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
    default: str = DEFAULT_CATEGORY,
) -> DataFrame:
    """The monthly series of every category with lines in the window, gaps filled.

    Each category's months are generated from its own row (``explode`` of a month
    sequence), so no join is needed; the per-category window holds its few months.
    """
    period = window_period(first_month, last_month)
    chosen = services.where(in_period(F.col("consumption_date"), period, timestamp=False)).select(
        category_key(F.col("service_type"), default).alias("service_type"),
        month_start(F.col("consumption_date")).alias("month"),
        F.col("total_amount").cast("decimal(38,2)").alias("_v"),
    )
    sums = chosen.groupBy("service_type", "month").agg(F.sum("_v").alias("_v"))
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    gaps = sums.select("service_type").distinct().select(
        "service_type", F.explode(months).alias("month"), F.lit(None).cast("decimal(38,2)").alias("_v")
    )
    monthly = sums.unionByName(gaps).groupBy("service_type", "month").agg(
        F.coalesce(F.sum("_v"), F.lit(0)).cast("double").alias("value")
    )
    return monthly.select(
        "service_type",
        "month",
        "value",
        F.sum("value").over(Window.partitionBy("service_type")).alias("aggregate"),
    )
