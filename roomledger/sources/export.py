"""JSON report documents: the nested responses the dashboard receives.

Documents are built with ``F.struct`` / ``F.to_json`` on the executors and written as
JSON-lines folders (one document per line). Arrays inside a document (ranking items,
monthly points) are collected from already-small report rows: at most one page of
categories or one point per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.operators.kpis import METRICS
from roomledger.operators.periods import DateField, Period

_JSON_OPTIONS = {"ignoreNullFields": "false"}

# Schema of a monthly-series document, for reading exported folders back.
MONTHLY_DOCUMENT = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("range", T.StringType()),
        T.StructField("date_field", T.StringType()),
        T.StructField(
            "points",
            T.ArrayType(T.StructType([T.StructField("month", T.StringType()), T.StructField("value", T.DoubleType())])),
        ),
        T.StructField("aggregate", T.DoubleType()),
    ]
)


def to_document(*fields: Column) -> Column:
    """A JSON object of the given named columns; NULL values are written as ``null``."""
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def _iso(day) -> Column:
    return F.lit(day.isoformat() if day is not None else None).cast("string")


def kpi_document(summary: DataFrame, period: Period, date_field: DateField | str = DateField.created) -> DataFrame:
    """The KPI summary response: the parameters used, then the nine KPIs."""
    field = DateField.parse(date_field)
    kpis = [F.col(m).cast("long").alias(m) if m == "bookings_count" else F.col(m) for m in METRICS]
    return summary.select(
        to_document(
            F.lit(field.column).alias("used_field"),
            F.lit(field.column).alias("used_reason"),
            _iso(period.date_from).alias("date_from"),
            _iso(period.date_to).alias("date_to"),
            *kpis,
        ).alias("report")
    )


def ranking_document(ranking: DataFrame, period: Period, page: int, page_size: int) -> DataFrame:
    """The service ranking response: items of the page in rank order, totals, paging."""
    item = F.struct("rank", "service_type", "total_amount", "share")
    agg = ranking.agg(
        F.sort_array(F.collect_list(F.when(~F.col("is_summary"), item))).alias("_items"),
        F.max(F.when(F.col("is_summary"), F.col("total_items"))).alias("_total_items"),
        F.max(F.when(F.col("is_summary"), F.col("overall_amount"))).alias("_overall"),
    )
    items = F.transform(
        "_items",
        lambda x: F.struct(
            x["service_type"].alias("service_type"), x["total_amount"].alias("total_amount"), x["share"].alias("share")
        ),
    )
    return agg.select(
        to_document(
            F.lit("consumption_date").alias("used_field"),
            F.lit("consumption_date").alias("used_reason"),
            _iso(period.date_from).alias("date_from"),
            _iso(period.date_to).alias("date_to"),
            F.col("_overall").alias("total_amount"),
            items.alias("items"),
            F.struct(
                F.lit(page).cast("long").alias("page"),
                F.lit(page_size).cast("long").alias("page_size"),
                F.col("_total_items").alias("total_items"),
            ).alias("pagination"),
        ).alias("report")
    )


def _points(series: DataFrame, keys: list[str]) -> DataFrame:
    point = F.struct(F.col("month"), F.col("value"))
    grouped = series.groupBy(*keys).agg(F.sort_array(F.collect_list(point)).alias("_p"))
    return grouped.select(
        *keys,
        F.transform(
            "_p", lambda p: F.struct(F.date_format(p["month"], "yyyy-MM-dd").alias("month"), p["value"].alias("value"))
        ).alias("points"),
    )


def monthly_documents(
    series: DataFrame, aggregate: DataFrame, window: str, date_field: DateField | str = DateField.created
) -> DataFrame:
    """One monthly-series response per metric: points by month and the period aggregate."""
    field = DateField.parse(date_field)
    docs = _points(series, ["metric"]).join(aggregate.withColumnRenamed("value", "aggregate"), "metric", "left")
    return docs.select(
        "metric",
        to_document(
            F.col("metric"),
            F.lit(window).alias("range"),
            F.lit(field.column).alias("date_field"),
            F.col("points"),
            F.col("aggregate"),
        ).alias("report"),
    )


def service_series_document(series: DataFrame, window: str) -> DataFrame:
    """The monthly service response: the stripped category, points and the window total."""
    docs = _points(series, ["service_type"]).join(
        series.groupBy("service_type").agg(F.sum("value").alias("aggregate")), "service_type"
    )
    return docs.select(
        to_document(
            F.col("service_type"), F.lit(window).alias("range"), F.col("points"), F.col("aggregate")
        ).alias("report")
    )


def write_documents(docs: DataFrame, path: str) -> DataFrame:
    """Write the ``report`` column as a new JSON-lines folder; returns what the folder holds.

    An existing folder is an error.
    """
    docs.select("report").write.mode("errorifexists").text(path)
    return docs.sparkSession.read.schema("report string").text(path)


def read_monthly_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read monthly documents back with their declared schema and flatten the points."""
    docs = spark.read.schema(MONTHLY_DOCUMENT).json(path)
    return docs.select("metric", F.explode("points").alias("p")).select(
        "metric", F.to_date(F.col("p.month"), "yyyy-MM-dd").alias("month"), F.col("p.value").alias("value")
    )
