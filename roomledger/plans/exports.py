"""Report exports: the dashboard's JSON documents written as JSON-lines folders.

Each job takes ``(spark, data_dir)``, writes its documents into a fresh folder under the
session's work folder and returns the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators import kpis
from roomledger.operators.periods import DateField, MonthWindow
from roomledger.plans import reports
from roomledger.sources import export
from roomledger.sources.readers import new_output_dir


def report_json_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI summary of the first half of 2025 as the dashboard's document."""
    docs = export.kpi_document(reports.kpi_summary(spark, data_dir), reports.FIRST_HALF_2025, DateField.created)
    return export.write_documents(docs, new_output_dir(spark, "report_json_kpi"))


def report_json_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ranking page (50 categories) of the first half of 2025 as a document."""
    ranking = reports.service_ranking(spark, data_dir)
    docs = export.ranking_document(ranking, reports.FIRST_HALF_2025, 1, 50)
    return export.write_documents(docs, new_output_dir(spark, "report_json_services"))


def monthly_report_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = reports.monthly_kpis_this_year(spark, data_dir)
    return export.monthly_documents(
        kpis.metric_series(monthly), kpis.period_aggregate(monthly), MonthWindow.this_year.value, DateField.created
    )


def write_monthly_reports(spark: SparkSession, data_dir: str) -> str:
    """Write the nine monthly documents; returns the folder."""
    path = new_output_dir(spark, "report_json_monthly")
    export.write_documents(monthly_report_documents(spark, data_dir), path)
    return path


def report_json_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each KPI's monthly series and period aggregate as one document per ``metric``."""
    docs = monthly_report_documents(spark, data_dir)
    written = export.write_documents(docs, new_output_dir(spark, "report_json_monthly"))
    return written.select(F.get_json_object("report", "$.metric").alias("metric"), "report")


def report_json_service_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spa series of this year as the dashboard's document."""
    docs = export.service_series_document(reports.service_series(spark, data_dir), MonthWindow.this_year.value)
    return export.write_documents(docs, new_output_dir(spark, "report_json_service_series"))


def report_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly documents, read them back and flatten the points to long rows."""
    return export.read_monthly_documents(spark, write_monthly_reports(spark, data_dir))
