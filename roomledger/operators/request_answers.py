"""What the dashboard answered to logged monthly requests, computed again from today's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.requests import params
from roomledger.operators.kpis import answers_for_windows
from roomledger.operators.periods import DateField, MonthWindow
from roomledger.operators.request_audit import audit_requests

MONTHLY_ROUTE = "/api/metrics/monthly"


def monthly_answers_for_requests(hits: DataFrame, measures: DataFrame) -> DataFrame:
    """One row per valid monthly request and month of its window, with the window's value on each.

    ``measures`` are base measures by date field and month. Requests with equal parameters in one month share an
    answer: each is computed once and joined to its requests.
    """
    monthly = hits.where(F.col("route") == MONTHLY_ROUTE)
    valid = audit_requests(monthly).where("valid").select("event_id")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86_400).cast("int"))
    dated = monthly.withColumn("as_of_month", F.trunc(day, "month"))
    asked = params(dated, "query", ("metric", "range", "date_field"), ("event_id", "as_of_month")).select(
        "event_id",
        "as_of_month",
        "metric",
        F.coalesce("range", F.lit(MonthWindow.this_year.value)).alias("range"),
        F.coalesce("date_field", F.lit(DateField.created.value)).alias("date_field"),
    )
    asked = asked.join(valid, "event_id", "left_semi")
    keys = ["range", "date_field", "as_of_month"]
    answers = answers_for_windows(measures, asked.select(*keys).distinct())
    # Four windows for each month of the log, so few rows whatever its traffic.
    return asked.join(F.broadcast(answers), [*keys, "metric"]).select(
        "event_id", "metric", "range", "date_field", "month", "value", "aggregate"
    )
