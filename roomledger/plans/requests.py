"""Jobs over the dashboard's request log: clients, rule parsing, throttling, auditing.

Each job takes ``(spark, data_dir)`` and reads ``hits`` (and ``limit_rules``) with their
declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.functions.requests import client_key
from roomledger.operators import limits as lim
from roomledger.operators import request_audit
from roomledger.operators.throttle import throttle
from roomledger.operators.throttle_pieces import throttle_in_pieces
from roomledger.sources.readers import new_output_dir, read_table


def hits_with_clients(spark: SparkSession, data_dir: str, table: str = "hits") -> DataFrame:
    hits = read_table(spark, data_dir, table)
    return hits.withColumn("client", client_key(F.col("forwarded_for"), F.col("peer_host")))


def client_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client of every logged request."""
    return hits_with_clients(spark, data_dir).select("event_id", "client")


def parse_limit_rules(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Parse the rule table; malformed rules go to a quarantine table.

    The quarantine folder defaults to a fresh folder under the session's work folder.
    """
    rules = read_table(spark, data_dir, "limit_rules")
    parsed = lim.parse_limit_rules(rules)
    target = quarantine_dir or new_output_dir(spark, "limit_rules_rejected")
    invalid = rules.join(parsed.where(~F.col("valid")).select("rule_id"), "rule_id", "left_semi")
    invalid.write.mode("errorifexists").parquet(target)
    return parsed


def configured_limits(spark: SparkSession, data_dir: str) -> list[lim.Limit]:
    """Valid rules of the rule table; invalid ones are skipped."""
    return lim.valid_limits(lim.parse_limit_rules(read_table(spark, data_dir, "limit_rules")))


def throttle_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request replayed through the configured rules."""
    return throttle(hits_with_clients(spark, data_dir), configured_limits(spark, data_dir))


def throttle_default_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request replayed through the built-in limits."""
    return throttle(hits_with_clients(spark, data_dir), lim.BUILT_IN_LIMITS).select(
        "event_id", "client", "admitted", "retry_after_s"
    )


def throttle_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request replayed through one limit of 3 per day per client."""
    daily = [lim.Limit(lim.DEFAULT_SCOPE, 3, 86400)]
    return throttle(hits_with_clients(spark, data_dir), daily).select(
        "event_id", "client", "admitted", "retry_after_s"
    )


def throttle_rejections_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and rejections per client and UTC day under the built-in limits."""
    stamped = throttle(hits_with_clients(spark, data_dir), lim.BUILT_IN_LIMITS, with_time=True)
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    rejected = ~F.col("admitted")
    return stamped.groupBy("client", day.alias("ts_day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(rejected).alias("rejected"),
        F.min(F.when(rejected, F.col("ts"))).alias("first_rejected_at"),
        F.max("retry_after_s").alias("max_retry_after_s"),
    )


def throttle_hot_client_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gateway's log, in which one client sends a third of all requests, replayed through the configured rules.

    The number of pieces that busy clients were divided into, and the largest, are written to the log.
    """
    hits = hits_with_clients(spark, data_dir, "gateway_hits")
    return throttle_in_pieces(hits, configured_limits(spark, data_dir)).decisions


def report_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter problems of every logged report request."""
    return request_audit.audit_requests(read_table(spark, data_dir, "hits"))
