"""Streaming jobs replayed over the stored tables.

Each job takes ``(spark, data_dir)``, stages the input table as files ordered by its
arrival column (the feed), runs the streaming query until the feed is exhausted and
returns the resulting table.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.operators import limits as lim
from roomledger.plans.requests import hits_with_clients
from roomledger.sources.readers import new_output_dir, read_table
from roomledger.sources.service_store import ServiceStore, read_daily_services
from roomledger.streaming import service_rollup
from roomledger.streaming import throttle_stream as throttle_stream_job
from roomledger.streaming.staging import ordered_parts

# Number of successive parts of a feed that a replay stages (one micro-batch each).
FEED_CHUNKS = 6
# A request received more than this long after it happened is late.
LATENESS_SECONDS = 600


def service_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily service table from the line feed, in ``loaded_at`` order."""
    root = new_output_dir(spark, "service_rollup_stream")
    feed = f"{root}/feed"
    # The table does not depend on the order of the feed, so its files need none.
    read_table(spark, data_dir, "service_lines").repartition(FEED_CHUNKS).write.parquet(feed)
    store = ServiceStore(f"{root}/store")
    query = service_rollup.start_rollup_stream(
        spark, service_rollup.read_line_stream(spark, feed), store, f"{root}/checkpoint"
    )
    query.awaitTermination()
    return read_daily_services(spark, store)



def staged_hits(spark: SparkSession, data_dir: str, feed: str, lateness_seconds: int, max_window: int) -> Iterator[None]:
    """Stage the request log part by part in order of arrival, ended by a heartbeat row.

    Stops after each part, for the stream to read it. The heartbeat (no client, no event) is
    received late enough after the last request to move the watermark past every request, so the
    replay decides all of them.
    """
    hits = hits_with_clients(spark, data_dir).select("event_id", "client", "route", "ts", "received_at")
    for part in ordered_parts(hits, "received_at", FEED_CHUNKS):
        part.write.mode("append").parquet(feed)
        yield
    end = F.max("received_at") + F.make_interval(secs=F.lit(lateness_seconds + max_window + 5))
    heartbeat = hits.agg(end.alias("received_at")).select(
        F.lit(None).cast("long").alias("event_id"),
        F.lit(None).cast("string").alias("client"),
        F.lit(None).cast("string").alias("route"),
        F.col("received_at").alias("ts"),
        "received_at",
    )
    heartbeat.write.mode("append").parquet(feed)
    yield


def throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built-in limits over the request log read as a stream; late requests aside."""
    root = new_output_dir(spark, "throttle_stream")
    feed = f"{root}/feed"
    max_window = max(x.window_seconds for x in lim.BUILT_IN_LIMITS)
    for _ in staged_hits(spark, data_dir, feed, LATENESS_SECONDS, max_window):
        # Each start goes on from the checkpoint and takes the new part as one micro-batch.
        requests = spark.readStream.schema(spark.read.parquet(feed).schema).parquet(feed)
        decisions, late = throttle_stream_job.start_throttle_stream(
            requests, lim.BUILT_IN_LIMITS, LATENESS_SECONDS, f"{root}/decisions", f"{root}/late", f"{root}/checkpoint"
        )
        decisions.awaitTermination()
        late.awaitTermination()
    return spark.read.parquet(f"{root}/decisions").select("event_id", "client", "admitted", "retry_after_s")
