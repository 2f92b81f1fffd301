"""The daily service table maintained continuously from the service line feed.

Each micro-batch of newly loaded line versions is applied with the same refresh as the
batch job (:func:`roomledger.sources.service_store.apply_lines`): the current-lines
table is the per-line state, the latest ``loaded_at`` wins, and only the days whose totals
change are written again. The refresh is idempotent, so a micro-batch
replayed after a restart changes nothing: progress lives in the stream checkpoint and
no line is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomledger.sources.schemas import SERVICE_LINES
from roomledger.sources.service_store import ServiceStore, apply_lines


def start_rollup_stream(
    spark: SparkSession,
    lines: DataFrame,
    store: ServiceStore,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start applying a stream of service lines to ``store``.

    ``lines`` is a streaming DataFrame with the service-line schema.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_lines(spark, batch, store)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Read a folder of service-line files as a stream, a few files per micro-batch."""
    return (
        spark.readStream.schema(SERVICE_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
