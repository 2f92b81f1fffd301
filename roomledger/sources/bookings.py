"""The booking fact table: typed guests rows with derived stay, repeat flag and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.functions.columns import REPEAT_TIERS, is_repeat_guest, month_start, stay_days
from roomledger.sources.schemas import GUESTS

BOOKING_FACTS = T.StructType(
    GUESTS.fields
    + [
        T.StructField("stay_days", T.IntegerType()),
        T.StructField("repeat_guest", T.BooleanType()),
        T.StructField("checkout_month", T.DateType()),
    ]
)


def booking_facts(guests: DataFrame, tiers: tuple[str, ...] = REPEAT_TIERS) -> DataFrame:
    """Every guests row unchanged, plus stay length, repeat flag and check-out month."""
    return guests.select(
        *[F.col(f.name) for f in GUESTS.fields],
        stay_days(F.col("created_at"), F.col("checkin_date")).cast("int").alias("stay_days"),
        is_repeat_guest(F.col("loyalty_level"), tiers).alias("repeat_guest"),
        month_start(F.col("created_at")).alias("checkout_month"),
    )


def write_booking_facts(facts: DataFrame, path: str) -> None:
    """Write a new fact table partitioned by check-out month (NULL months get their own).

    An existing table at ``path`` is an error, never replaced.
    """
    facts.write.mode("errorifexists").partitionBy("checkout_month").parquet(path)


def read_booking_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table back with its declared schema."""
    return spark.read.schema(BOOKING_FACTS).parquet(path).select(*BOOKING_FACTS.fieldNames())
