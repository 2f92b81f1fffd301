"""Stored service tables: current service lines and daily service revenue.

A batch of lines changes the stored tables by differences. The stored versions of its own lines are looked up by
``line_id``; what they added to their days is taken off, and what their new versions are worth is put on. Only the
days that change are written again, from their old totals and the difference, so no other line is read.

Every change is written as a new version beside the old ones. It becomes visible in one step, when a single
small file names the version and its days; readers take each day from the latest version named for it, and each
line from the latest that has it. A change that stops earlier leaves files that nobody reads, and running it
again gives the full result. Rows are sorted within a version, so a reader of few days or lines skips most files
and row groups. :func:`compact` copies what is current to a new store, after which the old one can go.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomledger.sources.readers import work_dir
from roomledger.sources.schemas import DAILY_SERVICES, MONEY_SUM, SERVICE_LINES

_STORED = [T.StructField("version", T.StringType()), T.StructField("day", T.StringType())]
#: ``load_times`` has the distinct ``loaded_at`` of all versions of a line that have arrived.
LINES = T.StructType(SERVICE_LINES.fields + [T.StructField("load_times", T.ArrayType(T.TimestampNTZType())), _STORED[0]])
#: ``amount_count`` has the lines with an amount: a day and category without any has no total.
DAILY = T.StructType(DAILY_SERVICES.fields + [T.StructField("amount_count", T.LongType()), *_STORED])
COMMITS = T.StructType(_STORED)


@dataclass(frozen=True)
class ServiceStore:
    """A folder with the stored tables."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


def _day(date: Column) -> Column:
    """The partition of a date; lines without a date have one of their own."""
    return F.coalesce(date.cast("string"), F.lit("none"))


def _read(spark: SparkSession, store: ServiceStore, table: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(store.path(table))
    except AnalysisException:
        # Nothing has been stored yet.
        return spark.createDataFrame([], schema)


def _latest(spark: SparkSession, store: ServiceStore) -> DataFrame:
    """The version that holds each day: one row a day."""
    return _read(spark, store, "commits", COMMITS).where("day IS NOT NULL").groupBy("day").agg(F.max("version").alias("version"))


def _versions(df: DataFrame, among: DataFrame) -> DataFrame:
    """Rows of ``df`` in the versions that ``among`` has; the files of others are not read.

    There are at most as many versions as days or batches, whatever the number of lines.
    """
    return df.where(F.col("version").isin([r["version"] for r in among.select("version").distinct().collect()]))


def _new_version(spark: SparkSession, store: ServiceStore) -> str:
    """A name that sorts after all committed versions and that no earlier attempt has used."""
    last = _read(spark, store, "commits", COMMITS).agg(F.max("version")).first()[0]
    return f"{int(last.split('-')[0]) + 1 if last else 1:012d}-{uuid.uuid4().hex}"


def _write(df: DataFrame, store: ServiceStore, table: str, version: str, *order: str) -> None:
    """Append a version, ranged and sorted by ``order``: a busy day spreads over several files."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("version", F.lit(version))
    ranged.write.partitionBy("version").mode("append").parquet(store.path(table))


def _commit(days: DataFrame, store: ServiceStore, version: str) -> None:
    """Make a version visible: one file with a row for it and one for each of its days, which appears as a whole."""
    named = days.union(days.sparkSession.createDataFrame([(None,)], "day string"))
    named.select(F.lit(version).alias("version"), "day").coalesce(1).write.mode("append").parquet(store.path("commits"))


def _merged(lines: DataFrame) -> DataFrame:
    """The latest version of each line with all its load times."""
    columns = SERVICE_LINES.fieldNames()
    latest = F.max_by(F.struct(*columns), "loaded_at").alias("line")
    times = F.array_sort(F.array_distinct(F.flatten(F.collect_list("load_times")))).alias("load_times")
    return lines.groupBy("line_id").agg(latest, times).select(*[F.col(f"line.{c}").alias(c) for c in columns], "load_times")


def _stored_lines(spark: SparkSession, store: ServiceStore, span: tuple | None = None) -> DataFrame:
    """The latest stored state of each line, of all or of those with ids in ``span``."""
    columns = [*SERVICE_LINES.fieldNames(), "load_times"]
    lines = _versions(_read(spark, store, "current_lines", LINES), _read(spark, store, "commits", COMMITS))
    if span is not None:
        lines = lines.where(F.col("line_id").between(*map(F.lit, span)))
    latest = lines.groupBy("line_id").agg(F.max_by(F.struct(*columns), "version").alias("line"))
    return latest.select(*[F.col(f"line.{c}").alias(c) for c in columns])


def _totals(rows: DataFrame) -> DataFrame:
    """Daily totals of rows that already have counts; groups left without lines and amounts go."""
    day = F.col("consumption_date")
    summed = rows.groupBy(day, "service_type").agg(
        F.sum(F.coalesce("total_amount", F.lit(0))).cast(MONEY_SUM).alias("total_amount"),
        F.sum("line_count").alias("line_count"),
        F.sum("amount_count").alias("amount_count"),
    )
    return summed.where("line_count <> 0 OR amount_count <> 0 OR total_amount <> 0").withColumn("day", _day(day))


def _worth(lines: DataFrame, sign: int) -> DataFrame:
    """What lines add to the daily table, or with a ``sign`` of -1 take off it."""
    return lines.select(
        F.to_date("consumed_at").alias("consumption_date"),
        "service_type",
        (F.col("total_amount") * sign).cast(MONEY_SUM).alias("total_amount"),
        F.lit(sign).cast("long").alias("line_count"),
        F.when(F.col("total_amount").isNotNull(), sign).otherwise(0).cast("long").alias("amount_count"),
    )


def read_current_lines(spark: SparkSession, store: ServiceStore) -> DataFrame:
    """Current version of every line stored so far, with its number of ``versions``."""
    return _stored_lines(spark, store).select(*SERVICE_LINES.fieldNames(), F.size("load_times").cast("long").alias("versions"))


def _stored_days(spark: SparkSession, store: ServiceStore, days: DataFrame | None = None) -> DataFrame:
    """The stored rows of each day, of all or of the given ones."""
    latest = _latest(spark, store)
    if days is not None:
        latest = latest.join(days, "day", "left_semi")
    return _versions(_read(spark, store, "daily_services", DAILY), latest).join(latest, ["version", "day"])


def read_daily_services(spark: SparkSession, store: ServiceStore) -> DataFrame:
    """The daily service table: one row per day and raw category."""
    total = F.when(F.col("amount_count") > 0, F.col("total_amount")).alias("total_amount")
    return _stored_days(spark, store).select("consumption_date", "service_type", total, "line_count")


def read_changes(spark: SparkSession, store: ServiceStore) -> DataFrame:
    """What each batch changed in the daily table, as signed amounts and counts, by ``version``.

    A copy of the table follows by adding the versions that it has not seen.
    """
    changes = _versions(_read(spark, store, "changes", DAILY), _read(spark, store, "commits", COMMITS))
    return changes.select("version", *DAILY_SERVICES.fieldNames())


def apply_lines(spark: SparkSession, lines: DataFrame, store: ServiceStore) -> DataFrame:
    """Bring loaded line versions into the tables; returns the ``day`` of each one rewritten.

    Creates the tables if there are none. Of each line the version with the latest ``loaded_at`` is
    kept, whether it is stored or arrives now, so applying the same lines again changes nothing.
    """
    work_dir(spark)
    columns = [*SERVICE_LINES.fieldNames(), "load_times"]
    incoming = _merged(lines.select(*SERVICE_LINES.fieldNames(), F.array("loaded_at").alias("load_times"))).checkpoint()
    span = incoming.agg(F.min("line_id"), F.max("line_id")).first()
    known = _stored_lines(spark, store, tuple(span)).join(incoming.select("line_id"), "line_id", "left_semi").checkpoint()
    version = _new_version(spark, store)
    _write(_merged(known.select(columns).unionByName(incoming)), store, "current_lines", version, "line_id")
    current = _read(spark, store, "current_lines", LINES).where(F.col("version") == version)
    _write(_totals(_worth(current, 1).unionByName(_worth(known, -1))), store, "changes", version, "day", "service_type")
    changes = _read(spark, store, "changes", DAILY).where(F.col("version") == version)
    days = changes.select("day").distinct()
    columns = [*DAILY_SERVICES.fieldNames(), "amount_count"]
    changed = _totals(_stored_days(spark, store, days).select(columns).unionByName(changes.select(columns)))
    _write(changed, store, "daily_services", version, "day", "service_type")
    _commit(days, store, version)
    return days


def compact(spark: SparkSession, store: ServiceStore, root: str) -> ServiceStore:
    """Copy the current state of ``store`` to a new store at ``root``, as a single version.

    The old store stays as it is; its owner can delete it once nobody reads it.
    """
    new = ServiceStore(root)
    version = _new_version(spark, new)
    _write(_stored_lines(spark, store), new, "current_lines", version, "line_id")
    daily = _stored_days(spark, store).drop("version")
    _write(daily, new, "changes", version, "day", "service_type")
    _write(daily, new, "daily_services", version, "day", "service_type")
    _commit(_latest(spark, store).select("day"), new, version)
    return new
