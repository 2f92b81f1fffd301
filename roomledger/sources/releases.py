"""Tables that are published together.

A set of tables is written to a folder of its own, which nobody reads yet. Publishing adds one small
file to the manifest of the set's root, which makes all of them visible in one step. Readers take the latest
set of the manifest and keep to its folder, so they never see half of a change. A run that
stops earlier leaves a folder that no manifest names; running it again writes another.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST = "number long, folder string, state string"


@dataclass(frozen=True)
class TableSet:
    """Tables in one folder."""

    folder: str

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/{name}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table; returns what the folder holds."""
        df.write.mode("errorifexists").parquet(f"{self.folder}/{name}")
        return self.read(df.sparkSession, name)


def draft(root: str) -> TableSet:
    """A new set of tables under ``root`` that is not published yet."""
    return TableSet(f"{root.rstrip('/')}/sets/{uuid.uuid4().hex}")


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_MANIFEST).json(f"{root.rstrip('/')}/manifest")
    except AnalysisException:
        # Nothing has been published yet.
        return spark.createDataFrame([], _MANIFEST)


def publish(spark: SparkSession, root: str, tables: TableSet, state: str | None = None) -> None:
    """Make ``tables`` the latest set; ``state`` tells which state of its source it was made from."""
    last = _manifest(spark, root).agg(F.max("number")).first()[0] or 0
    row = spark.createDataFrame([(last + 1, tables.folder, state)], _MANIFEST)
    row.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/manifest")


def published(spark: SparkSession, root: str, state: str | None = None) -> TableSet | None:
    """The latest set, or the latest made from ``state``; ``None`` if there is none."""
    sets = _manifest(spark, root)
    if state is not None:
        sets = sets.where(F.col("state") == state)
    latest = sets.agg(F.max(F.struct("number", "folder"))["folder"]).first()[0]
    return TableSet(latest) if latest else None


def state_of_files(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files at ``path``; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    count, total = files.agg(F.count("*"), F.sum(each)).first()
    return f"{path} {count} {total}"
