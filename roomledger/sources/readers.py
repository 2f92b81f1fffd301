"""Readers of the input tables and helpers for job output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roomledger.sources.schemas import TABLES


class SchemaMismatch(TypeError):
    """A stored table does not have the declared column types."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    return stored.simpleString() == declared.simpleString()


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with its type."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"{field.name}: missing")
        elif not _same_type(by_name[field.name], field.dataType):
            problems.append(
                f"{field.name}: stored {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what} does not match its declared schema: " + "; ".join(problems))


def read_parquet_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, failing on any type mismatch.

    The check reads only file footers; rows are read later with the declared schema, so
    column pruning and filter pushdown still reach the scan.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables from ``data_dir`` with its declared schema."""
    return read_parquet_checked(spark, table_path(data_dir, name), TABLES[name])


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job output and lineage cuts: the session's checkpoint folder.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``; a job
    never falls back to a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return folder.rstrip("/")


def has_work_dir(spark: SparkSession) -> bool:
    """Whether the session names a shared folder for :func:`work_dir`."""
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/roomledger/{label}-{uuid.uuid4().hex}"
