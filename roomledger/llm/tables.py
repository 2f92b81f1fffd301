"""Access to the text tables and the shared folder of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger.sources.readers import new_output_dir, table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work folder and read back.

    Cuts the lineage, so that a lost executor costs a re-read and not a recomputation.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
