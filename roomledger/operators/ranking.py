"""Ranks and running totals over any number of rows, without bringing them to one task.

Rows are dealt to tasks by ranges of the order. A task numbers its own rows; what the ranges before it hold, one row
for each, is added on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger.sources.readers import work_dir


def ranked(df: DataFrame, order: list[Column], amount: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``rank``, ``total_items``, ``_running`` and ``_overall``, in each group of ``by``.

    ``order`` has to tell all rows of a group apart. ``_running`` sums ``amount`` up to the row, ``_overall`` over
    the group. Groups are not null.
    """
    work_dir(df.sparkSession)
    # Stored, because another run may cut the ranges elsewhere.
    placed = df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    ranges = placed.groupBy(*by, "_range").agg(F.count("*").alias("_n"), F.sum(amount).alias("_sum"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    known = ranges.select(
        *by,
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_n").over(whole).alias("total_items"),
        F.sum("_sum").over(whole).alias("_overall"),
    )
    own = Window.partitionBy(*by, "_range").orderBy(*order)
    numbered = placed.withColumns({"_row": F.row_number().over(own), "_own": F.sum(amount).over(own)})
    # One row a task and group.
    return numbered.join(F.broadcast(known), [*by, "_range"]).select(
        *df.columns,
        (F.col("_rows_before") + F.col("_row")).cast("long").alias("rank"),
        "total_items",
        (F.col("_sum_before") + F.col("_own")).alias("_running"),
        "_overall",
    )
