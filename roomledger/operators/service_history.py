"""How the daily service table changed with each day's load, as signed amounts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_CHANGES = "load_day date, consumption_date date, service_type string, amount_change decimal(28,2), line_change long"


def rollup_changes(lines: DataFrame) -> DataFrame:
    """What each day of ``loaded_at`` changed in the daily table: amounts and lines after it less those before.

    A line's last version of a day takes the place of its last version of an earlier day. Groups that a day leaves
    as they were have no row, so rows delivered again change nothing.
    """
    state = F.struct(F.to_date("consumed_at").alias("consumption_date"), "service_type", "total_amount")
    versions = lines.groupBy("line_id", F.to_date("loaded_at").alias("load_day")).agg(F.max_by(state, "loaded_at").alias("new"))
    old = F.lag("new").over(Window.partitionBy("line_id").orderBy("load_day"))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("line")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("line")))
    signed = versions.withColumn("old", old).select("load_day", F.inline(sides)).where("line IS NOT NULL")
    changes = signed.groupBy("load_day", "line.consumption_date", "line.service_type").agg(
        F.sum(F.coalesce("line.total_amount", F.lit(0)) * F.col("sign")).cast("decimal(28,2)").alias("amount_change"),
        F.sum("sign").alias("line_change"),
    )
    return changes.where("amount_change <> 0 OR line_change <> 0")


def add_changes(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Append the changes of load days that the table at ``path`` does not have yet; returns the table.

    ``lines`` is the whole log. Only lines with a new version are compared, and earlier load days are not written again.
    A day belongs in the log as a whole before it is added.
    """
    try:
        last = spark.read.schema(_CHANGES).parquet(path).agg(F.max("load_day")).first()[0]
    except AnalysisException:
        # The table does not exist yet.
        last = None
    if last is None:
        new = rollup_changes(lines)
    else:
        touched = lines.where(F.to_date("loaded_at") > F.lit(last)).select("line_id")
        new = rollup_changes(lines.join(touched, "line_id", "left_semi")).where(F.col("load_day") > F.lit(last))
    new.repartitionByRange("load_day").sortWithinPartitions("load_day").write.mode("append").parquet(path)
    return spark.read.schema(_CHANGES).parquet(path)
