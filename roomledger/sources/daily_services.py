"""The daily service table that reports read, kept up to date with the service lines.

Reports need service revenue by day and category, from the current version of each line. Comparing all
versions again for each report costs a shuffle of the whole log, so the first report after a change of the log
stores the daily table under the session's work folder, and the others read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators.service_lines import service_facts
from roomledger.sources import releases
from roomledger.sources.readers import has_work_dir, read_table, table_path, work_dir


def write_daily_services(tables: releases.TableSet, lines: DataFrame) -> DataFrame:
    """Store the daily table of a whole log; days in order, so that reports on a period skip the rest."""
    daily = service_facts(lines)
    return tables.write("daily_services", daily.repartitionByRange("consumption_date").sortWithinPartitions("consumption_date"))


def daily_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table of ``data_dir``, stored anew if its service lines have changed.

    Without a shared work folder nothing can be stored, and the lines are compared for this report alone.
    """
    if not has_work_dir(spark):
        return service_facts(read_table(spark, data_dir, "service_lines"))
    root = f"{work_dir(spark)}/roomledger/daily_services"
    state = releases.state_of_files(spark, table_path(data_dir, "service_lines"))
    tables = releases.published(spark, root, state)
    if tables is None:
        tables = releases.draft(root)
        write_daily_services(tables, read_table(spark, data_dir, "service_lines"))
        releases.publish(spark, root, tables, state)
    return tables.read(spark, "daily_services")
