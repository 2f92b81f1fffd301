"""Command line: run one job over a folder of tables and write its result.

    python -m roomledger JOB DATA_DIR OUTPUT [--format parquet|json|csv]
    python -m roomledger summary DATA_DIR OUTPUT --date-from 2025-01-01 --date-to 2025-06-30 --date-field checkin
    python -m roomledger --list

``spark.checkpoint.dir`` must name a shared folder: jobs that write tables of their own
(fact table, conformed export, service tables, JSON documents, streams) write there.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from roomledger.operators.periods import Period
from roomledger.plans import exports, reports, requests, streams, tables

# Helpers of the job modules that are building blocks rather than jobs.
_HELPER_PREFIXES = ("load_", "hits_with_", "conformed_", "monthly_report_")


def _is_job(module, name: str) -> bool:
    fn = getattr(module, name)
    return (
        callable(fn)
        and not name.startswith(("_", *_HELPER_PREFIXES))
        and getattr(fn, "__module__", "") == module.__name__
        and fn.__annotations__.get("return") == "DataFrame"
        and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
        and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2
    )


JOBS = {
    name: getattr(module, name)
    for module in (reports, requests, tables, exports, streams)
    for name in dir(module)
    if _is_job(module, name)
}


def _date(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roomledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, or 'summary' for KPIs of any range")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--date-from")
    parser.add_argument("--date-to")
    parser.add_argument("--date-field", default="created", choices=("created", "checkin"))
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(["summary", *sorted(JOBS)]))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("JOB, DATA_DIR and OUTPUT are required")
    spark = SparkSession.builder.appName(f"roomledger {args.job}").getOrCreate()
    if args.job == "summary":
        period = Period(_date(args.date_from), _date(args.date_to))
        result = reports.summary_job(spark, args.data_dir, period, args.date_field)
    elif args.job in JOBS:
        result = JOBS[args.job](spark, args.data_dir)
    else:
        parser.error(f"unknown job {args.job!r}; see --list")
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
