"""Command line: run one report or job over a tables folder and write its result.

    python -m merchant_analytics REPORT TABLES_DIR OUTPUT [--format parquet|csv]
    python -m merchant_analytics --list

Under ``spark-submit`` the session takes its settings from there (writing
jobs also need ``spark.checkpoint.dir`` on a cluster); run directly, it
starts a local session on all cores.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from merchant_analytics import batch_jobs, reports
from merchant_analytics.session import local_session
from merchant_analytics.sources.files import write_csv
from merchant_analytics.streaming import jobs as stream_jobs

MODULES = (reports, batch_jobs, stream_jobs)


def runnable() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="merchant_analytics", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the runnable reports and jobs")
    args = parser.parse_args(argv)
    available = runnable()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.report and args.tables_dir and args.output) or args.report not in available:
        parser.error("give a known REPORT, a TABLES_DIR and an OUTPUT path (see --list)")
    if SparkConf().contains("spark.master"):
        spark = SparkSession.builder.appName(f"merchant_analytics {args.report}").getOrCreate()
    else:
        spark = local_session(app_name=f"merchant_analytics {args.report}")
    result = available[args.report](spark, args.tables_dir)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
