"""Run one job from the command line.

    python -m tillroll JOB TABLES_DIR [--out PATH] [--show N] [--period P] [--top N] [--work DIR]

JOB is a job name from ``tillroll.plans`` (for example ``rfm_segments``,
``trend_monthly``, ``sales_etl``); TABLES_DIR holds the shop's tables as
``<name>.parquet``. With ``--out`` the result is stored as Parquet,
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll.plans import dashboard, history, reports, sales_load, uploads


def jobs() -> dict:
    found = {}
    for module in (dashboard, sales_load, uploads, history, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="store the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not storing")
    parser.add_argument("--period", default="M", help="trend period of report_tables: D, W, M, Q, ...")
    parser.add_argument("--top", type=int, default=10, help="number of top products in report_tables")
    parser.add_argument("--work", help="folder for checkpoints and stored tables, unless spark.checkpoint.dir is set")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tillroll {args.job}").getOrCreate()
    if args.work and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.work)
    options = {"freq": args.period, "n": args.top} if args.job == "report_tables" else {}
    result = available[args.job](spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
