"""Run one job over a table folder and save its result as Parquet.

    python -m clickforge --list
    python -m clickforge --master 'local[*]' word_count /data/shop /tmp/wc
    zip -r clickforge.zip clickforge
    spark-submit --py-files clickforge.zip clickforge/__main__.py \
        hot_products_report /data/shop /data/reports/hot

A job name ``NAME`` is the function ``run_NAME(spark, folder)`` of one of the
job modules; the folder holds one ``<table>.parquet`` dataset per table.
Streaming jobs drain the input that is available and stop.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

JOB_MODULES = ["clickforge.plans.hot_products", "clickforge.plans.ad_clicks",
               "clickforge.plans.conversions", "clickforge.plans.visits",
               "clickforge.plans.shop", "clickforge.plans.customers", "clickforge.plans.erasure",
               "clickforge.plans.phone_traffic", "clickforge.plans.orders",
               "clickforge.plans.tokens", "clickforge.plans.users",
               "clickforge.streaming.jobs"]


def available_jobs() -> dict[str, Callable]:
    """Every ``run_<name>`` function of the job modules, by name."""
    found = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.startswith("run_") and fn.__module__ == module_name:
                found[attr[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master (default: the launcher's)")
    parser.add_argument("--mode", default="errorifexists",
                        help="save mode for the output (default: errorifexists)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from clickforge.session import build_session

    spark = build_session(args.master, app_name=f"clickforge-{args.job}")
    jobs[args.job](spark, args.folder).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
