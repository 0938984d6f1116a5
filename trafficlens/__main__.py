"""Run one job from the command line or ``spark-submit``.

    python -m trafficlens JOB DATA_DIR [--out PATH] [--show N]
    spark-submit --py-files trafficlens.zip trafficlens/__main__.py JOB DATA_DIR --out PATH

JOB is the name of a job function in ``trafficlens.plans`` or
``trafficlens.streaming`` taking ``(spark, data_dir)``; ``--list`` prints them.
The result is written as Parquet to ``--out`` (never overwriting) or shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from trafficlens.plans import capture, dashboard, detection, logs, reports
from trafficlens.streaming import jobs as streaming

_MODULES = (logs, detection, dashboard, reports, capture, streaming)
_SUFFIX = "_job"


def available_jobs() -> dict[str, object]:
    """Public functions of ``(spark, data_dir)`` whose other parameters have defaults."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "data_dir"]:
                continue
            if any(p.default is inspect.Parameter.empty for p in params[2:]):
                continue
            found[name[: -len(_SUFFIX)] if name.endswith(_SUFFIX) else name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trafficlens", description="Run one trafficlens job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the packet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in jobs.items():
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; use --list")
    spark = SparkSession.builder.appName(f"trafficlens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
