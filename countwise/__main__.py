"""Command line: run one report job and show or write its result.

    python -m countwise --list
    python -m countwise variance_totals /data/counts
    python -m countwise sku_trend /data/counts --out /data/reports/trend --format parquet

``--master`` defaults to ``local[*]``; on a cluster pass its master URL, or
call the job from a driver script submitted with spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from countwise.plans import approx, corrections, daily, exports, quality, reconciliation, streams, trend, uploads

JOB_MODULES = [daily, trend, reconciliation, quality, exports, streams, approx, corrections, uploads]


def available_jobs() -> dict:
    """Report jobs by name: public functions of the job modules taking
    (spark, data_dir)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, then list the jobs or run one."""
    parser = argparse.ArgumentParser(prog="countwise", description="Run a stock-count variance report.")
    parser.add_argument("job", nargs="?", help="report job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--list", action="store_true", help="list the report jobs and exit")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("a job name and a data folder are required (or --list)")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")

    from countwise.session import build_session
    spark = build_session(args.master, app_name=f"countwise-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
