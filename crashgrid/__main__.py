"""Run one crashgrid job from the command line.

    python -m crashgrid <job> <data_dir> --checkpoint-dir <shared folder> [--out <path>] [--show N]

``job`` is the name of a function in a module of crashgrid.jobs, for example ``publish_datatable`` or ``top_crash_places``.
``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crashgrid.jobs import analytics, cameras, checks, core, incidents, places, reports


def available_jobs() -> dict:
    jobs = {}
    for module in (core, reports, checks, analytics, places, cameras, incidents):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if fn.__module__ == module.__name__ and needed == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crashgrid", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--checkpoint-dir", help="shared folder for tables and checkpoints, if the session has none")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"crashgrid-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
