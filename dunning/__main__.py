"""Run one job by name: ``python -m dunning <job> <data folder> [<output folder>]``.

The result is written as Parquet to the output folder (or shown when none is
given). ``python -m dunning --list`` names the jobs. ``--state``
and ``--as-of`` go to the jobs that take them.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from .plans import jobs
from .session import configure


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dunning", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--state", help="folder of state that the next run continues")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="run day, as 2025-07-15")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.data:
        parser.error("give a job from --list and a data folder")
    job = getattr(jobs, args.job)
    options = {k: v for k, v in (("state", args.state), ("as_of", args.as_of)) if v}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = configure(SparkSession.builder.appName(f"dunning {args.job}")).getOrCreate()
    result = job(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
