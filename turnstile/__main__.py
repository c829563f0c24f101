"""Run one job from the command line: ``python -m turnstile JOB FEEDS_FOLDER [--output PATH]``.

Without ``--output`` the first rows are printed; with it the whole result is written as Parquet.
Session settings (master, ``spark.checkpoint.dir``...) come from ``spark-submit`` or the
environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from turnstile import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m turnstile", description=__doc__)
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("feeds", help="folder holding the four feed tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"turnstile-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.feeds)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
