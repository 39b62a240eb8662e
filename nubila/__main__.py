"""Run one named job from the command line.

    spark-submit -m nubila daily_summary /data/weather --out /data/out/daily_summary
    python -m nubila latest_observations /data/weather --show 20

The job reads the raw tables under the base folder; its result is written
as Parquet to ``--out`` or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from nubila.plans import queries, stream_jobs


def find_job(name: str):
    """The job function of that name in the batch or the streaming plans."""
    for module in (queries, stream_jobs):
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nubila", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="name of the job, e.g. daily_summary")
    parser.add_argument("base_dir", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"nubila-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
