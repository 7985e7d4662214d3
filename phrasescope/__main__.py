"""Command line: run one job over a folder of raw tables and store its result.

    python -m phrasescope list
    python -m phrasescope run JOB FOLDER OUTPUT [--format parquet|csv] [--master URL]

JOB is the name of a job function in ``phrasescope.plans`` or
``phrasescope.streaming.jobs`` taking (spark, folder).  OUTPUT must not exist
yet.  Under ``spark-submit`` leave out ``--master``; the cluster's session
settings (including ``spark.checkpoint.dir``) are used as they are.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from phrasescope.plans import catalog, ngrams, ratings, releases, reports, reviews, search
from phrasescope.streaming import jobs as streaming_jobs

JOB_MODULES = [catalog, ratings, reports, reviews, ngrams, search, releases, streaming_jobs]


def job_functions() -> dict:
    """Public functions whose first two parameters are (spark, folder)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m phrasescope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and store its result")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = job_functions()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see: python -m phrasescope list")
    from pyspark.sql import SparkSession

    from phrasescope.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = jobs[args.job](spark, args.folder)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        from phrasescope.sinks.files import write_delimited
        write_delimited(result, args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
