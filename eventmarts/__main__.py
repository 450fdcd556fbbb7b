"""Run one named job from the command line.

    python -m eventmarts <job> <tables_dir> [--set NAME=VALUE ...] [--out PATH] [--show N]
    python -m eventmarts ingest --set servers=HOST:PORT --set run_id=ID --set root=PATH [...]

``--set`` gives a job one of its parameters, such as ``run_id``, ``root`` or
``target``; ``True``, numbers and lists are read as such. With ``--out`` the
result is written as Parquet to PATH (replacing it); otherwise its first rows
are printed. ``ingest`` lands a live topic until it is stopped, and goes on
where the run stopped when it is started again. ``python -m eventmarts
--list`` names the jobs.
"""

import argparse
import ast
import inspect
import sys

from pyspark.sql import SparkSession

from eventmarts.plans import jobs, streams


def job_names() -> list:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ in (jobs.__name__, "eventmarts.plans.streams") and not n.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
    )


def parameters(job, settings: list) -> dict:
    """``NAME=VALUE`` settings as arguments of ``job``; those it declares as text, such as run ids, stay text."""
    declared, values = inspect.signature(job).parameters, {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in declared or declared[name].annotation is not str:
            try:
                value = ast.literal_eval(value)
            except (ValueError, SyntaxError):
                pass
        values[name] = value
    return values


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventmarts")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], dest="settings", metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job == "ingest":
        spark = SparkSession.builder.appName("eventmarts-ingest").getOrCreate()
        streams.ingest_topic(spark, **parameters(streams.ingest_topic, args.settings)).awaitTermination()
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = SparkSession.builder.appName(f"eventmarts-{args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    result = job(spark, args.tables_dir, **parameters(job, args.settings))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
