"""Run one job from the command line, for example under spark-submit.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt --py-files keyfold.zip \\
        keyfold/cli.py id_mapping /data/raw --param start=20241105 --param end=20241125 \\
        --output /data/out/id_map

or, with the package importable, ``python -m keyfold id_mapping /data/raw``.

Jobs are the functions of ``keyfold.plans`` and ``keyfold.streaming.jobs`` that take
``(spark, source_dir, ...)``.  ``--param name=value`` passes a keyword argument (digits become
integers); ``--output`` writes the result as Parquet, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import SparkSession

from keyfold.plans import applog, behavior, identity, numbers, trip_json, trips
from keyfold.streaming import jobs as streams

_MODULES = (identity, applog, behavior, numbers, trips, trip_json, streams)


def available_jobs() -> dict[str, Callable]:
    """Every public function whose first two parameters are (spark, source_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="keyfold", description="Run one keyfold job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    kwargs = {}
    for item in args.param:
        name, _, value = item.partition("=")
        kwargs[name] = _value(value)
    spark = SparkSession.builder.appName(f"keyfold-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
