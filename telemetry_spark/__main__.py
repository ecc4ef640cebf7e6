"""Command line: run one job on a store and print its first rows.

    python -m telemetry_spark JOB STORE_FOLDER [--rows N] [--checkpoint-dir DIR] [--output DIR]
        [--date-from D] [--date-to D] [--user-email E] [--practice P] [--level L] [--model M] [--tool-name T]

``--output`` writes the full result as Parquet instead of printing it.
``--checkpoint-dir`` names the shared folder for checkpoints and written
tables when the session does not already set ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from telemetry_spark import jobs
from telemetry_spark.functions.filters import Filters


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="telemetry_spark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("store")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--output")
    for flag in ("date-from", "date-to", "user-email", "practice", "level", "model", "tool-name"):
        parser.add_argument(f"--{flag}", help="filter, for jobs whose metric honours it")
    parser.add_argument("--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE"), help="parameter of the job, as JSON or text")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"telemetry-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.checkpoint_dir)
    job = getattr(jobs, args.job)
    settings = {name: _value(text) for name, text in args.set}
    if unknown := settings.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    chosen = {k: getattr(args, k) for k in ("date_from", "date_to", "user_email", "practice", "level", "model", "tool_name")}
    if any(chosen.values()):
        if "filters" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no filters")
        result = job(spark, args.store, Filters(**chosen), **settings)
    else:
        result = job(spark, args.store, **settings)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
