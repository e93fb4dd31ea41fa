"""Run one named job over a folder of input tables and write its result.

    python -m forumtone JOB TABLES_DIR [--out FOLDER] [--format parquet|csv|json] [--stages FOLDER]
    python -m forumtone --list

On a cluster, ship the package with ``--py-files`` and submit this file:

    spark-submit --py-files forumtone.zip forumtone/__main__.py share_by_day s3://.../tables/ \\
        --out s3://.../reports/days

Jobs are the functions of the plan modules that take ``(spark, tables_dir)``.
Without ``--out`` the first rows are printed. Jobs that write stages use the
session's ``spark.checkpoint.dir``, which must name a shared folder. Those that can
go on from an earlier run take the folder of its stages as ``--stages``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forumtone.plans import (
    discussion, estimates, feed, handover, history, labels, quality, queries, terms, topics,
    training, upkeep,
)

JOB_MODULES = (queries, training, feed, quality, discussion, estimates, handover, history, labels, terms, topics,
               upkeep)


def _is_job(module, name: str, f) -> bool:
    if name.startswith("_") or not inspect.isfunction(f) or f.__module__ != module.__name__:
        return False
    signature = inspect.signature(f)
    return list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame"


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the plan modules by name."""
    out = {}
    for module in JOB_MODULES:
        for name, f in vars(module).items():
            if _is_job(module, name, f):
                out[name] = f
    return out


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forumtone", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--stages", help="folder of the job's stages, reused if they are finished")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    known = jobs()
    if args.list:
        for name in sorted(known):
            print(name)
        return 0
    if not args.job or not args.tables_dir:
        parser.error("give a job and a tables folder, or --list")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    options = {"out_dir": args.stages} if args.stages else {}
    if options and "out_dir" not in inspect.signature(known[args.job]).parameters:
        parser.error(f"{args.job} keeps no stages")

    spark = SparkSession.builder.appName(f"forumtone-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir, **options)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
