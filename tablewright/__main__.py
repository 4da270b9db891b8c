"""Run one job from the command line.

    python -m tablewright JOB DATA_DIR [--out PATH] [--show N] [--master URL]

``JOB`` is the name of a job function in ``tablewright.plans`` (for example
``core_customers`` or ``ratings_enrichment``); ``--list`` prints them all. The result is
written as Parquet to ``--out`` or, without it, its first rows are printed. On a
cluster, submit this module with ``spark-submit`` and set ``spark.checkpoint.dir`` to a
shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tablewright.plans import baskets, catalog, credits, history, learning, loading, monthly, movies, orders, publish, steps
from tablewright.session import build_session

_MODULES = (orders, history, publish, loading, credits, movies, monthly, catalog, baskets, learning, steps)


def jobs() -> dict[str, Callable]:
    """Every public job of the plan modules: functions taking ``(spark, base_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablewright", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            print(f"{name:40s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR (see --list)")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
