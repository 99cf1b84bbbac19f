"""Run one job over a tables folder and store its result.

    python -m hazcast JOB TABLES_DIR OUTPUT [--format parquet|csv] [--as-of YYYY-MM-DD]
    python -m hazcast --list

The output folder must not exist yet; nothing already there is replaced.

The session comes from ``spark-submit`` settings (master, checkpoint folder,
``hazcast.workspace``); only the recommended SQL settings are added.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from hazcast.plans import forecasts, grid, outlooks, reviews, scoring, series, storms, training
from hazcast.session import build_session
from hazcast.sources.sinks import write_table

MODULES = (series, storms, grid, forecasts, training, scoring, outlooks, reviews)


def jobs() -> dict:
    """Every public job: functions whose first two parameters are (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            runnable = (len(params) >= 2 and [p.name for p in params[:2]] == ["spark", "tables_dir"]
                        and all(p.default is not inspect.Parameter.empty for p in params[2:]))
            if runnable and fn.__doc__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hazcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            print(f"{name}: {registry[name].__doc__.strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not (args.tables_dir and args.output):
        parser.error("give a listed job, a tables folder and an output folder")
    fn = registry[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    spark = build_session()
    write_table(fn(spark, args.tables_dir, **kwargs), args.output, fmt=args.format,
                mode="errorifexists")
    return 0


if __name__ == "__main__":
    sys.exit(main())
