"""Command-line runner: ``python -m cirrus <job> --tables DIR [options]``.

Runs one job on the tables in ``DIR`` and either shows the first rows or
writes the full result as Parquet (``--out``).  ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from cirrus.operators.ordering import in_report_order
from cirrus.plans import analytics, ingest, reports
from cirrus.streaming import views


def _jobs() -> dict:
    jobs = {}
    for module in (analytics, ingest, reports, views):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name.removeprefix("run_")] = fn
    return jobs


def _value(raw: str):
    """A parameter value: int, float, true/false, or the text itself."""
    for kind in (int, float):
        try:
            return kind(raw)
        except ValueError:
            pass
    if raw.lower() in ("true", "false"):
        return raw.lower() == "true"
    return raw


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cirrus", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding <table>.parquet files")
    parser.add_argument("--as-of", dest="as_of", help="reporting cut-off, e.g. 2025-07-01 00:00:00")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. --param days=14 (repeatable)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(name)
        return
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing --tables; use --list")
    from cirrus.session import build_session

    spark = build_session(args.master)
    fn = jobs[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in accepted:
        kwargs["as_of"] = args.as_of
    for item in args.param:
        name, _, raw = item.partition("=")
        if name not in accepted or name in ("spark", "tables_dir"):
            parser.error(f"{args.job} has no parameter {name!r}")
        kwargs[name] = _value(raw)
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        in_report_order(args.job, result).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
