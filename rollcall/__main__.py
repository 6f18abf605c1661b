"""Command line: run one pipeline over a folder of export tables.

    python -m rollcall list
    python -m rollcall run class_attendance_load /data/exports [--param week=W07] [--out /data/out/attendance]

``run`` prints the row count and a sample, or writes the result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from rollcall.plans import (
    archive, attendance, balances, behavior, courses, grades, health, inventory, reports, students, swipes, weekly,
)

PLAN_MODULES = [attendance, swipes, reports, grades, balances, students, courses, health, behavior, inventory,
                weekly, archive]


def pipelines() -> dict:
    """Every public pipeline taking ``(spark, tables_dir, ...)``, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame",
                                                                                                   DataFrame):
                found[name] = fn
    return found


def _typed(fn, key: str, text: str):
    default = inspect.signature(fn).parameters[key].default
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rollcall", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the pipelines")
    run = sub.add_parser("run", help="run one pipeline")
    run.add_argument("pipeline")
    run.add_argument("tables_dir")
    run.add_argument("--param", action="append", default=[], help="keyword parameter as key=value")
    run.add_argument("--out", help="write the result as Parquet here instead of printing a sample")
    run.add_argument("--master", default=None, help="Spark master when no session is configured")
    args = parser.parse_args(argv)

    found = pipelines()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            summary = (fn.__doc__ or "").strip().splitlines() or [""]
            print(f"{name}: {summary[0]}")
        return 0
    if args.pipeline not in found:
        parser.error(f"unknown pipeline {args.pipeline}; see 'list'")
    fn = found[args.pipeline]
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        if key not in inspect.signature(fn).parameters:
            parser.error(f"{args.pipeline} has no parameter {key}")
        params[key] = _typed(fn, key, value)

    from rollcall.session import build_session

    spark = build_session(args.master or "local[*]")
    result = fn(spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        print(f"{result.count()} rows")
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
