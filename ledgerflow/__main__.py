"""Run one job from the command line.

    python -m ledgerflow purchases.over_budget /data/switch --show 20
    python -m ledgerflow runs.daily_load_run /data/switch --param as_of=2024-01-31T12:00:00
    python -m ledgerflow loads.load_holders /data/switch --param loaded=true --out /data/out/holders

JOB is ``<module>.<function>`` in ``ledgerflow.plans``. Parameters are
``name=value``; values read as integers, booleans, ISO times or text. With
``--out`` the result is written as Parquet to a new folder; otherwise the
first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
from datetime import datetime

from ledgerflow.session import build_session

MODULES = ("purchases", "loads", "runs", "bookkeeping", "audits", "staging")


def parse_value(text: str):
    low = text.lower()
    if low in ("true", "false"):
        return low == "true"
    try:
        return int(text)
    except ValueError:
        pass
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return text


def resolve(job: str):
    module, _, name = job.partition(".")
    if module not in MODULES or not name or name.startswith("_"):
        raise SystemExit(f"unknown job {job!r}: use <module>.<function>, module one of {', '.join(MODULES)}")
    fn = getattr(importlib.import_module(f"ledgerflow.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"unknown job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in ledgerflow.plans, e.g. purchases.over_budget")
    parser.add_argument("folder", help="folder holding one Parquet table per source")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter; repeat for several")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    params = {}
    for item in args.param:
        name, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"--param needs NAME=VALUE, got {item!r}")
        params[name] = parse_value(value)
    spark = build_session(args.master)
    result = fn(spark, args.folder, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
