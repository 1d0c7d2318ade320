"""Command line: list the named jobs, or run one over a data folder.

    python -m kelvin list
    python -m kelvin run window_tumbling /data/sf1 --out /out/window_tumbling
    python -m kelvin run hourly_sensor_summary /data/sf1 --show 20
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from kelvin.plans import consolidated, episodes, landed, readings, user_jobs, words
from kelvin.session import build_session

JOB_MODULES = (readings, landed, words, user_jobs, episodes, consolidated)


def jobs() -> dict[str, Callable]:
    """Every public function of the job modules that takes ``(spark, folder)``."""
    found: dict[str, Callable] = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "folder"] and optional_rest:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kelvin", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a job over a data folder")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result as Parquet into this new folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m kelvin list'", file=sys.stderr)
        return 2
    spark = build_session(app=f"kelvin-{args.job}", master=args.master)
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
