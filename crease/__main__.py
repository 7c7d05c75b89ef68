"""Command line: run a job over a folder of raw tables.

    python -m crease list
    python -m crease run <job> <raw-folder> [--out <folder>] [--show N]

``run`` prints the first rows of the job's result, or writes the whole result
as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crease.plans import jobs, loading, modeling


def catalogue() -> dict:
    table = {}
    for module in (jobs, modeling, loading):
        for name in dir(module):
            fn = getattr(module, name)
            if (inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__
                    and list(inspect.signature(fn).parameters) == ["spark", "folder"]):
                table[name.removesuffix("_job")] = fn
    table.pop("checked_fixtures", None)
    return table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crease")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of raw tables")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    table = catalogue()
    if args.command == "list":
        for name in sorted(table):
            print(name)
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see `python -m crease list`", file=sys.stderr)
        return 2
    from crease.session import build_session
    spark = build_session(args.master)
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
