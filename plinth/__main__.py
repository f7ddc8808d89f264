"""Command line: list the jobs, or run one on a data folder.

    python -m plinth list
    python -m plinth run price_iqr_fences /data/listings [--out /tables/fences] [--show 20]

A job is any public function of ``plinth.plans`` that takes ``(spark, data_dir)``. ``--out``
writes the result as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from plinth.plans import cleaned, comparables, homes, line_files, listings, market, models, price_study, raw_lines, reports, versions

MODULES = [listings, raw_lines, line_files, reports, cleaned, models, versions, market, comparables, homes, price_study]


def jobs() -> dict[str, Callable]:
    """Public functions of the plan modules whose parameters are exactly (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m plinth")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    run.add_argument("--checkpoint", help="shared work folder, where spark.checkpoint.dir names none")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m plinth list'", file=sys.stderr)
        return 2
    from plinth.session import build_session

    spark = build_session(args.master, app_name=f"plinth-{args.job}")
    if args.checkpoint and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoint)
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
