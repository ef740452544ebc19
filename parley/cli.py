"""Command-line runner: ``python -m parley JOB DATA_DIR [--out PATH]``.

Runs one job over the tables in DATA_DIR and writes its result as Parquet
(or JSON Lines with ``--format json``), or shows the first rows when no
output path is given. ``python -m parley --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from parley.plans import approx, attribution, discovery, features, feed, files, speech_text, streams, walkthrough
from parley.session import build_session

_MODULES = (speech_text, discovery, features, attribution, feed, streams, files, approx, walkthrough)


def jobs() -> dict[str, Callable]:
    """Public functions of the job modules taking (spark, data_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m parley", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="output path, which must not exist yet; without it the first rows are shown")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("job and data_dir are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master) if args.master else build_session()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        (result.write.json(args.out) if args.format == "json" else result.write.parquet(args.out))
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
