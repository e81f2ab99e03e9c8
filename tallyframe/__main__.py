"""Command line: run one job on a folder of tables and write its result.

    python -m tallyframe JOB DATA_DIR OUTPUT [--format parquet|csv] [--master local[*]]
    python -m tallyframe --list

JOB is a job name from ``tallyframe.plans`` (for example ``presidential_results_with_turnout``).
OUTPUT must not exist yet; nothing already there is replaced.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallyframe.plans import analysis, assembly, crawl, fetchlog, markup, results, staging, storage, streams, tallies
from tallyframe.operators.storage import write_csv
from tallyframe.session import build_session

MODULES = (results, crawl, fetchlog, tallies, analysis, assembly, markup, staging, storage, streams)


def jobs() -> dict:
    """Every public function of the plan modules whose parameters start with (spark, data_dir)."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a known JOB, a DATA_DIR and an OUTPUT folder (see --list)")
    spark = build_session(args.master)
    df = available[args.job](spark, args.data_dir)
    if args.format == "csv":
        write_csv(df, args.output)
    else:
        df.write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
