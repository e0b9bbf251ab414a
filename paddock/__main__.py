"""Run one job from the command line.

    python -m paddock JOB TABLE_FOLDER [--out PATH] [--format parquet|csv|json] [--show N] [--master URL]

Without ``--out`` the first ``--show`` rows are printed. The catch-up load,
which appends to result tables, is run with ``python -m paddock.load``.
"""

from __future__ import annotations

import argparse
import sys

from paddock.plans import JOBS
from paddock.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m paddock", description="Run one paddock job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding {table}.parquet")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    df = JOBS[args.job](spark, args.tables)
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        elif args.format == "json":
            writer.json(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
