"""Run the catch-up load from the command line.

    python -m paddock.load FEED_FOLDER WAREHOUSE [--as-of YYYY-MM-DD] [--backfill] [--stream CHECKPOINT]

FEED_FOLDER holds ``event_schedule.parquet`` and ``session_results.parquet``;
WAREHOUSE holds the four result tables (season-partitioned folders). With
``--stream`` the landed session files in FEED_FOLDER are processed as a stream
that resumes from CHECKPOINT.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from paddock.operators.ingest import DEFAULT_AS_OF
from paddock.plans.loading import incremental_load
from paddock.session import build_session
from paddock.sources.tables import Catalog
from paddock.streaming.catchup import incremental_load_stream, landed_sessions


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m paddock.load", description="Catch up the result tables.")
    parser.add_argument("feed")
    parser.add_argument("warehouse")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=DEFAULT_AS_OF)
    parser.add_argument("--backfill", action="store_true")
    parser.add_argument("--usable-only", action="store_true", help="leave out rows that feed validation rejects")
    parser.add_argument("--stream", metavar="CHECKPOINT")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    feed = Catalog(spark, args.feed)
    if args.stream:
        appended = incremental_load_stream(spark, landed_sessions(args.feed), feed.event_schedule, args.warehouse,
                                           args.stream, args.as_of)
    else:
        appended = incremental_load(spark, feed.session_results, feed.event_schedule, args.warehouse, args.as_of,
                                    args.backfill, usable_only=args.usable_only)
    appended.groupBy("target").count().show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
