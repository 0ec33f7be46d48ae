"""Compaction job: resolve an upsert log written by a streaming job (one folder per micro-batch, the latest version of each key wins) into a plain parquet table at --output, e.g. the clean events table keyed by event_id or the word totals keyed by word."""

from __future__ import annotations

import sys

from tributary.jobs.cli import parser, session
from tributary.streaming.upserts import compact


def main(argv=None) -> int:
    p = parser(__doc__)
    p.add_argument("--keys", required=True, help="comma-separated key columns")
    args = p.parse_args(argv)
    spark = session(args, "compact-table")
    compact(spark, args.input, [k for k in args.keys.split(",") if k], args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
