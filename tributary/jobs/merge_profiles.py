"""Profile upsert job: parse the profile lines and merge them into the current profiles table keyed by user id; for an id on several lines the line with the highest line_id wins whole. Writes the merged table to --output (a new snapshot; --current is left untouched) and rejected lines to <output>_quarantine."""

from __future__ import annotations

import sys

from tributary.jobs.cli import parser, session
from tributary.operators import graph as g
from tributary.sources.tables import read_table
from tributary.sources.text import parse_profile_lines


def main(argv=None) -> int:
    p = parser(__doc__)
    p.add_argument("--current", default=None, help="existing profiles table to merge into")
    args = p.parse_args(argv)
    spark = session(args, "merge-profiles")
    out = args.output.rstrip("/")
    users, rejected = parse_profile_lines(read_table(spark, args.input, "profile_lines"))
    rejected.write.parquet(f"{out}_quarantine")
    if args.current:
        merged = g.merge_profiles(spark.read.parquet(args.current), users)
    else:
        merged = g.latest_profiles(users)
    merged.write.parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
