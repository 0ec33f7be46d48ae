"""Clean events table: merge repeated deliveries into one row per event (upsert log keyed by event_id)."""

from __future__ import annotations

import sys

from tributary.jobs.streams import run_stream
from tributary.streaming.words import ingest_stream


def main(argv=None) -> int:
    return run_stream(__doc__, "ingest-word-events", ingest_stream, argv=argv)


if __name__ == "__main__":
    sys.exit(main())
