"""Side table of the word events that the event-time window count drops as late, with the watermark that rejected them."""

from __future__ import annotations

import sys

from tributary.jobs.streams import run_stream
from tributary.streaming.words import late_events_stream


def main(argv=None) -> int:
    return run_stream(__doc__, "late-events", late_events_stream, argv=argv)


if __name__ == "__main__":
    sys.exit(main())
