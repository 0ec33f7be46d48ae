"""Top words per one-second window of event time, with a one-second watermark on ts; late events are dropped."""

from __future__ import annotations

import sys

from tributary.jobs.streams import run_stream
from tributary.streaming.words import event_time_window_stream, flush_open_windows


def main(argv=None) -> int:
    return run_stream(__doc__, "event-time-top-words", event_time_window_stream, flush=flush_open_windows, argv=argv)


if __name__ == "__main__":
    sys.exit(main())
