"""Counter job: add one to every tick of the landed counter stream and write the values as text lines (ticks without a value go to quarantine)."""

from __future__ import annotations

import sys

from tributary.jobs.streams import run_stream
from tributary.streaming.counter import increment_stream


def main(argv=None) -> int:
    return run_stream(__doc__, "counter-increment", increment_stream, argv=argv)


if __name__ == "__main__":
    sys.exit(main())
