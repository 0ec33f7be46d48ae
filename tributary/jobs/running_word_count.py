"""Running word count: keep one total per word over first deliveries and report every total above two as a 'Word: <w>, Count: <n>' line."""

from __future__ import annotations

import sys

from tributary.jobs.streams import run_stream
from tributary.streaming.words import running_word_count_stream


def main(argv=None) -> int:
    return run_stream(__doc__, "running-word-count", running_word_count_stream, argv=argv)


if __name__ == "__main__":
    sys.exit(main())
