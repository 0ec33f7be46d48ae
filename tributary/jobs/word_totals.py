"""Table of every word's total and last counted event, upserted after each micro-batch."""

from __future__ import annotations

import sys

from tributary.jobs.streams import run_stream
from tributary.streaming.words import word_totals_stream


def main(argv=None) -> int:
    return run_stream(__doc__, "word-totals", word_totals_stream, argv=argv)


if __name__ == "__main__":
    sys.exit(main())
