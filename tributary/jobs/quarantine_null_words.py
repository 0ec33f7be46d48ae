"""Quarantine every delivered word event without a word."""

from __future__ import annotations

import sys

from tributary.jobs.streams import run_stream
from tributary.streaming.words import null_word_quarantine_stream


def main(argv=None) -> int:
    return run_stream(__doc__, "quarantine-null-words", null_word_quarantine_stream, argv=argv)


if __name__ == "__main__":
    sys.exit(main())
