"""Top words per one-second window of ingestion time, with a one-second watermark: distinct words and a top-three line per closed window."""

from __future__ import annotations

import sys

from tributary.jobs.streams import run_stream
from tributary.streaming.words import top_words_per_second_stream, flush_open_windows


def main(argv=None) -> int:
    return run_stream(__doc__, "top-words-per-second", top_words_per_second_stream, flush=flush_open_windows, argv=argv)


if __name__ == "__main__":
    sys.exit(main())
