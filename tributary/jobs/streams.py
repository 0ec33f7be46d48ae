"""Runner shared by the streaming entry points."""

from __future__ import annotations

from tributary.jobs.cli import log, parser, session
from tributary.streaming.words import clear_epoch

#: Above every micro-batch number.
FINAL_EPOCH = 1_000_000_000


def run_stream(doc: str, app: str, start, flush=None, argv=None) -> int:
    """Parse arguments, start the stream with ``start(spark, input, output,
    checkpoint, available_now)`` and wait. With ``--end-of-input`` the windows
    still open when the landed files are exhausted are emitted by
    ``flush(spark, output, checkpoint, epoch)``. They always go to the same
    epoch, which is emptied before the next run: a rerun then either writes the
    same windows there again or emits them from a later micro-batch."""
    p = parser(doc, streaming=True)
    if flush is not None:
        p.add_argument("--end-of-input", action="store_true",
                       help="the landing folder is complete: emit windows still open at the end")
    args = p.parse_args(argv)
    spark = session(args, app)
    if flush is not None:
        clear_epoch(spark, args.output, FINAL_EPOCH)
    query = start(spark, args.input, args.output, args.checkpoint, available_now=not args.continuous)
    if args.continuous:
        log.info("streaming %s until stopped", app)
    query.awaitTermination()
    if flush is not None and args.end_of_input:
        flush(spark, args.output, args.checkpoint, FINAL_EPOCH)
    return 0
