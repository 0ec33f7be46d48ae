"""Argument parsing and session set-up shared by the entry points."""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from tributary.session import build_session

log = logging.getLogger("tributary.jobs")


def parser(description: str, streaming: bool = False) -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(description=description)
    p.add_argument("--input", required=True, help="folder of parquet tables or landing folder")
    p.add_argument("--output", required=True, help="folder for the job's outputs")
    if streaming:
        p.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
        p.add_argument("--continuous", action="store_true",
                       help="keep running as files land instead of stopping once the landed "
                            "files are processed")
    p.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    p.add_argument("--shuffle-partitions", type=int, default=None)
    return p


def session(args: argparse.Namespace, app: str) -> SparkSession:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    return build_session(app, master=args.master, shuffle_partitions=args.shuffle_partitions)
