"""Structured Streaming forms of the jobs.

Each job reads a landing folder of parquet files (one file per arrival
batch, picked up in modification-time order) with an explicit schema, keeps
its state in the checkpoint folder it is given, and writes every micro-batch
with an idempotent overwrite of that batch's own output folder, so a batch
replayed after a failure or restart replaces its earlier output instead of
duplicating it.
"""
