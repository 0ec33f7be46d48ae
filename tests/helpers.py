"""Small helpers for building table folders inside tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq


def write_table(root: str, name: str, columns: dict, schema: pa.Schema | None = None) -> None:
    os.makedirs(root, exist_ok=True)
    table = pa.table(columns, schema=schema)
    pq.write_table(table, os.path.join(root, f"{name}.parquet"))


def lines_table(root: str, name: str, lines: list[str]) -> None:
    write_table(root, name, {"line_id": pa.array(range(len(lines)), pa.int64()),
                             "line": pa.array(lines, pa.string())})
