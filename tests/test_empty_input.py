"""Every query runs on empty tables and returns no rows (generators aside)."""

from __future__ import annotations

import inspect
import os

import pyarrow.parquet as pq
import pytest

from tributary.plans import corpus, counter, graph, points, words

QUERIES = [fn for mod in (words, counter, graph, points, corpus)
           for name, fn in inspect.getmembers(mod, inspect.isfunction)
           if not name.startswith("_") and fn.__module__ == mod.__name__
           and list(inspect.signature(fn).parameters) == ["spark", "root"]]


@pytest.fixture(scope="module")
def empty_root(small_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty-tables"))
    for name in os.listdir(small_root):
        if name.endswith(".parquet"):
            table = pq.read_table(os.path.join(small_root, name))
            pq.write_table(table.slice(0, 0), os.path.join(root, name))
    return root


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_query_on_empty_tables(spark, empty_root, query):
    rows = query(spark, empty_root).count()
    if query.__name__ == "unknown_lookup_words":
        return
    assert rows == 0
