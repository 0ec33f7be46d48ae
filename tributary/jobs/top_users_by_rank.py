"""Graph job: parse the follower and profile files, restrict the graph to
users with exactly a handle and a name, rank it with delta PageRank and
report the five top users.

Outputs under ``--output``: ``edges`` and ``edge_quarantine``,
``profile_quarantine``, ``profiles`` (current profile per id), ``ranks``
(id, rank), ``top`` (pos, id, rank, handle, name) and ``lines`` (text:
``(<id>,(<rank>,List(<handle>, <name>)))``). The rank loop checkpoints every
round to the shared checkpoint folder and fails past ``--max-rounds``.
"""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tributary.jobs.cli import parser, session
from tributary.operators import graph as g
from tributary.operators.common import top_k
from tributary.plans.graph import PAGERANK_RESET, PAGERANK_TOL
from tributary.session import save_table
from tributary.sources.tables import read_table
from tributary.sources.text import parse_edge_lines, parse_profile_lines


def main(argv=None) -> int:
    p = parser(__doc__)
    p.add_argument("--max-rounds", type=int, default=200)
    p.add_argument("--top", type=int, default=5)
    args = p.parse_args(argv)
    spark = session(args, "top-users-by-rank")
    out = args.output.rstrip("/")
    edges, edge_rejects = parse_edge_lines(read_table(spark, args.input, "follow_lines"))
    users, user_rejects = parse_profile_lines(read_table(spark, args.input, "profile_lines"))
    edges.write.parquet(f"{out}/edges")
    edge_rejects.write.parquet(f"{out}/edge_quarantine")
    user_rejects.write.parquet(f"{out}/profile_quarantine")
    g.latest_profiles(users).write.parquet(f"{out}/profiles")
    edges = spark.read.parquet(f"{out}/edges").select("src", "dst")
    profiles = spark.read.parquet(f"{out}/profiles")
    kept, sub_edges = g.restrict_to_profiles(g.attach_attrs(g.vertex_set(edges), profiles), edges)
    kept, sub_edges = save_table(kept, "subgraph-vertices"), save_table(sub_edges, "subgraph-edges")
    ranks = g.delta_pagerank(kept.select("id"), sub_edges, PAGERANK_RESET, PAGERANK_TOL, args.max_rounds)
    ranks.write.parquet(f"{out}/ranks")
    ranks = spark.read.parquet(f"{out}/ranks")
    best = top_k(ranks, [F.col("rank").desc(), F.col("id").asc()], args.top)
    g.rank_report(best, kept).write.parquet(f"{out}/top")
    g.ranked_user_lines(spark.read.parquet(f"{out}/top")).orderBy("pos").select("line") \
        .coalesce(1).write.text(f"{out}/lines")
    return 0


if __name__ == "__main__":
    sys.exit(main())
