"""tributary: word-stream, counter, follower-graph, clustering and word-vector
analytics written as Spark DataFrame jobs.

Subpackages:

* ``sources``   - table readers with explicit schemas, text-line parsers and
  seeded generators.
* ``functions`` - column expressions shared by the operators (Java-style
  splitting, decimal rendering, vector arithmetic, time buckets).
* ``operators`` - DataFrame-to-DataFrame building blocks: event dedup, running
  counts, windowed top-k, graph joins, PageRank, k-means, nearest neighbours.
* ``plans``     - named queries: each takes ``(spark, root)``, where ``root``
  is a folder of parquet tables, and returns a DataFrame.
* ``streaming`` - Structured Streaming forms of the jobs with checkpoints.
* ``jobs``      - stand-alone entry points (``python -m tributary.jobs.<name>``).
"""

__version__ = "0.1.0"
