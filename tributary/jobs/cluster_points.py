"""Clustering job: validate feature points, fit two-cluster k-means, label
every valid point and write the report lines.

Outputs under ``--output``: ``quarantine`` (invalid rows with reason),
``model`` (the fitted MLlib model, reusable on other tables), ``centroids``
(cluster, centroid, size, sse), ``points`` (point_id, features, prediction)
and ``lines`` (text: ``Vector: [...]<TAB>Cluster ID: <n>``).
"""

from __future__ import annotations

import sys

from pyspark import StorageLevel

from tributary.jobs.cli import log, parser, session
from tributary.operators import points as pt
from tributary.plans.points import DIM, KMEANS_K, KMEANS_MAX_ITER, KMEANS_SEED, report_lines
from tributary.sources.tables import read_table


def main(argv=None) -> int:
    args = parser(__doc__).parse_args(argv)
    spark = session(args, "cluster-points")
    out = args.output.rstrip("/")
    table = read_table(spark, args.input, "feature_points").select("point_id", "features")
    valid, rejected = pt.validate(table, DIM)
    rejected.select("point_id", "reason").write.mode("errorifexists").parquet(f"{out}/quarantine")
    n_rejected = spark.read.parquet(f"{out}/quarantine").count()
    log.info("left out %d invalid feature rows (see %s/quarantine)", n_rejected, out)
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pt.fit_kmeans(valid, KMEANS_K, KMEANS_SEED, KMEANS_MAX_ITER)
        model.write().save(f"{out}/model")
        labelled = pt.assign(valid, pt.model_centers(model))
        pt.cluster_stats(labelled, DIM).write.parquet(f"{out}/centroids")
        labelled.select("point_id", "features", "prediction").write.parquet(f"{out}/points")
        report_lines(spark.read.parquet(f"{out}/points")).select("line").write.text(f"{out}/lines")
    finally:
        valid.unpersist()
    return 0


if __name__ == "__main__":
    sys.exit(main())
