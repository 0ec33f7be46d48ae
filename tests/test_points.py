"""Feature validation, k-means invariants and nearest-neighbour search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import write_table
from tributary.plans import points as pp
from tributary.sources.tables import read_stream
from tributary.streaming.points import land_points


def _valid_matrix(spark, root):
    rows = pp.validate_feature_points(spark, root).orderBy("point_id").collect()
    return np.array([r["point_id"] for r in rows]), np.array([r["features"] for r in rows])


def _kmeans_pp_best_sse(x, k=2, runs=10, seed=0, iters=100):
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(runs):
        centers = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d2 = np.min(((x[:, None, :] - np.array(centers)[None]) ** 2).sum(-1), axis=1)
            centers.append(x[rng.choice(len(x), p=d2 / d2.sum())])
        c = np.array(centers)
        for _ in range(iters):
            lab = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((x - c[lab]) ** 2).sum())
    return best


def test_validation_reasons(spark, scratch):
    # Made-up feature rows, one per validation outcome.
    feats = [[1.0, 2.0, 3.0, 4.0], None, [], [1.0, 2.0, 3.0], [1.0, None, 3.0, 4.0],
             [1.0, float("nan"), 3.0, 4.0], [float("inf"), 0.0, 0.0, 0.0], [1.0, None, 2.0],
             [0.0, 0.0, 0.0, 0.0]]
    write_table(scratch, "feature_points", {
        "point_id": pa.array(range(len(feats)), pa.int64()),
        "features": pa.array(feats, pa.list_(pa.float64())),
        "origin": pa.array([None] * len(feats), pa.string())})
    valid = {r["point_id"]: r["norm"] for r in pp.validate_feature_points(spark, scratch).collect()}
    assert valid == {0: pytest.approx(30 ** 0.5), 8: 0.0}
    reasons = {r["point_id"]: r["reason"] for r in pp.quarantine_feature_points(spark, scratch).collect()}
    assert reasons == {1: "null", 2: "empty", 3: "dimension", 4: "null_element", 5: "not_finite",
                       6: "not_finite", 7: "dimension"}


def test_kmeans_invariants(spark, small_root):
    ids, x = _valid_matrix(spark, small_root)
    labelled = {r["point_id"]: r["prediction"] for r in pp.cluster_points(spark, small_root).collect()}
    assert sorted(labelled) == sorted(ids.tolist())
    lab = np.array([labelled[i] for i in ids])
    assert set(lab.tolist()) == {0, 1}
    means = np.array([x[lab == j].mean(0) for j in (0, 1)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), lab]
    assert np.all(own <= d.min(1) * (1 + 1e-9) + 1e-12)
    sse = ((x - means[lab]) ** 2).sum()
    assert sse <= 1.01 * _kmeans_pp_best_sse(x)

    cent = pp.kmeans_centroids(spark, small_root).collect()
    assert sum(r["size"] for r in cent) == len(x)
    for r in cent:
        members = x[lab == (r["cluster"] if np.allclose(means[r["cluster"]], r["centroid"]) else 1 - r["cluster"])]
        assert np.allclose(members.mean(0), r["centroid"], rtol=1e-6)
        assert r["sse"] == pytest.approx(((members - members.mean(0)) ** 2).sum(), rel=1e-6)


def test_fixed_centroid_report_lines(spark, scratch):
    # Made-up points; the two lowest ids are the centroids.
    feats = [[0.0, 0.0, 0.0, 0.0], [9.0, 0.0, 0.0, 0.0], [0.3, -0.18304, 1.0, 2.0],
             [91.18, 9.11844, 4.5, 4.5], [4.5, 0.0, 0.0, 0.0]]
    write_table(scratch, "feature_points", {
        "point_id": pa.array([10, 11, 12, 13, 14], pa.int64()),
        "features": pa.array(feats, pa.list_(pa.float64())),
        "origin": pa.array(["a"] * 5, pa.string())})
    lines = {r["point_id"]: r["line"] for r in pp.cluster_report_lines(spark, scratch).collect()}
    assert lines[12] == "Vector: [0.3, -0.183, 1.0, 2.0]\tCluster ID: 0"
    assert lines[13] == "Vector: [91.18, 9.1184, 4.5, 4.5]\tCluster ID: 1"
    assert lines[14].endswith("Cluster ID: 0")  # equal distance goes to cluster 0


def test_approx_nearest_recall(spark, small_root):
    ids, x = _valid_matrix(spark, small_root)
    keep = np.linalg.norm(x, axis=1) > 0
    ids, x = ids[keep], x[keep]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    got = {}
    for r in pp.approx_nearest_points(spark, small_root).collect():
        got.setdefault(r["query_id"], []).append(r)
    queries = sorted(ids.tolist())[:100]
    assert sorted(got) == queries
    index = {v: i for i, v in enumerate(ids.tolist())}
    recalls = []
    for q in queries:
        sims = unit @ unit[index[q]]
        sims[index[q]] = -np.inf
        tenth = np.sort(sims)[-10]
        rows = got[q]
        assert len(rows) == 10 and len({r["point_id"] for r in rows}) == 10
        for r in rows:
            assert r["similarity"] == pytest.approx(sims[index[r["point_id"]]], abs=1e-9)
        recalls.append(sum(sims[index[r["point_id"]]] >= tenth - 1e-12 for r in rows) / 10)
    assert np.mean(recalls) >= 0.9


def test_nearest_points_matches_brute_force(spark, medium_root):
    ids, x = _valid_matrix(spark, medium_root)
    keep = np.linalg.norm(x, axis=1) > 0
    ids, x = ids[keep], x[keep]
    q = np.argmin(ids)
    sims = (x @ x[q]) / (np.linalg.norm(x, axis=1) * np.linalg.norm(x[q]))
    order = sorted((i for i in range(len(ids)) if i != q), key=lambda i: (-sims[i], ids[i]))[:5]
    got = pp.nearest_points_cosine(spark, medium_root).orderBy("pos").collect()
    assert [r["point_id"] for r in got] == [int(ids[i]) for i in order]


def test_kmeans_on_two_small_squares(spark):
    from tributary.operators import points as pt
    # Points made up for the test: the corners of two squares.
    pts = [(i, [x + dx, 5.0 + dy]) for i, (x, dx, dy) in enumerate(
        (x, dx, dy) for x in (-4.0, 4.0) for dx in (-1.0, 1.0) for dy in (-1.0, 1.0))]
    df = spark.createDataFrame(pts, "point_id bigint, features array<double>")
    model = pt.fit_kmeans(df, k=2, seed=1, max_iter=20)
    labelled = pt.assign(df, pt.model_centers(model))
    groups = {}
    for r in labelled.collect():
        groups.setdefault(r["prediction"], set()).add(r["point_id"])
    assert sorted(groups.values(), key=min) == [{0, 1, 2, 3}, {4, 5, 6, 7}]
    stats = sorted(pt.cluster_stats(labelled, 2).collect(), key=lambda r: r["centroid"][0])
    assert stats[0]["centroid"] == pytest.approx([-4.0, 5.0]) and stats[0]["sse"] == pytest.approx(8.0)
    assert stats[1]["centroid"] == pytest.approx([4.0, 5.0]) and stats[1]["sse"] == pytest.approx(8.0)


def test_assemble_features_then_validate(spark):
    from tributary.operators.points import assemble_features, validate
    # Made-up scalar rows; one has a missing coordinate.
    df = spark.createDataFrame([(1, 1, 2.0), (2, None, 1.5)], "point_id bigint, x int, y double")
    valid, rejected = validate(assemble_features(df, ["x", "y"]), dim=2)
    assert [r["features"] for r in valid.collect()] == [[1.0, 2.0]]
    assert [(r["point_id"], r["reason"]) for r in rejected.collect()] == [(2, "null_element")]


def test_approx_nearest_fills_sparse_queries_exactly(spark, scratch):
    # Made-up points: a tight cluster plus a few isolated directions whose
    # buckets hold fewer than ten other points.
    rng = np.random.default_rng(11)
    base = np.array([1.0, 1.0, 1.0, 1.0])
    feats = [list(base + rng.normal(0, 0.01, 4)) for _ in range(40)]
    feats += [[-1.0, 0.0, 0.0, 0.0], [0.0, -1.0, 0.0, 0.0], [0.0, 0.0, -1.0, 0.5]]
    write_table(scratch, "feature_points", {
        "point_id": pa.array(range(100, 100 + len(feats))[::-1], pa.int64()),
        "features": pa.array(feats, pa.list_(pa.float64())),
        "origin": pa.array([None] * len(feats), pa.string())})
    rows = pp.approx_nearest_points(spark, scratch).collect()
    per_query = {}
    for r in rows:
        per_query.setdefault(r["query_id"], []).append(r["pos"])
    assert len(per_query) == len(feats)
    assert all(sorted(v) == list(range(1, 11)) for v in per_query.values())


def test_streamed_points_land_once_across_a_restart(spark, scratch):
    # Made-up points: two groups, an invalid row, and points delivered again after the restart.
    landing, table, checkpoint = (f"{scratch}/{x}" for x in ("landing", "table", "checkpoint"))

    def deliver(name, ids):
        write_table(landing, name, {
            "point_id": pa.array(ids, pa.int64()),
            "features": pa.array([None if i == 3 else [float(i % 2 * 9), 0.0, 1.0, i / 100] for i in ids], pa.list_(pa.float64())),
            "origin": pa.array([None] * len(ids), pa.string())})

    def land():
        return sorted(r.point_id for r in land_points(read_stream(spark, landing, "feature_points"), table, checkpoint).collect())

    deliver("first", list(range(10)))
    assert land() == [0, 1, 2, 4, 5, 6, 7, 8, 9]
    assert land() == [0, 1, 2, 4, 5, 6, 7, 8, 9]
    deliver("second", [8, 9, 10, 11])
    assert land() == [0, 1, 2, 4, 5, 6, 7, 8, 9, 10, 11]


@pytest.mark.parametrize("which", ["small_root", "medium_root"])
def test_clusters_of_streamed_points(spark, request, which):
    root = request.getfixturevalue(which)
    ids, x = _valid_matrix(spark, root)
    labels = {r.point_id: r.prediction for r in pp.cluster_streamed_points(spark, root).collect()}
    assert sorted(labels) == sorted(ids)
    label = np.array([labels[i] for i in ids])
    means = np.array([x[label == j].mean(0) for j in (0, 1)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    assert (np.sqrt(d[np.arange(len(x)), label]) <= np.sqrt(d.min(1)) * (1 + 1e-9)).all()
    assert d[np.arange(len(x)), label].sum() <= 1.01 * _kmeans_pp_best_sse(x)


@pytest.mark.parametrize("which", ["small_root", "medium_root"])
def test_costs_of_two_to_eight_clusters(spark, request, which):
    root = request.getfixturevalue(which)
    _, x = _valid_matrix(spark, root)
    total = ((x - x.mean(0)) ** 2).sum()
    rows = pp.compare_cluster_counts(spark, root).orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, 9))
    for r in rows:
        assert r.sse == pytest.approx(_kmeans_pp_best_sse(x, r.k), rel=0.05)
        assert r.explained == pytest.approx(1 - r.sse / total, abs=1e-6)
