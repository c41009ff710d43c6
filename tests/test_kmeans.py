"""K-means: hand-worked cases, a NumPy model of the whole run, resuming, plans."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.functions.nearest import sum_clusters
from tessera.operators import kmeans as km
from tessera.operators import points as pts
from tessera.plans import clustering
from tessera.sources.tables import read_table

from .conftest import data_root


def _points(spark, values):
    return spark.createDataFrame([(i, [float(v)] * 10) for i, v in enumerate(values)], "rec_key long, features array<double>")


def _centers(values):
    return [(i, [float(v)] * 10) for i, v in enumerate(values)]


@pytest.mark.parametrize(
    "points, centers, tol, moved, final, sizes",
    [
        ([0, 2, 10, 12], [0, 2], 0.1, [1, 2, 0], [1, 11], [2, 2]),
        ([0, 0.125, 10, 12], [0, 10, 100], 0.1, [1, 0], [0, 11, 100], [2, 2, 0]),
        ([1, 1], [0, 2], 0.1, [1, 0], [1, 2], [2, 0]),
        ([0, 0.25], [0], 0.125, [0], [0], [2]),
    ],
)
def test_hand_worked_runs(spark, points, centers, tol, moved, final, sizes):
    run = km.kmeans(_points(spark, points), _centers(centers), tol, 100)
    assert [n for _, n in run.history] == moved
    assert [vec[0] for _, vec in run.centers] == final
    assert [run.n_points.get(cid, 0) for cid, _ in run.centers] == sizes
    assert run.converged and run.rounds == len(moved)


def test_rms_distance(spark):
    pts_df = spark.createDataFrame([(0, [0.0] * 10), (1, [1.0, 2.0])], "rec_key long, features array<double>")
    rows = {(r["rec_key"], r["cid"]): r["distance"] for r in km.center_distances(pts_df, [(0, [3.0, 4.0] + [0.0] * 8)]).collect()}
    assert rows[(0, 0)] == pytest.approx(2.5 ** 0.5)
    assert rows[(1, 0)] is None


def test_thousands_of_centers(spark):
    rng = np.random.default_rng(1)
    P, C = rng.normal(size=(300, 10)), rng.normal(size=(5000, 10))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(P)], "rec_key long, features array<double>")
    got = {r["rec_key"]: r["cid"] for r in km.assign_nearest(df, [(c, v.tolist()) for c, v in enumerate(C)]).collect()}
    assert got == {i: int(((C - p) ** 2).sum(axis=1).argmin()) for i, p in enumerate(P)}


def test_saved_rounds_of_another_run_are_refused(spark, tmp_dir):
    points = spark.createDataFrame([(i, [float(i)]) for i in range(6)], "rec_key long, features array<double>")
    km.kmeans(points, [(0, [0.0]), (1, [5.0])], 0.1, 5, state_dir=tmp_dir + "/state")
    for others, tol in ((points, 0.2), (points.filter("rec_key > 2"), 0.1)):
        with pytest.raises(ValueError, match="another run"):
            km.kmeans(others, [(0, [0.0]), (1, [5.0])], tol, 5, state_dir=tmp_dir + "/state")


def _numpy_kmeans(P, C, tol, max_rounds, costs=None):
    history = []
    for _ in range(max_rounds):
        d = np.sqrt(((P[:, None, :] - C[None, :, :]) ** 2).sum(-1) / P.shape[1])
        a = d.argmin(1)
        if costs is not None:
            costs.append(float((d.min(1) ** 2).sum()))
        moved = 0
        newC = C.copy()
        for c in range(len(C)):
            if (a == c).any():
                m = P[a == c].mean(0)
                if np.sqrt(((m - C[c]) ** 2).mean()) > tol:
                    newC[c] = m
                    moved += 1
        C = newC
        history.append(moved)
        if moved == 0:
            break
    d = np.sqrt(((P[:, None, :] - C[None, :, :]) ** 2).sum(-1) / P.shape[1])
    return C, np.bincount(d.argmin(1), minlength=len(C)), history


def test_matches_numpy_model_on_table(spark):
    root = data_root() + "/sf0.001"
    table = pts.load_points(pts.parse_points(read_table(spark, root, "point_records")))
    points = pts.vector_view(table)
    start = km.collect_centers(clustering.seed_centers(read_table(spark, root, "initial_centers")))
    run = km.kmeans(points, start, 0.1, 100)
    P = np.array([r["features"] for r in points.orderBy("rec_key").collect()])
    costs = []
    C, sizes, history = _numpy_kmeans(P, np.array([v for _, v in start]), 0.1, 100, costs)
    assert [n for _, n in run.history] == history
    np.testing.assert_allclose(run.costs, costs, rtol=1e-9)
    assert all(b <= a * (1 + 1e-12) for a, b in zip(run.costs, run.costs[1:]))
    np.testing.assert_allclose(np.array([v for _, v in run.centers]), C, rtol=1e-9, atol=1e-9)
    assert [run.n_points.get(c, 0) for c, _ in run.centers] == list(sizes)


def test_resume_equals_uninterrupted(spark, tmp_dir):
    points = _points(spark, [0, 2, 10, 12, 30, 31])
    start = _centers([0, 2, 5])
    full = km.kmeans(points, start, 0.01, 100)
    km.kmeans(points, start, 0.01, 100, state_dir=tmp_dir + "/state", round_budget=1)
    km.kmeans(points, start, 0.01, 100, state_dir=tmp_dir + "/state", round_budget=1)
    resumed = km.kmeans(points, start, 0.01, 100, state_dir=tmp_dir + "/state")
    assert resumed.centers == full.centers and resumed.rounds == full.rounds
    assert resumed.history == full.history and resumed.n_points == full.n_points


def test_capped_rounds_report_not_converged(spark):
    run = km.kmeans(_points(spark, [0, 2, 10, 12]), _centers([0, 2]), 0.1, 2)
    assert run.rounds == 2 and not run.converged
    assert [run.n_points[c] for c, _ in run.centers] == [2, 2]


def test_init_centers_is_order_free(spark):
    df = spark.createDataFrame([(i, [float(i)] * 10) for i in range(50)], "rec_key long, features array<double>")
    a = [tuple(r) for r in km.init_centers(df, 4, 100).collect()]
    b = [tuple(r) for r in km.init_centers(df.repartition(7).orderBy(F.rand(3)), 4, 100).collect()]
    assert a == b and [r[0] for r in a] == [0, 1, 2, 3]


def test_assignment_does_not_shuffle_points(spark):
    df = spark.createDataFrame([(i, [float(i)] * 10) for i in range(20)], "rec_key long, features array<double>")
    plan = km.assign_nearest(df, _centers([0, 5]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_k_out_of_range_is_refused_before_writing(spark, tmp_dir):
    root = data_root() + "/sf0.001"
    with pytest.raises(ValueError):
        clustering.cluster_point_records(spark, root + "/point_records.parquet", tmp_dir + "/p", tmp_dir + "/c", 0)
    with pytest.raises(ValueError):
        clustering.cluster_point_records(spark, root + "/point_records.parquet", tmp_dir + "/p", tmp_dir + "/c", 4000)
    assert not os.path.exists(tmp_dir + "/p") and not os.path.exists(tmp_dir + "/c")


def test_partitioning_does_not_change_the_run(spark):
    rng = np.random.default_rng(4)
    data = [(i, [float(x) for x in rng.normal(loc=(i % 3) * 5, size=10)]) for i in range(240)]
    df = spark.createDataFrame(data, "rec_key long, features array<double>")
    start = [(c, [float(c * 5)] * 10) for c in range(3)]
    a = km.kmeans(df.coalesce(1), start, 0.01, 50)
    b = km.kmeans(df.repartition(11), start, 0.01, 50)
    assert a.history == b.history and a.n_points == b.n_points
    np.testing.assert_allclose(np.array([v for _, v in a.centers]), np.array([v for _, v in b.centers]), rtol=1e-12)


def test_runs_that_share_scans_equal_single_runs(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(5 * (i % 4), 1), rng.gauss(3 * (i % 3), 1)]) for i in range(400)]
    points = spark.createDataFrame(rows, "rec_key long, features array<double>").repartition(5)
    first = km.collect_centers(km.init_centers(points, 6))
    starts = {k: first[:k] for k in (1, 3, 6)} | {9: [*first[:2], (2, [1e6, 1e6])]}
    for max_rounds in (2, 100):
        runs = km.kmeans_many(points, starts, 0.01, max_rounds)
        for k, run in runs.items():
            alone = km.kmeans(points, starts[k], 0.01, max_rounds)
            assert (run.rounds, run.converged, run.history) == (alone.rounds, alone.converged, alone.history)
            assert {c: n for c, n in run.n_points.items() if n} == {c: n for c, n in alone.n_points.items() if n}
            for (_, got), (_, want) in zip(run.centers, alone.centers, strict=True):
                assert got == pytest.approx(want)
            final = km.assign_nearest(points, alone.centers).collect()
            assert run.costs[-1] == pytest.approx(sum(r["distance"] ** 2 for r in final))
    assert runs[9].n_points[2] == 0


def test_a_round_sums_points_in_the_tasks(spark):
    """Each task sends one row a cluster, ties go to the lower cid and points without ten numbers count nowhere."""
    rows = [(i, [float(i % 4)] * 10) for i in range(400)] + [(400, None), (401, [1.0] * 9), (402, [None] * 10)]
    batch = pa.RecordBatch.from_arrays([pa.array([f for _, f in rows], pa.list_(pa.float64()))], ["features"])
    centers = [(0, [0.0] * 10), (1, [2.0] * 10), (2, [9.0] * 10)]
    (sums,) = sum_clusters({5: centers}, 10)(iter([batch, batch]))
    assert [(r["run"], r["cid"], r["n"], r["sse"], r["s9"]) for r in sums.to_pylist()] == [(5, 0, 400, 200.0, 200.0), (5, 1, 400, 200.0, 1000.0)]
    points = spark.createDataFrame(rows, "rec_key long, features array<double>")
    assert km.kmeans(points, centers, 0.1, 1).history == [(1, 2)]
