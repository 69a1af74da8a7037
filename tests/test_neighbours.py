"""The blocked kNN join against brute force, including tied distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.operators import neighbours


def brute(x, k, metric):
    diff = x[:, None, :] - x[None, :, :]
    d = np.abs(diff).sum(-1) if metric == "manhattan" else np.sqrt((diff ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    ids = np.arange(len(x))
    return {(i, r + 1): (int(j), d[i, j]) for i in ids
            for r, j in enumerate(np.lexsort((ids, d[i]))[:k])}


@pytest.mark.parametrize("metric", ["euclidean", "manhattan"])
def test_knn_matches_brute_force_with_small_steps(spark, monkeypatch, metric):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 3, size=(70, 6)).astype(float)  # small integer grid: many tied distances
    x[10] = x[11] = x[12]  # repeated points
    # A tiny step budget makes every NumPy step a handful of query rows.
    monkeypatch.setattr(neighbours, "_STEP_BYTES", 3 * 20 * 6 * 8)
    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(len(x))], "id long, v array<double>")
    out = neighbours.knn(df, df, k=4, metric=metric, block_rows=20).collect()
    got = {(r["qid"], r["rank"]): (r["rid"], r["d"]) for r in out}
    want = brute(x, 4, metric)
    assert set(got) == set(want)
    for key, (rid, d) in want.items():
        assert got[key][0] == rid
        assert abs(got[key][1] - d) < 1e-12


def test_smallest_of_each_row_with_ties_and_gaps():
    rng = np.random.default_rng(3)
    found = rng.integers(0, 6, size=(50, 30)).astype(float)
    found[rng.random(found.shape) < 0.2] = np.inf
    found[0], found[1, 2:], found[2, ::2] = np.inf, np.inf, np.nan
    for k in (1, 7, 30, 40):
        got = list(zip(*neighbours.smallest(found, k)))
        assert got == [(i, j) for i in range(50) for j in np.argsort(found[i], kind="stable")[:k] if np.isfinite(found[i, j])]


@pytest.fixture(scope="module")
def clusters(spark):
    """600 points in 6 distant clusters, with a class and a fold."""
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(scale=50, size=(6, 5)), 100, axis=0) + rng.normal(size=(600, 5))
    return x, spark.createDataFrame([(i, x[i].tolist(), i % 2, i % 3) for i in range(600)], "id long, v array<double>, label int, fold int")


def test_clustered_rows_meet_few_others(clusters):
    x, df = clusters
    got = {(r["qid"], r["rank"]): r["rid"] for r in neighbours.knn(df, df, k=5, block_rows=30).collect()}
    assert got == {key: rid for key, (rid, _) in brute(x, 5, "euclidean").items()}
    part = F.lit("\0")
    visits, held = neighbours.visited_cells(df.select("id", "v", F.lit("").alias("within")), df.select("id", "v", part.alias("part")), 5, "euclidean", True)
    sizes = held.groupBy("cell").count()
    compared = visits.join(sizes, "cell").agg(F.sum("count")).first()[0]
    assert compared < 0.5 * 600 * 600


def test_neighbours_of_each_fold_within_a_class(clusters):
    x, df = clusters
    got = {}
    for r in neighbours.knn(df, df, k=3, within="label", each="fold").collect():
        got.setdefault((r["qid"], int(r["fold"])), []).append((r["rank"], r["rid"]))
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    for i in range(600):
        for fold in range(3):
            fits = [j for j in range(600) if j != i and j % 2 == i % 2 and j % 3 == fold]
            assert [j for _, j in sorted(got[i, fold])] == sorted(fits, key=lambda j: (d[i, j], j))[:3]


def test_no_reference_rows(clusters):
    _, df = clusters
    assert neighbours.knn(df, df.limit(0), k=3).count() == 0


def test_estimated_distances_lose_no_neighbour():
    rng = np.random.default_rng(8)
    b = rng.integers(0, 3, size=(3000, 7)) + 1e6  # many ties, far from the origin
    b[5], b[6], b[7, 2] = 1e9, np.nan, np.inf
    a, own = b[:200], (np.arange(200), np.arange(200) + 1)
    for k in (1, 20, 4000):
        got = [[] for _ in a]
        for query, row, away in neighbours.nearest_rows(a, b, k, "euclidean", own):
            for i, j, d in zip(query, row, away):
                got[i].append((j, d))
        for i in range(0, 200, 1 if k < 4000 else 50):
            d = np.sqrt(((a[i] - b) ** 2).sum(axis=1))
            d[i] = np.inf
            assert [j for j, _ in got[i]] == [j for j in np.argsort(d, kind="stable")[:k] if np.isfinite(d[j])]


def test_wide_queries_are_sent_to_few_cells(spark):
    x = np.random.default_rng(9).normal(size=(6000, 40))  # no clusters: every cell may hold a neighbour
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id long, v array<double>")
    visits, _ = neighbours.visited_cells(df.withColumn("within", F.lit("")), df.withColumn("part", F.lit("\0")), 5, "euclidean", True)
    assert visits.groupBy("id").count().agg(F.max("count")).first()[0] * 40 * 8 <= neighbours.VISIT_BYTES
