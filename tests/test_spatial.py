"""Spatial clustering, silhouettes, Ward and Moran's I against brute-force NumPy."""

import math

import numpy as np
import pytest


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dphi = p2 - p1
    dl = np.radians(lon2) - np.radians(lon1)
    a = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dl / 2) ** 2
    return 2 * np.arcsin(np.sqrt(np.minimum(1.0, a)))


def brute_dbscan(ids, lat, lon, eps, min_pts):
    n = len(ids)
    d = haversine(lat[:, None], lon[:, None], lat[None, :], lon[None, :])
    near = d <= eps
    core = near.sum(axis=1) >= min_pts
    comp = -np.ones(n, dtype=int)
    cid = 0
    order = np.argsort(ids)
    for start in order:
        if not core[start] or comp[start] >= 0:
            continue
        stack = [start]
        comp[start] = cid
        while stack:
            i = stack.pop()
            for j in np.nonzero(near[i] & core)[0]:
                if comp[j] < 0:
                    comp[j] = cid
                    stack.append(j)
        cid += 1
    # components were discovered in order of smallest core id, so numbering already follows it
    label = comp.copy()
    for i in range(n):
        if not core[i]:
            adj = [comp[j] for j in np.nonzero(near[i] & core)[0]]
            label[i] = min(adj) if adj else -1
    return label, core


def planted_points(seed=3, n_background=60):
    rng = np.random.default_rng(seed)
    centres = [(35.0, -97.0), (41.0, -88.0), (33.0, -84.0)]
    rows = []
    eid = 1
    for clat, clon in centres:
        for _ in range(40):
            rows.append((eid, clat + rng.normal(0, 0.25), clon + rng.normal(0, 0.25)))
            eid += 1
    for _ in range(n_background):
        rows.append((eid, rng.uniform(25, 49), rng.uniform(-124, -67)))
        eid += 1
    # repeated coordinates: two made-up events at the same spot as an existing one
    rows.append((eid, rows[0][1], rows[0][2]))
    rows.append((eid + 1, rows[5][1], rows[5][2]))
    return rows


def brute_ward(x, k):
    clusters = [[i] for i in range(len(x))]
    while len(clusters) > k:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                a, b = x[clusters[i]], x[clusters[j]]
                na, nb = len(a), len(b)
                cost = na * nb / (na + nb) * np.sum((a.mean(0) - b.mean(0)) ** 2)
                if best is None or cost < best[0]:
                    best = (cost, i, j)
        _, i, j = best
        clusters[i] = clusters[i] + clusters[j]
        del clusters[j]
    return sorted(sorted(c) for c in clusters)


def test_haversine_column_matches_numpy(spark):
    from pyspark.sql import functions as F
    from squall.functions.geo import haversine_angle
    df = spark.createDataFrame([(30.0, -90.0, 31.0, -91.5)], "a double, b double, c double, d double")
    got = df.select(haversine_angle(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert got == pytest.approx(float(haversine(30.0, -90.0, 31.0, -91.5)), rel=1e-12)
    assert not math.isnan(got)
