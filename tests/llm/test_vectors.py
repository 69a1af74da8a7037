"""Embedding operators against brute force on small random vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.llm import hard_negatives as hn
from squall.llm.near_vectors import collisions_needed, near_vectors
from squall.llm.vectors import is_finite
from squall.llm.whitening import as_whole_numbers, whitened_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, copies string, x string"
ODD_VECTORS = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] * 8, [math.inf] + [0.0] * 7]


@pytest.fixture(scope="module")
def vectors():
    """Random vectors of three labels: far ones, near copies of some, exact copies of others."""
    draw = np.random.default_rng(5)
    far = draw.normal(size=(150, 8))
    near = np.repeat(far[:10], 6, axis=0) + draw.normal(scale=0.05, size=(60, 8))
    return np.vstack([far, near, np.repeat(far[20:22], 20, axis=0)]).astype(np.float32)


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    """The vectors, and rows without a label or a usable vector."""
    rows = [(i, i % 3 if i < 150 else 0, [float(v) for v in x], "a", "b") for i, x in enumerate(vectors)]
    odd = [(1000 + i, 1, x, "a", "b") for i, x in enumerate(ODD_VECTORS)] + [(2000, None, rows[0][2], "a", "b")]
    return spark.createDataFrame(rows + odd, SCHEMA)


def labels_of(vectors):
    return np.array([i % 3 if i < 150 else 0 for i in range(len(vectors))])


@pytest.mark.parametrize("cell, block", [(10000, 4096), (60, 4096), (10000, 37), (60, 20)])
def test_near_vectors_equal_brute_force(embeddings, vectors, cell, block):
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    labels = labels_of(vectors)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(unit), dtype=bool)
    component = np.arange(len(unit))
    for _ in component:
        component = np.minimum(component, np.where(linked, component[None, :], len(unit)).min(axis=1))
    found = {r["vec_id"]: r for r in near_vectors(embeddings, cell_vectors=cell, block_vectors=block).collect()}
    assert len(found) == embeddings.count()
    links = np.array([found[i]["n_links"] for i in range(len(unit))])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.98 * linked.sum() > 800
    assert np.mean([found[i]["component_id"] == component[i] for i in range(len(unit))]) > 0.98
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in found if i >= 1000)


def test_a_pair_at_the_threshold_reaches_the_count():
    needed = collisions_needed()
    hit = math.erf(0.8 / math.sqrt(2))
    draws = np.random.default_rng(1).binomial(24, hit, size=100_000)
    assert (draws >= needed).mean() > 0.997 > (draws >= needed + 1).mean()


def test_hard_negatives_equal_brute_force(spark, embeddings, vectors, monkeypatch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # both sides must meet in several tasks too
    monkeypatch.setattr(hn, "PART_VECTORS", 100)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 20)
    whole, labels = np.floor(vectors.astype(float) * 256).astype(int), labels_of(vectors)
    scores, wanted = whole @ whole.T, set()
    for a in range(0, len(whole), 5):
        order = sorted((i for i in range(len(whole)) if i != a), key=lambda i: (-scores[a, i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * scores[a, p] <= 100 * scores[a, i] <= 100 * scores[a, p]][:5]
            wanted |= {(a, p, rank, i, scores[a, p], scores[a, i]) for rank, i in enumerate(fits, 1)}
    rows = embeddings.where(is_finite(F.col("embedding")) & (F.size("embedding") == 8)).where("vec_id < 1000 or label is null")
    rows = rows.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    found = hn.hard_negatives(rows.union(rows.limit(5)), F.col("vec_id") % 5 == 0)
    rows = found.collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {tuple(r) for r in rows} == wanted and len(rows) == len(wanted) > 300


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_equals_a_direct_one(embeddings, vectors, by_copies):
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    fitted = x if by_copies else np.unique(x, axis=0)
    rows = embeddings.where("vec_id < 1000").select("vec_id", as_whole_numbers(F.col("embedding")).alias("x"))
    white, fit, error = whitened_vectors(rows, by_copies, components=5)
    centred = fitted - fitted.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(fitted))
    found = {r["vec_id"]: r for r in white.collect()}
    assert len(found) == len(x) and fit.weight == len(fitted) and error < 1e-9
    assert np.allclose(fit.variances, variances[::-1][:5]) and np.isclose(fit.total_variance, variances.sum())
    expected = (x - fitted.mean(axis=0)) @ directions[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    assert np.allclose(np.abs([found[i]["whitened"] for i in range(len(x))]), np.abs(expected))
    totals = fitted.sum(axis=0)
    assert all(int(found[i]["deviation"]) == int(((len(fitted) * x[i] - totals) ** 2).sum()) for i in range(len(x)))


def test_empty_tables_and_equal_vectors(spark, embeddings):
    none = embeddings.where("vec_id < 0")
    assert near_vectors(none).count() == 0
    assert hn.hard_negatives(none.select("vec_id", "label", F.col("embedding").alias("vector")), F.lit(True)).count() == 0
    assert whitened_vectors(none.select("vec_id", as_whole_numbers(F.col("embedding")).alias("x")))[0].count() == 0
    same = spark.createDataFrame([(i, [3, 4]) for i in range(4)], "vec_id long, x array<long>")
    white, fit, _ = whitened_vectors(same)
    assert [(r["whitened"], int(r["deviation"])) for r in white.collect()] == [([], 0)] * 4 and len(fit.variances) == 0
