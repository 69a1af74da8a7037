"""Feature preparation, classifiers, K-Means and the autoencoder on small built inputs."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from squall.operators import autoencoder as ae
from squall.operators import features as ft
from squall.operators.ordering import rank_quantile
from squall.plans import models
from squall.plans.features import FOLDS_DEFAULT


def _labelled(spark, sizes):
    rows = []
    eid = 1
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((eid, label))
            eid += 1
    return spark.createDataFrame(rows, "EVENT_ID long, label int")


def test_split_quotas_and_partition_independence(spark):
    sizes = {0: 103, 1: 37, 2: 11, 3: 2}
    rows = _labelled(spark, sizes)
    a = {r["EVENT_ID"]: r["split"] for r in ft.stratified_split(rows).collect()}
    b = {r["EVENT_ID"]: r["split"] for r in ft.stratified_split(rows.repartition(7)).collect()}
    assert a == b
    total = sum(sizes.values())
    tests = sum(1 for v in a.values() if v == "test")
    assert abs(tests - round(0.2 * total)) <= len(sizes)
    eid = 1
    for label, n in sizes.items():
        got = sum(1 for i in range(eid, eid + n) if a[i] == "test")
        assert math.floor(0.2 * n) <= got <= math.ceil(0.2 * n)
        eid += n


def test_folds_balanced_within_label(spark):
    rows = _labelled(spark, {0: 23, 1: 10, 2: 4})
    folds = ft.stratified_folds(rows, 5).groupBy("label", "fold").count().collect()
    per = {}
    for r in folds:
        per.setdefault(r["label"], []).append(r["count"])
    for counts in per.values():
        assert max(counts) - min(counts) <= 1


def test_smote_rows_lie_between_class_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(i, 0, [float(v) for v in rng.normal(size=2)]) for i in range(1, 21)]
    rows += [(100 + i, 1, [float(v) + 5 for v in rng.normal(size=2)]) for i in range(6)]
    train = spark.createDataFrame(rows, "row_id long, label int, features array<double>")
    out = ft.smote(train, k=3).collect()
    counts = {}
    for r in out:
        counts[r["label"]] = counts.get(r["label"], 0) + 1
    assert counts == {0: 20, 1: 20}
    minority = [np.array(f) for i, lab, f in rows if lab == 1]
    for r in out:
        if not r["synthetic"]:
            continue
        x = np.array(r["features"])
        # Some pair of class-1 rows has x on the segment between them.
        on_segment = False
        for a in minority:
            for b in minority:
                d = b - a
                if np.allclose(d, 0):
                    continue
                u = float(np.dot(x - a, d) / np.dot(d, d))
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(a + u * d, x, atol=1e-9):
                    on_segment = True
        assert on_segment


def test_synthetic_rows_know_nothing_of_the_held_out_fold(spark):
    # Every row has a feature of its own, so a synthetic row shows which two rows it lies between.
    labels = [0] * 30 + [1] * 12 + [2] * 7
    rows = spark.createDataFrame([(i + 1, c, np.eye(49)[i].tolist()) for i, c in enumerate(labels)], "id long, label int, features array<double>")
    out = ft.training_sets(rows, k=3, n_folds=4).collect()
    fold = {r["id"]: r["fold"] for r in out if r["set"] == -1 and not r["synthetic"]}
    assert sorted(fold) == list(range(1, 50))
    for held_out in range(-1, 4):
        inside = [r for r in out if r["set"] == held_out]
        assert {r["id"] for r in inside if not r["synthetic"]} == {i for i in fold if fold[i] != held_out}
        sizes = np.bincount([r["label"] for r in inside])
        assert len(set(sizes)) == 1 and len({r["id"] for r in inside}) == len(inside)
        for r in inside:
            parents = [i + 1 for i in np.flatnonzero(r["features"])]
            assert all(fold[i] != held_out and labels[i - 1] == r["label"] for i in parents) and r["seed_id"] in parents


def test_standardize_uses_training_rows_only(spark):
    df = spark.createDataFrame([(1, "train", 1.0), (2, "train", 3.0), (3, "test", 10.0), (4, "train", 5.0)],
                               "EVENT_ID long, split string, v double")
    out = {r["EVENT_ID"]: r["v"] for r in ft.standardize(df, ["v"], F.col("split") == "train").collect()}
    sd = np.std([1.0, 3.0, 5.0])
    assert out[3] == pytest.approx((10.0 - 3.0) / sd)
    assert np.mean([out[1], out[2], out[4]]) == pytest.approx(0.0)


def _toy_tiers(spark, n=200, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = i % 4
        centre = np.array([label * 3.0, -label * 2.0, 0.0])
        rows.append((i + 1, label, [float(v) for v in centre + rng.normal(scale=0.7, size=3)]))
    return spark.createDataFrame(rows, "id long, label int, features array<double>")


def test_autoencoder_gradients_match_finite_differences():
    widths = [4, 5, 3, 5, 4]
    flat = ae.init_weights(widths, 7)
    x = np.random.default_rng(2).normal(size=(6, 4))
    _, grads = ae._gradients(ae.unflatten(flat, widths), x)
    g = np.concatenate([np.concatenate([gw.ravel(), gb]) for gw, gb in grads])
    eps = 1e-6
    for i in range(0, len(flat), 7):
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        lu = np.mean((ae.forward(ae.unflatten(up, widths), x)[-1] - x) ** 2)
        ld = np.mean((ae.forward(ae.unflatten(down, widths), x)[-1] - x) ** 2)
        assert g[i] == pytest.approx((lu - ld) / (2 * eps), rel=1e-4, abs=1e-7)


def test_encoding_ignores_partitioning_and_equal_rows_agree(spark):
    flat = ae.init_weights(ae.WIDTHS, 5)
    rng = np.random.default_rng(4)
    feats = [[float(v) for v in rng.normal(size=9)] for _ in range(40)]
    feats.append(list(feats[0]))
    rows = spark.createDataFrame(list(enumerate(feats)), "EVENT_ID long, features array<double>")
    a = {r["EVENT_ID"]: r["embedding"] for r in ae.encode(rows, flat).collect()}
    b = {r["EVENT_ID"]: r["embedding"] for r in ae.encode(rows.repartition(6), flat).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert np.allclose(a[k], b[k], rtol=0, atol=0)
        assert len(a[k]) == 6 and all(math.isfinite(v) for v in a[k])
    assert np.array_equal(a[0], a[len(feats) - 1])


def test_rank_quantile_is_interpolated_exactly(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for p in (0.0, 0.5, 0.95, 1.0):
        assert rank_quantile(df, "v", p) == pytest.approx(np.percentile([v for v in vals if v is not None], p * 100))


def test_permuted_copies_shuffle_only_their_slots(spark):
    from squall.plans.models import permuted_copies
    rng = np.random.default_rng(9)
    base = {i: [float(v) for v in rng.integers(0, 1000, size=5)] for i in range(1, 31)}
    rows = spark.createDataFrame([(i, i % 4, f) for i, f in base.items()],
                                 "id long, label int, features array<double>")
    slots = [(0, 1), (2, 2), (4, 1)]
    out = permuted_copies(rows, slots, 5, repeats=2).collect()
    by_perm = {}
    for r in out:
        by_perm.setdefault(r["perm"], []).append(r)
    assert sorted(by_perm) == list(range(6))
    for perm, copy in by_perm.items():
        assert sorted(r["id"] for r in copy) == sorted(base)
        a, n = slots[perm // 2]
        moved = sorted(tuple(r["features"][a:a + n]) for r in copy)
        assert moved == sorted(tuple(f[a:a + n]) for f in base.values())
        for r in copy:
            f = base[r["id"]]
            assert list(r["features"][:a]) == f[:a] and list(r["features"][a + n:]) == f[a + n:]
    # Shuffles differ between repeats of the same slots.
    first = {r["id"]: r["features"][0] for r in by_perm[0]}
    second = {r["id"]: r["features"][0] for r in by_perm[1]}
    assert first != second


def test_only_a_search_builds_training_sets_for_folds(monkeypatch):
    asked = []

    def rows(spark, root, n_folds, smote_k):
        asked.append(n_folds)
        raise InterruptedError

    monkeypatch.setattr(models, "training_rows", rows)
    for family, params in (("random_forest", {}), ("neural_network", None), ("decision_tree", None)):
        with pytest.raises(InterruptedError):
            models.train_tier_model(None, "", family, params=params)
    assert asked == [0, 0, FOLDS_DEFAULT]
