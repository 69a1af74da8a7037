"""Bootstrap intervals against resamples written out row by row."""

import random

import numpy as np
from pyspark.sql import functions as F

from squall.operators import evaluation as ev
from squall.operators.sampling import keyed_uniform, salted_hashes, uniform_of


def test_draws_in_tasks_equal_those_of_the_column(spark):
    rows = spark.range(-50, 50).select(F.xxhash64("id", F.lit(42)).alias("key"), *[keyed_uniform(F.col("id"), 42, s).alias(f"u{s}") for s in (0, 1, 999)])
    rows = rows.toPandas()
    for salt in (0, 1, 999):
        assert np.array_equal(uniform_of(salted_hashes(rows["key"].to_numpy(), salt)), rows[f"u{salt}"])


def test_counts_are_poisson():
    draws = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 200_000)
    draws[:2] = -2 ** 63, 2 ** 63 - 1
    assert np.array_equal(ev._poisson_counts(draws), np.searchsorted(ev._POISSON_EDGES, uniform_of(draws), side="right"))


def test_intervals_equal_those_of_written_out_resamples(spark):
    """Scores with many ties, some in every task, a missing one, and a model of a single row."""
    draw, rows = random.Random(5), []
    for model, levels in (("coarse", 3), ("fine", 1000)):
        for event in range(150):
            scores = [draw.randrange(levels) / levels for _ in range(4)]
            rows.append((model, event, draw.randrange(4), draw.randrange(4), scores if event else [None, *scores[1:]]))
    rows.append(("single", 1, 0, 0, [1.0, 0.0, 0.0, 0.0]))
    pred = spark.createDataFrame(rows, "model string, event_id long, label int, prediction int, probability array<double>")
    n_boot = 40
    edge = [float(e) for e in ev._POISSON_EDGES]
    reps = pred.withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(n_boot - 1)))).withColumn("u", keyed_uniform(F.col("event_id"), 42, F.col("rep")))
    reps = reps.withColumn("w", sum((F.col("u") >= e).cast("double") for e in edge)).where("w > 0")
    keys = ["model", "rep"]
    values = (ev.label_metrics(ev.confusion_counts(reps, keys, F.col("w")), keys)
              .join(ev.macro_auc(ev.long_scores(reps, keys, weight=F.col("w")), keys), keys)
              .join(reps.groupBy(*keys).agg(F.count_distinct("label").alias("labels")), keys).where("labels > 1").toPandas())
    found = {(r.model, r.metric): r for r in ev.bootstrap_ci(pred, n_boot, rows_at_once=25).collect()}
    assert len(found) == 12
    for (model, metric), row in found.items():
        wanted = values[values["model"] == model][metric]
        assert row.n_used == len(wanted)
        if len(wanted):
            assert np.allclose([row.lower, row.upper], np.percentile(wanted, [2.5, 97.5]), atol=1e-12)
        else:
            assert row.lower is None and row.upper is None
