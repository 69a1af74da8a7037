"""Bounded samples of labelled documents, and calibration of raw scores against labels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_SALT = 29


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int) -> DataFrame:
    """About ``most`` labelled documents, or all when there are fewer: (doc_id, text, label).

    ``held_out`` rows and rows without a label never enter. Membership depends on the document's id only.
    """
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).where(F.col("label").isNotNull() & ~held_out)
    share = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(SAMPLE_SALT)), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # bounded by ``most``


def part_of(buckets: int) -> Column:
    """Splits a sample into ``buckets`` parts by id, independently of the held-out rule."""
    return F.pmod(F.xxhash64("doc_id", F.lit(SAMPLE_SALT + 1)), F.lit(buckets))


def isotonic_curve(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rising step curve from ``raw`` scores to the share of label 1, as its corner points.

    One pseudo-row of each label is spread over the sample, so that no score becomes fully certain.
    """
    rows = scored.agg(F.count("*").alias("n"), F.avg("label").alias("share")).first()
    if not rows["n"]:
        return np.array([0.0]), np.array([0.5])
    model = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored.select("raw", "label"))
    values = np.asarray(model.predictions.toArray())
    smoothing = 1.0 / (rows["n"] + 2)
    return np.asarray(model.boundaries.toArray()), np.clip(values, smoothing, 1 - smoothing)


def on_curve(raw: Column, corners: np.ndarray, values: np.ndarray) -> Column:
    """The curve's value at each raw score, straight between its corner points."""
    return F.pandas_udf(lambda raws: pd.Series(np.interp(raws, corners, values)), "double")(raw)
