"""Whitening of embeddings by a covariance over their distinct vectors.

1. Equal vectors are grouped, with the number of their copies. A vector weighs
   as much as it has copies, or one, so that copies don't bend the space.
2. Every task centres its distinct vectors and multiplies them with each other;
   Spark adds the products up to the covariance. Only this square matrix of the
   vectors' length and its eigenvectors pass the driver.
3. Each distinct vector is whitened once and joined back to the rows that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.tables import kept_on_disk, read_table
from squall.llm.vectors import as_lists, is_finite, of_common_length

COMPONENTS = 16
# A direction with a smaller share of the variance is constant but for rounding; it can't be whitened.
NO_VARIANCE = 1e-12
WHITE = "vec_id long, whitened array<double>, deviation decimal(38,0)"


@dataclass
class Whitening:
    """Total weight and exact sums of the fitted vectors, their main directions (as columns) and variances."""

    weight: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Whole-number vectors less the mean, from exact differences as long as these fit 64 bits."""
        return self.differences(vectors).astype(float) / self.weight

    def differences(self, vectors: np.ndarray) -> np.ndarray:
        """``weight`` times each vector less the sums, exact."""
        most = max([abs(s) for s in self.sums], default=0) + self.weight * max(int(np.abs(vectors).max(initial=0)), 1)
        kind = np.int64 if most < 2 ** 62 else object
        return vectors.astype(kind) * self.weight - np.array(self.sums, dtype=kind)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.directions / np.sqrt(self.variances))


def whole_numbers(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def second_moments(distinct: DataFrame, width: int, values) -> np.ndarray:
    """Weighted sum of v v' over ``values`` (a matrix for a matrix of vectors), added up by Spark."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            found = values(whole_numbers(batch["x"]))
            total += (found * batch["weight"].to_numpy()[:, None]).T @ found
        yield pa.record_batch([pa.array(range(width), pa.int32()), as_lists(total)], names=["i", "products"])

    cells = (distinct.select("x", "weight").mapInArrow(products, "i int, products array<double>")
             .select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product").alias("product")))
    found = np.zeros((width, width))
    for cell in cells.collect():  # as many cells as the square of the vectors' length
        found[cell["i"], cell["j"]] = cell["product"]
    return found


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits distinct whole-number vectors ``x`` with their ``weight``. None for an empty table."""
    sums = distinct.select("weight", F.posexplode("x").alias("i", "value")).groupBy("i").agg(
        F.sum(F.col("value").cast("decimal(19,0)") * F.col("weight")).alias("total"), F.sum("weight").alias("weight")).orderBy("i").collect()
    if not sums:
        return None
    width = len(sums)
    fit = Whitening(int(sums[0]["weight"]), [int(row["total"]) for row in sums], np.eye(width), np.ones(width), 0.0)
    covariance = second_moments(distinct, width, fit.centred) / fit.weight
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    total = float(np.trace(covariance))
    main = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > NO_VARIANCE * total]
    fit.directions, fit.variances, fit.total_variance = directions[:, main], variances[main], total
    return fit


def whitened_vectors(rows: DataFrame, by_copies: bool = False, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None, float]:
    """Whitens ``x``, a vector of whole numbers, of rows with a ``vec_id``.

    Returns one row per input row with ``whitened`` (its main components with unit variance, the strongest
    first) and ``deviation`` (exact squared distance from the mean, times the squared weight of the fit); the fit; and the
    largest difference between the whitened vectors' covariance and the identity. Vectors weigh one each, or as much as they
    have copies. Left out are null vectors and those whose length most others don't have. Directions without
    variance aren't whitened, so a single distinct vector has no components. Repeated ids are kept.
    """
    rows = of_common_length(rows.select("vec_id", "x").where("x is not null"), "x")
    weight = F.count("*") if by_copies else F.lit(1).cast("long")
    distinct = kept_on_disk(rows.groupBy("x").agg(weight.alias("weight")))
    fit = fit_whitening(distinct, components)
    if fit is None:
        return rows.sparkSession.createDataFrame([], WHITE), None, 0.0

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_numbers(batch["x"])
            apart = fit.differences(vectors)
            if apart.dtype != object and float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] > 2.0 ** 62:
                apart = apart.astype(object)
            deviation = pa.array([int(d) for d in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
            yield pa.record_batch([batch["x"], as_lists(fit.whiten(vectors)), deviation], names=["x", "whitened", "deviation"])

    white = distinct.select("x").mapInArrow(whiten, "x array<long>, whitened array<double>, deviation decimal(38,0)")
    found = len(fit.variances)
    spread = second_moments(distinct, found, fit.whiten) / fit.weight if found else np.zeros((0, 0))
    # Copies of one vector may be many: Spark splits such a part of this join, since the other side has one row for it.
    joined = rows.join(white, "x").select("vec_id", "whitened", "deviation")
    return joined, fit, float(np.abs(spread - np.eye(found)).max(initial=0.0))


def as_whole_numbers(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Components cut down to ``steps`` levels per unit and moved by ``offset``; null where that exceeds 64 bits."""
    return F.transform(vector, lambda c: F.try_add(F.floor(c.cast("double") * steps), F.lit(offset).cast("long")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened main components of all embeddings, one row for each vector and component.

    Rows whose vector is null, empty or holds a null or non-finite component are left out. Each distinct vector has the same weight.
    ``deviation`` is null where it exceeds 64 bits.
    """
    vectors = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")))
    white, fit, error = whitened_vectors(vectors.select("vec_id", as_whole_numbers(F.col("embedding")).alias("x")))
    explained = [float(v / fit.total_variance) for v in fit.variances] if fit else []
    shares = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    return (white.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), F.expr("try_cast(deviation as bigint)").alias("deviation"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.weight if fit else 0).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
