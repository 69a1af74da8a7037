"""Reproducible sampling keyed by row identity.

A row's draw is a 64-bit hash of (id, seed), so the sample does not depend
on partitioning or row order, and every row has the same chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_POW_64 = float(2 ** 64)
# The odd constants of the xxHash64 function.
_P1 = 0x9E3779B185EBCA87
_P2, _P3, _P5 = (np.uint64(p) for p in (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))


def keyed_uniform(id_col: Column, seed: int, salt: int = 0) -> Column:
    """A uniform value in [0, 1) derived from the id and the seed."""
    h = F.xxhash64(id_col, F.lit(seed), F.lit(salt)).cast("double")
    return h / _TWO_POW_64 + 0.5


def salted_hashes(keys: np.ndarray, salt: int) -> np.ndarray:
    """The 64-bit hashes behind ``keyed_uniform(id, seed, salt)``, from ``keys``, the ``xxhash64(id, seed)`` of many rows."""
    h = (keys.view(np.uint64) + (_P5 + np.uint64(4))) ^ np.uint64(salt * _P1 % 2 ** 64)
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * _P2 + _P3
    h ^= h >> np.uint64(33)
    h *= _P2
    h ^= h >> np.uint64(29)
    h *= _P3
    h ^= h >> np.uint64(32)
    return h.view(np.int64)


def uniform_of(hashes: np.ndarray) -> np.ndarray:
    """Uniform values in [0, 1) of signed 64-bit hashes, as ``keyed_uniform`` gives them."""
    return hashes.astype(float) / _TWO_POW_64 + 0.5


def keyed_sample(df: DataFrame, n: int, seed: int = 42, id_col: str = "EVENT_ID") -> DataFrame:
    """Exactly min(n, N) rows without replacement: the n smallest keyed draws.

    A pre-filter on the draw keeps only a little more than the expected
    n/N share before the top-n sort, so the sort touches about n rows, not N.
    If the pre-filter happens to keep fewer than n rows, the full input is used.
    """
    total = df.count()
    if total <= n:
        return df
    draw = keyed_uniform(F.col(id_col), seed)
    keyed = df.withColumn("_draw", draw)
    share = min(1.0, 1.2 * n / total + 64.0 / total)
    candidates = keyed.filter(F.col("_draw") < share)
    if candidates.count() < n:
        candidates = keyed
    return candidates.orderBy("_draw", id_col).limit(n).drop("_draw")
