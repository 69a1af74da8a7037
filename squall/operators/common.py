"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row bound under which a lookup table keyed by data labels is broadcast.
BROADCAST_MAX_ROWS = 100_000


def top_values(df: DataFrame, col: str, n: int, weight: Column | None = None,
               alias: str = "n") -> DataFrame:
    """The ``n`` most frequent (or heaviest) non-null values of ``col``.

    Ties go to the smaller value. The result is bounded by ``n`` rows, so it
    may be broadcast into joins.
    """
    metric = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(metric.alias(alias))
            .orderBy(F.desc(alias), F.asc(col)).limit(n))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its counted rows are at most ``max_rows``.

    For lookup tables keyed by labels from the data (states, event types,
    landed files): they are small in practice, but nothing in the data
    promises it, so the table is persisted, counted, and joined by shuffle
    when it is larger than the bound.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def rank_small(df: DataFrame, order: list[Column], name: str = "rank",
               partition: list[str] | None = None) -> DataFrame:
    """Row number over an already aggregated (small) table."""
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def exact_quantiles(col: Column, probs: list[float]) -> Column:
    """Linearly interpolated quantiles at position p*(n-1) (exact)."""
    return F.percentile(col, probs)


def adjusted_skewness(col: Column) -> Column:
    """Sample skewness G1 = g1 * sqrt(n(n-1))/(n-2); null when n < 3 or no spread."""
    n = F.count(col).cast("double")
    g1 = F.skewness(col)
    return F.when((n >= 3) & (F.var_pop(col) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def value_grid(df: DataFrame, col: str, values: list, value_type: str) -> DataFrame:
    """Each row of ``df`` repeated once per listed value of a new column."""
    return df.withColumn(col, F.explode(F.array(*[F.lit(v).cast(value_type) for v in values])))
