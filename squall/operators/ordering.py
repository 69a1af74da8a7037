"""Consecutive positions in a global sort order, for skew-proof "next row" logic.

A window partitioned by a group key puts the whole group in one task; one
storm episode can hold a large share of all rows. Instead the rows are
range-partitioned on (group, order keys), which splits a hot group over many
partitions, sorted within partitions, and numbered 0..N-1 from per-partition
counts. The numbered table is checkpointed so every later read sees the
same numbering. The k-th successor of a row is then an equi-join on
``position + k`` with the same group - a join on a unique key, never skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squall.session import checkpoint_dir_of, scratch_path

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder (lineage cut, stable on retries)."""
    if checkpoint_dir_of(df.sparkSession):
        return df.checkpoint(eager=True)
    raise RuntimeError("a checkpoint folder (spark.checkpoint.dir) is required")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table and read back, in any order.

    A checkpoint keeps the size that Spark guessed for its plan. Joined round after round, the guesses multiply until planning
    takes longer than the work. A table has its true size.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def global_positions(df: DataFrame, group: str, order: list[Column], n_partitions: int | None = None,
                     name: str = "_pos") -> DataFrame:
    """``df`` with a consecutive 0-based position in (group, *order) order."""
    spark = df.sparkSession
    parts = n_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = (df.repartitionByRange(parts, F.col(group), *order)
               .sortWithinPartitions(F.col(group), *order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = checkpointed(ordered)
    counts = {r["_pid"]: r["count"] for r in ordered.groupBy("_pid").count().collect()}
    offsets, running = {}, 0
    for pid in sorted(counts):
        offsets[pid] = running
        running += counts[pid]
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) \
        if offsets else F.create_map(F.lit(0), F.lit(0))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    return ordered.withColumn(name, (F.element_at(offset_map, F.col("_pid")) + local).cast("long")) \
        .drop("_pid", "_mid")


def successors(positioned: DataFrame, group: str, value: str, steps: int, pos: str = "_pos") -> DataFrame:
    """Each row's value and the values of its next ``steps`` rows in the same group.

    Output columns ``v0`` (the row's own value) to ``v{steps}``; rows without
    a full run of successors in their group are dropped.
    """
    base = positioned.select(F.col(group).alias("_g"), F.col(pos).alias("_p"), F.col(value).alias("v0"))
    out = base
    for k in range(1, steps + 1):
        nxt = positioned.select(F.col(group).alias("_g"), (F.col(pos) - k).alias("_p"), F.col(value).alias(f"v{k}"))
        out = out.join(nxt, ["_g", "_p"], "inner")
    return out.withColumnRenamed("_g", group).drop("_p")


def rank_quantile(df: DataFrame, col: str, p: float) -> float | None:
    """Linearly interpolated quantile at position p*(n-1), found by global rank.

    The column is range-partitioned and numbered (no single task holds all
    values); only the one or two rows at the bracketing ranks reach the driver.
    """
    values = df.select(F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull()) \
        .withColumn("_g", F.lit(0))
    n = values.count()
    if n == 0:
        return None
    pos = p * (n - 1)
    lo, hi = int(pos // 1), min(int(pos // 1) + 1, n - 1)
    ranked = global_positions(values, "_g", [F.col("_v")])
    got = {r["_pos"]: r["_v"] for r in ranked.filter(F.col("_pos").isin(lo, hi)).select("_pos", "_v").collect()}
    return float(got[lo] + (pos - lo) * (got[hi] - got[lo]))
