"""Connected components of an edge table, as iterated DataFrame joins.

Alternating large-star and small-star rounds (Kiveris et al., 2014) turn
every component into a star around its smallest node in O(log^2 n)
rounds. Every table is keyed by optional extra columns, so many
independent graphs (for example, one per parameter setting) are solved in
the same rounds. Each round's edges are stored, which keeps the plan
small and lets a lost executor recompute one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.operators.ordering import stored
from squall.session import checkpoint_dir_of


def _both_ways(edges: DataFrame, keys: list[str]) -> DataFrame:
    rev = edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v"))
    return edges.select(*keys, "u", "v").unionByName(rev).filter(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame, keys: list[str]) -> DataFrame:
    m = e.groupBy(*keys, "u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    new = e.join(m, [*keys, "u"]).filter(F.col("v") > F.col("u")).select(*keys, F.col("v").alias("u"),
                                                                             F.col("m").alias("v"))
    return _both_ways(new, keys)


def _small_star(e: DataFrame, keys: list[str]) -> DataFrame:
    lower = e.filter(F.col("v") < F.col("u"))
    m = lower.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    joined = lower.join(m, [*keys, "u"])
    moved = joined.select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select(*keys, "u", F.col("m").alias("v"))
    return _both_ways(moved.unionByName(own), keys)


def _signature(e: DataFrame, keys: list[str]) -> tuple:
    row = e.agg(F.count(F.lit(1)).alias("n"),
                F.sum(F.xxhash64(*keys, "u", "v") % 1000003).alias("h")).first()
    return row["n"], row["h"]


def connected_components(nodes: DataFrame, edges: DataFrame, keys: list[str] | None = None,
                         max_rounds: int = 64) -> DataFrame:
    """Smallest node id of each node's component.

    ``nodes``: (keys..., u); ``edges``: (keys..., u, v), either direction.
    Returns (keys..., u, component). Raises if ``max_rounds`` do not complete them.
    """
    keys = keys or []
    spark = nodes.sparkSession
    can_store = checkpoint_dir_of(spark) is not None
    e = _both_ways(edges, keys)
    if can_store:
        e = stored(e)
    previous = _signature(e, keys)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e, keys), keys)
        if can_store:
            e = stored(e)
        current = _signature(e, keys)
        if current == previous:
            break
        previous = current
    else:
        raise RuntimeError(f"components are not complete after {max_rounds} rounds")
    label = e.groupBy(*keys, "u").agg(F.least(F.col("u"), F.min("v")).alias("component"))
    return (nodes.select(*keys, "u").distinct().join(label, [*keys, "u"], "left")
            .select(*keys, "u", F.coalesce(F.col("component"), F.col("u")).alias("component")))
