"""Near-duplicate embeddings by counting collisions in one-dimensional projections.

1. Equal vectors with equal labels are one group from the start.
2. Large inputs are first cut into cells by the sides of a few projections.
   Vectors close to a cut go to both sides, so hardly any near pair is parted.
3. In a cell every vector is projected on many random directions, each of them
   sorted. Around each vector lies a window on each direction; vectors that
   share enough windows with it are compared exactly. The count asked for
   follows from the recall wanted at the smallest cosine that links.
4. Tasks return the number of links of each vector and one edge per vector to
   the smallest one it is connected with, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.tables import kept_on_disk, read_table
from squall.llm.vectors import as_matrix, is_finite
from squall.operators.components import connected_components

COSINE = 0.98
RECALL = 0.998
PROJECTIONS = 24
# Half a window's width, and the reach over a cut, in standard deviations of a near pair's distance on a projection.
WINDOW, OVER_CUT = 0.8, 1.0
# Vectors of an average cell, and the most that one task compares with as many others.
CELL_VECTORS = 16384
BLOCK_VECTORS = 4096


def directions(count: int, width: int, seed: int) -> np.ndarray:
    """Random normal directions, as columns, the same in every task."""
    return np.random.default_rng(seed).normal(size=(width, count))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def apart(cosine: float) -> float:
    """Standard deviation of the distance between two unit vectors of this cosine on a random normal direction."""
    return math.sqrt(max(2 - 2 * cosine, 1e-12))


def collisions_needed(projections: int = PROJECTIONS, window: float = WINDOW, recall: float = RECALL) -> int:
    """Most collisions that a pair at the threshold still reaches with chance ``recall``."""
    hit = math.erf(window / math.sqrt(2))
    missed = 0.0
    for count in range(projections + 1):
        missed += math.comb(projections, count) * hit ** count * (1 - hit) ** (projections - count)
        if missed > 1 - recall:
            return count
    return projections


def links_between(queries: np.ndarray, others: np.ndarray, cosine: float) -> Iterator[np.ndarray]:
    """For each query, in order, the indexes of the other unit vectors with at least this cosine."""
    sides = directions(PROJECTIONS, queries.shape[1], seed=1)
    width, needed = WINDOW * apart(cosine), collisions_needed()
    projected = (others @ sides).T
    order = np.argsort(projected, axis=1)
    places = (queries @ sides).T
    windows = [(np.searchsorted(line[by], at - width), np.searchsorted(line[by], at + width, side="right"))
               for line, by, at in zip(projected, order, places)]
    count = np.zeros(len(others), dtype=np.uint8)
    for i, query in enumerate(queries):
        count[:] = 0
        for by, (first, end) in zip(order, windows):
            count[by[first[i]:end[i]]] += 1
        near = np.flatnonzero(count >= needed)
        yield near[others[near] @ query >= cosine]


CELLS = "label string, width int, cell long, near_cuts long, node long, copies long, embedding array<double>"
FOUND = pa.schema({"node": pa.int64(), "links": pa.int64(), "root": pa.int64()})


def in_cells(groups: DataFrame, cosine: float, cell_vectors: int) -> DataFrame:
    """Every vector in each cell that it belongs to. ``near_cuts`` tells by bits which cuts it is close to."""
    cuts = max(0, math.ceil(math.log2(max(1, groups.count()) / cell_vectors)))

    def sides(batch: pa.RecordBatch) -> np.ndarray:
        lines = np.zeros((batch.num_rows, cuts))
        widths = batch["width"].to_numpy()
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            lines[rows] = unit(as_matrix(batch["embedding"].take(pa.array(rows)))) @ directions(cuts, width, seed=2)
        return lines

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(range(cuts), pa.int32()), sides(batch).sum(axis=0), pa.array([batch.num_rows] * cuts, pa.int64())],
                                  names=["cut", "total", "n"])

    middle = np.zeros(cuts)
    if cuts:
        means = groups.mapInArrow(totals, "cut int, total double, n long").groupBy("cut").agg(F.sum("total") / F.sum("n"))
        for cut, mean in means.collect():  # one row per cut
            middle[cut] = mean

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.int64(1) << np.arange(cuts, dtype=np.int64)
        for batch in batches:
            lines = sides(batch) - middle
            near = np.abs(lines) <= OVER_CUT * apart(cosine)
            row, cell = np.arange(batch.num_rows), (lines > 0) @ bits if cuts else np.zeros(batch.num_rows, dtype=np.int64)
            for cut in range(cuts):
                both = near[row, cut]
                row, cell = np.concatenate([row, row[both]]), np.concatenate([cell, cell[both] ^ bits[cut]])
            near_cuts = near @ bits if cuts else np.zeros(batch.num_rows, dtype=np.int64)
            rows = batch.take(pa.array(row))
            yield pa.record_batch([rows["label"], rows["width"], cell.astype(np.int64), near_cuts[row].astype(np.int64), rows["node"], rows["copies"],
                                   rows["embedding"]], names=["label", "width", "cell", "near_cuts", "node", "copies", "embedding"])

    return groups.mapInArrow(deal, CELLS)


def link_vectors(groups: DataFrame, cosine: float = COSINE, cell_vectors: int = CELL_VECTORS, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """(node, links, root): links of each vector found in one task, weighted by copies, and the smallest vector connected with it there.

    A node has a row for every task that saw it. ``groups``: label, width, node, copies and embedding of distinct vectors.
    """
    cells = kept_on_disk(in_cells(groups, cosine, cell_vectors))
    key = ["label", "width", "cell"]
    large = cells.groupBy(*key).count().where(F.col("count") > block_vectors).select(
        *key, F.ceil(F.col("count") / block_vectors).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = (cells.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")).drop("blocks", "other"))

    def link(rows: pa.Table) -> pa.Table:
        cell, near_cuts = rows["cell"][0].as_py(), rows["near_cuts"].to_numpy()
        first, second, own = rows["first"][0].as_py(), rows["second"][0].as_py(), rows["own"].to_numpy()
        vectors, node, copies = unit(as_matrix(rows["embedding"])), rows["node"].to_numpy(), rows["copies"].to_numpy()
        here, there = np.flatnonzero(own == first), np.flatnonzero(own == second)
        links, root = np.zeros(len(node), dtype=np.int64), node.copy()
        for i, found in zip(here, links_between(vectors[here], vectors[there], cosine)):
            found = there[found]
            # A pair close to a cut meets on both sides of it and counts on the lower one.
            found = found[(found != i) & (near_cuts[found] & near_cuts[i] & cell == 0)]
            links[i] += copies[found].sum()
            if first != second:
                links[found] += copies[i]
            if len(found):
                roots = np.unique(np.append(root[found], root[i]))
                if len(roots) > 1:
                    root[np.isin(root, roots)] = roots[0]
        return pa.table([node, links, root], schema=FOUND)

    return pairs.groupBy(*key, "first", "second").applyInArrow(link, "node long, links long, root long")


def near_vectors(rows: DataFrame, cosine: float = COSINE, cell_vectors: int = CELL_VECTORS, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Links among vectors of the same label: one row (vec_id, n_links, component_id, kept) for each row.

    ``n_links`` counts the other rows with at least this cosine, ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the row with that id. Null labels, and vectors that are null, empty, zero or not finite, link with nothing, nor do
    vectors of different length. Equal vectors link, however many. Ids should be unique: rows that share one share its links, and rows
    without an id link with nothing and are kept.
    """
    rows = rows.select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    groups = kept_on_disk(rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                          .select("label", F.size("embedding").alias("width"), "node", "copies", "embedding"))
    found = kept_on_disk(link_vectors(groups, cosine, cell_vectors, block_vectors))
    edges = found.where("node != root").select(F.col("node").alias("u"), F.col("root").alias("v")).distinct()
    ends = edges.select("u").union(edges.select("v")).distinct()
    components = connected_components(ends, edges).select(F.col("u").alias("node"), "component")
    linked = (groups.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node").join(components, "node", "left")
              .select("label", "embedding", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    # Copies of one vector may be many: Spark splits such a part of this join, since the other side has one row for it.
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return (rows.join(linked, ["label", "embedding"], "left")
            .select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings with equal labels, at a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, folder, "embeddings"))
