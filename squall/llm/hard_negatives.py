"""Hard negatives for contrastive training, by threshold joins over embeddings.

For an anchor and each of its positives (the most similar vectors with its
label), hard negatives are the most similar vectors with other labels, inside a
window just below the positive's score.

1. The search starts with a high threshold. Windows that aren't full then go
   on to a lower one, so most anchors never see the mass of unlike vectors.
2. A task indexes its vectors by component, the strongest first. It leaves out
   the tail of a vector whose norm is too small to reach the threshold alone.
3. Scores add up component by component. A vector leaves when its sum and the
   norms of what remains can't reach the threshold of any anchor; those left
   are scored in full.
4. Each task returns its best vectors for each window, and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.llm.tables import kept_on_disk, read_table
from squall.llm.vectors import as_matrix, is_finite, of_common_length

POSITIVES = NEGATIVES = 5
# Thresholds as shares of the highest score that a window can hold; the last search takes whole windows.
POSITIVE_LEVELS, NEGATIVE_LEVELS = (0.6, 0.35), (0.95, 0.85)
PART_VECTORS, BLOCK_ANCHORS = 16384, 8192
# Anchors with like thresholds that share an index, and components that are added at a time.
TOGETHER, STEP = 64, 8
NO_LIMIT = 2 ** 62
HITS = pa.schema({"anchor_id": pa.int64(), "window": pa.int32(), "found_id": pa.int64(), "score": pa.int64()})


def norms_from(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector's components from every place on; 0 at the end."""
    squares = np.cumsum(vectors[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(vectors), 1))]))


def reaching(vectors: np.ndarray, anchors: np.ndarray, thresholds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Finds all pairs whose inner product reaches the anchor's threshold.

    Yields (anchors, vectors, scores): indexes of some anchors, of the vectors that reach one of them, and all scores between these two.
    Scores are exact for whole numbers as long as they stay below 2**53.
    """
    width = vectors.shape[1]
    strongest = np.argsort(-(vectors ** 2).sum(axis=0), kind="stable")
    vectors, anchors = vectors[:, strongest], anchors[:, strongest]
    rest, anchor_rest = norms_from(vectors), norms_from(anchors)
    need = (thresholds - 0.5) / np.maximum(anchor_rest[:, 0], 1e-300)
    by_need = np.argsort(-need, kind="stable")
    for start in range(0, len(anchors), TOGETHER):
        some = by_need[start:start + TOGETHER]
        wanted, least = thresholds[some] - 0.5, need[some].min()
        indexed = (rest[:, :-1] >= least).sum(axis=1) if least > 0 else np.full(len(vectors), width)
        indexed = np.minimum(-(-indexed // STEP) * STEP, width)
        left = np.argsort(-indexed, kind="stable")[:np.count_nonzero(indexed)]
        index, score = vectors[left], np.zeros((len(left), len(some)))
        for at in range(0, width, STEP):
            listed = np.count_nonzero(indexed[left] > at)
            if not listed:
                break
            score[:listed] += index[:listed, at:at + STEP] @ anchors[some, at:at + STEP].T
            if least > 0:
                done = np.minimum(indexed[left], at + STEP)
                stays = (score + rest[left, done][:, None] * anchor_rest[some][:, done].T >= wanted).any(axis=1)
                if stays.mean() < 0.7 or at + STEP >= width:
                    left, index, score = left[stays], index[stays], score[stays]
        yield some, left, index @ anchors[some].T


def best_of_windows(anchor: np.ndarray, found: np.ndarray, found_id: np.ndarray, score: np.ndarray, lows: np.ndarray, highs: np.ndarray,
                    most: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each window, the pairs with the ``most`` highest scores of every anchor in it, ties by smaller id."""
    order = np.lexsort((found_id[found], -score, anchor))
    anchor, score = anchor[order], score[order]
    for window in range(lows.shape[1]):
        inside = np.flatnonzero((score >= lows[anchor, window]) & (score <= highs[anchor, window]))
        begins = np.append(True, np.diff(anchor[inside]) != 0)[:len(inside)]
        at = np.arange(len(inside))
        rank = at - np.maximum.accumulate(np.where(begins, at, 0))
        yield window, order[inside[rank < most]]


def search(rows: DataFrame, anchors: DataFrame, windows: DataFrame, same_label: bool, levels: tuple[float, ...], most: int) -> DataFrame:
    """The ``most`` best rows of every window: (anchor_id, window, rank, found_id, score), fewer where a window holds fewer.

    ``windows``: anchor_id, window and the lowest and highest score that it takes.
    """
    parts = max(1, -(-rows.count() // PART_VECTORS))
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    # Keys of both sides must have the same types, or equal groups go to different tasks.
    dealt = (rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    longest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))).first()[0] or 0.0

    def look(level: float | None):
        def run(here: pa.Table, wanted: pa.Table) -> pa.Table:
            tables = [HITS.empty_table()]
            if not here.num_rows or not wanted.num_rows:
                return tables[0]
            vectors, labels, ids = as_matrix(here["vector"]), here["label"].to_numpy(), here["vec_id"].to_numpy()
            queries, anchor_id, anchor_label = as_matrix(wanted["query"]), wanted["anchor_id"].to_numpy(), wanted["anchor_label"].to_numpy()
            asked = wanted["windows"].to_pylist()
            names = np.array([[w["window"] for w in row] + [-1] * (POSITIVES - len(row)) for row in asked], dtype=np.int32)
            lows = np.array([[w["low"] for w in row] + [NO_LIMIT] * (POSITIVES - len(row)) for row in asked], dtype=float)
            highs = np.array([[w["high"] for w in row] + [-NO_LIMIT] * (POSITIVES - len(row)) for row in asked], dtype=float)
            if level is not None:
                reachable = np.minimum(highs, np.sqrt(longest) * np.linalg.norm(queries, axis=1)[:, None])
                lows = np.maximum(lows, np.ceil(level * reachable))
            for some, left, score in reaching(vectors, queries, lows.min(axis=1)):
                fits = (labels[left][:, None] == anchor_label[some]) == same_label
                fits &= (ids[left][:, None] != anchor_id[some]) & (score >= lows[some].min(axis=1))
                row, column = np.nonzero(fits)
                anchor, score = some[column], score[row, column]
                for window, best in best_of_windows(anchor, left[row], ids, score, lows, highs, most):
                    tables.append(pa.table([anchor_id[anchor[best]], names[anchor[best], window], ids[left[row[best]]], score[best].astype(np.int64)],
                                           schema=HITS))
            return pa.concat_tables(tables)
        return run

    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    found = []
    for level in (*levels, None):
        asked = windows.groupBy("anchor_id").agg(F.collect_list(F.struct("window", "low", "high")).alias("windows"))  # a few for each anchor
        queries = (anchors.join(asked, "anchor_id").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
                   .withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int")))
        hits = dealt.groupBy("part", "block").cogroup(queries.groupBy("part", "block")).applyInArrow(
            look(level), "anchor_id long, window int, found_id long, score long")
        hits = kept_on_disk(hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most))
        full = hits.where(F.col("rank") == most).select("anchor_id", "window")
        found.append(hits if level is None else hits.join(full, ["anchor_id", "window"]))
        windows = kept_on_disk(windows.join(full, ["anchor_id", "window"], "left_anti"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def hard_negatives(rows: DataFrame, is_anchor: Column, least_percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` picks by ``vec_id``.

    ``rows``: vec_id, label and ``vector`` of whole numbers. Scores are inner products; ties go to the smaller id. Positives are the best
    ``POSITIVES`` other rows of the anchor's label, negatives the best ``NEGATIVES`` rows of other labels that score at most as much as the
    positive and at least ``least_percent`` of it, so a positive with a negative score has none. Rows with a null id, label or vector take no
    part, nor do vectors of another length than most. Of rows with one id, the one with the smallest label and vector counts.
    """
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
    rows = rows.where("vec_id is not null and label is not null and vector is not null")
    rows = kept_on_disk(of_common_length(rows, "vector").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                        .select("vec_id", "row.label", "row.vector"))
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("query"))
    whole = anchors.select("anchor_id", F.lit(0).alias("window"), F.lit(-NO_LIMIT).alias("low"), F.lit(NO_LIMIT).alias("high"))
    positives = kept_on_disk(search(rows, anchors, whole, True, POSITIVE_LEVELS, POSITIVES).select(
        "anchor_id", F.col("rank").alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    below = positives.where("positive_score >= 0").select("anchor_id", "window", F.expr(f"({least_percent} * positive_score + 99) div 100").alias("low"),
                                                          F.col("positive_score").alias("high"))
    negatives = search(rows, anchors, below, False, NEGATIVE_LEVELS, NEGATIVES)
    return positives.join(negatives, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, on components cut down to 256 levels per unit.

    Each seventh vector moves to the next of the ten labels first. These wrongly labelled neighbours are what the search must cope with.
    """
    rows = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")) & F.col("label").isNotNull())
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    return hard_negatives(rows.select("vec_id", label.alias("label"), vector.alias("vector")), F.col("vec_id") % 100 == 0)
