"""Mixing of sources to target weights by Pareto order sampling.

A source whose target is f times its own size contributes floor(f) certain
copies of every document. The rest is drawn by Pareto order sampling (Rosen,
1997): documents are ranked by their random odds u/(1-u) divided by their
inclusion odds p/(1-p), and the lowest ranks are taken until the words reach
the target. Odds come from a hash of the document, so reruns agree.

Everything is DataFrame expressions. The rank cut of a source is found from
word totals of rank bins, then inside one bin only, so no task ever sorts the
documents of a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.llm.tables import WORD_PATTERN, kept_on_disk, read_table
from squall.operators.common import broadcast_if_small

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
RANK_BINS = 4096
SEED = 17


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: float = MOST_COPIES) -> DataFrame:
    """(source, source_size) with the words each source should give: ``target``.

    Sources in code point order, null last, take the weights in turn and share the words of all. No target
    exceeds ``most_copies`` times its source; what is cut goes to the others by weight. The common level of
    words per unit of weight is read off a running sum over the sources (one row each).
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * most_copies
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1))
                .withColumn("cap", cap.cast("double")))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (weighted.withColumn("level", (F.sum("source_size").over(every) - before) / open_weight)
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _rank(odds: Column, seed: int) -> Column:
    """Random odds over inclusion odds, as the share r/(1+r) so that it lies between 0 and 1."""
    random, inclusion = _draw(seed) / (1 - _draw(seed)), odds / (1 - odds)
    return random / (random + inclusion)


def mixing_plan(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: float = MOST_COPIES,
                seed: int = SEED) -> DataFrame:
    """What each source gives: (source, source_size, target, copies, odds, cut, closes, closing_id).

    Every document is taken ``copies`` times. It is drawn once more if it fits into the missing words and its
    rank is at most ``cut``. If a document that is not drawn, of any size, brings the source nearer its target,
    ``closes`` is true and the best such document is ``closing_id``. ``documents`` needs (doc_id, source, size).
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = (source_targets(sizes, weights, most_copies).withColumn("copies", F.floor(rate + 1e-12))
               .withColumn("odds", F.greatest(rate - F.col("copies"), F.lit(0.0)))
               .withColumn("missing", F.col("odds") * F.col("source_size")))
    targets = broadcast_if_small(targets.withColumnRenamed("source", "of"))
    ranked = (documents.join(targets, F.col("source").eqNullSafe(F.col("of")))
              .select("of", "missing", "doc_id", "size", _rank(F.col("odds"), seed).alias("rank"))
              .withColumn("bin", F.floor(F.col("rank") * RANK_BINS)))
    fitting = ranked.where("size <= missing")
    bins = (fitting.groupBy("of", "missing", "bin").agg(F.sum("size").alias("words"), F.max("rank").alias("rank"))
            .withColumn("words", F.sum("words").over(Window.partitionBy("of").orderBy("bin"))))
    full = F.when(F.col("words") <= F.col("missing"), F.struct("words", "rank"))
    split = broadcast_if_small(
        bins.groupBy(F.col("of").alias("split_of"))
        .agg(F.min(F.when(full.isNull(), F.col("bin"))).alias("split_bin"), F.max(full).alias("full"))
        .select("split_of", "split_bin", F.coalesce("full.words", F.lit(0)).alias("full_words"),
                F.coalesce("full.rank", F.lit(-1.0)).alias("full_rank")))
    inside = (fitting.join(split, F.col("of").eqNullSafe(F.col("split_of")) & (F.col("bin") == F.col("split_bin")))
              .withColumn("words", F.col("full_words") + F.sum("size").over(Window.partitionBy("of").orderBy("rank")))
              .where("words <= missing").groupBy(F.col("of").alias("inside_of"))
              .agg(F.max("rank").alias("last_rank"), F.max("words").alias("last_words")))
    cuts = broadcast_if_small(
        split.join(inside, F.col("split_of").eqNullSafe(F.col("inside_of")), "left")
        .select(F.col("split_of").alias("cut_of"), F.coalesce("last_rank", "full_rank").alias("cut"),
                F.coalesce("last_words", "full_words").alias("given")))
    # A source without a fitting document has no cut. Rows that share an id close together.
    closing = (ranked.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").where("cut is null or size > missing or rank > cut")
               .groupBy("of", "doc_id").agg(F.sum("size").alias("size"), F.max(F.col("missing") - F.coalesce("given", F.lit(0))).alias("still"))
               .withColumn("gap", F.abs(F.col("still") - F.col("size"))).where("gap < still")
               .groupBy(F.col("of").alias("closing_of")).agg(F.min(F.struct("gap", "doc_id"))["doc_id"].alias("closing_id"))
               .withColumn("closes", F.lit(True)))
    return (targets.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left")
            .join(closing, F.col("of").eqNullSafe(F.col("closing_of")), "left")
            .select(F.col("of").alias("source"), "source_size", "target", "copies", "odds", F.coalesce("cut", F.lit(-1.0)).alias("cut"),
                    F.coalesce("closes", F.lit(False)).alias("closes"), "closing_id"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: float = MOST_COPIES,
                seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its size, source_size, target, copies and taken words.

    A null text has size 0; rows without words are never taken. Repeated rows share one rank and are taken
    together. A document larger than what its source misses is not drawn, but may close the gap that the others
    leave. An empty table gives an empty one.
    """
    slim = kept_on_disk(docs.select("doc_id", "source", _size().alias("size")))
    plan = broadcast_if_small(mixing_plan(slim, weights, most_copies, seed).withColumnRenamed("source", "of"))
    fits = (F.col("odds") > 0) & (F.col("size") <= F.col("odds") * F.col("source_size"))
    more = (fits & (_rank(F.col("odds"), seed) <= F.col("cut"))) | (F.col("closes") & F.col("doc_id").eqNullSafe(F.col("closing_id")))
    rows = docs.select("doc_id", "source", _size().alias("size"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    copies = F.when(F.col("size") > 0, F.col("copies") + F.when(more, 1).otherwise(0)).otherwise(0).cast("long")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("row", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a training mix with target source weights takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target", "taken", "row.source", "copies")
