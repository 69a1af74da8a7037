"""N-gram Jaccard join of near-duplicate documents by MinHash banding.

1. Every document becomes the set of its 5-word shingles. Documents with equal
   sets form one class at once and are represented by one of them.
2. Representatives that share a band of MinHash rows are candidates. Rows per
   band and the number of bands follow from the recall wanted at the threshold.
3. Candidates are linked to the smallest one of their bucket, not to each
   other, and connected buckets make a cluster.
4. Inside a cluster every pair is compared on the full shingle sets. Large
   clusters are dealt out as pairs of blocks, and tasks return sums per
   document, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.tables import few_at_once, kept_on_disk, read_table
from squall.llm.words import mixed, shingles, word_hashes
from squall.operators.components import connected_components

SIMILARITY = 0.8
RECALL = 0.999
BAND_ROWS = 6
# Representatives of a cluster that one task compares with as many others.
BLOCK_DOCS = 1024


def band_count(rows: int = BAND_ROWS, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Fewest bands of ``rows`` MinHash rows that bring a pair at ``similarity`` together with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(shingles(word_hashes(text)))


def band_hashes(found: np.ndarray, rows: int, bands: int) -> np.ndarray:
    """One hash per band of the MinHash signature of a non-empty shingle set."""
    seeds = mixed(np.arange(1, rows * bands + 1, dtype=np.uint64))
    lowest = np.full(rows * bands, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(found), 256):
        part = found[start:start + 256, None] ^ seeds[None, :]
        part *= np.uint64(0x9FB21C651E98DF25)
        part ^= part >> np.uint64(29)
        part *= np.uint64(0xD6E8FEB86659FD93)
        np.minimum(lowest, part.min(axis=0), out=lowest)
    total = np.zeros(bands, dtype=np.uint64)
    for row in lowest.reshape(bands, rows).T:
        total = mixed(total + row)
    return total + np.arange(bands, dtype=np.uint64)


def signatures(docs: DataFrame, rows: int, bands: int) -> DataFrame:
    """(doc_id, set_key, bands): documents with equal shingle sets have equal keys; without words both are null."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in few_at_once(batches):
            keys, signed = [], []
            for text in some["text"].to_pylist():
                found = shingle_set(text)
                if len(found):
                    # Two independent sums over the set, and its size, name it.
                    keys.append(f"{len(found):x}.{int(found.sum()):x}.{int(mixed(found).sum()):x}")
                    signed.append(band_hashes(found, rows, bands).view(np.int64))
                else:
                    keys.append(None)
                    signed.append(None)
            yield pa.record_batch({"doc_id": some["doc_id"].cast(pa.int64()), "set_key": pa.array(keys, pa.string()),
                                   "bands": pa.array(signed, pa.list_(pa.int64()))})

    return docs.mapInArrow(sign, "doc_id long, set_key string, bands array<long>")


def compare_blocks(left: list[np.ndarray], right: list[np.ndarray] | None, similarity: float) -> np.ndarray:
    """Which pairs of shingle sets reach ``similarity``: a boolean table, left by right (or left by left).

    Only shingles found in more than one set add to an overlap, so the sets are laid out over those.
    """
    sets = left + (right or [])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(every, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    overlap = np.zeros((len(left), len(right if right is not None else left)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, 4096):
        lo, hi = np.searchsorted(column, [start, start + 4096])
        grid = np.zeros((len(sets), min(4096, width - start)), dtype=np.float32)
        grid[owner[lo:hi], column[lo:hi] - start] = 1
        overlap += grid[:len(left)] @ (grid[len(left):] if right is not None else grid).T
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    union = sizes[:len(left), None] + (sizes[len(left):] if right is not None else sizes)[None, :] - overlap
    return overlap >= similarity * union - 1e-4


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that keep connected what a symmetric table of links connects: at most one per row."""
    left, links = np.ones(len(linked), dtype=bool), []
    for start in range(len(linked)):
        if not left[start]:
            continue
        left[start], front = False, [start]
        while front:
            at = front.pop()
            found = np.flatnonzero(linked[at] & left)
            left[found] = False
            links += [(at, int(x)) for x in found]
            front += found.tolist()
    return links


def verify_clusters(members: DataFrame, similarity: float) -> DataFrame:
    """Compares all pairs of representatives in each cluster.

    ``members``: (cluster, blocks, block, rep, copies, shingles), of which ``blocks`` is the cluster's block count.
    Returns rows (rep, other, links): ``links`` is the number of similar documents found for ``rep`` in one
    comparison of blocks, and (rep, other) are links that span the groups found there.
    """
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b")))
    dealt = members.withColumn("pair", F.explode(pairs)).select("cluster", "pair.a", "pair.b", "block", "rep", "copies", "shingles")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rep", ignore_index=True)
        a, b = int(group["a"].iloc[0]), int(group["b"].iloc[0])
        left = group[group["block"] == a]
        right = group[group["block"] == b] if a != b else None
        reps, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
        at = left.index.to_numpy()
        if right is None:
            similar = compare_blocks([s.view(np.uint64) for s in left["shingles"]], None, similarity)
            np.fill_diagonal(similar, False)
            links = similar @ copies[at]
            spans = _spanning(similar)
            out = [(reps[at[x]], reps[at[y]], 0) for x, y in spans]
            return pd.DataFrame(out + [(r, r, int(n)) for r, n in zip(reps[at], links) if n], columns=["rep", "other", "links"])
        other = right.index.to_numpy()
        similar = compare_blocks([s.view(np.uint64) for s in left["shingles"]], [s.view(np.uint64) for s in right["shingles"]], similarity)
        both = np.zeros((len(group), len(group)), dtype=bool)
        both[np.ix_(at, other)] = similar
        both |= both.T
        out = [(reps[x], reps[y], 0) for x, y in _spanning(both)]
        return pd.DataFrame(out + [(r, r, int(n)) for r, n in zip(reps, both @ copies) if n], columns=["rep", "other", "links"])

    return dealt.groupBy("cluster", "a", "b").applyInPandas(compare, "rep long, other long, links long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, band_rows: int = BAND_ROWS) -> DataFrame:
    """Class and number of links of each document: (doc_id, class_id, n_links).

    Two documents are linked if the Jaccard similarity of their sets of lower-cased 5-word shingles is at least
    ``similarity``; a shorter text is one shingle. ``class_id`` is the smallest id reached over links, and
    ``n_links`` counts the other documents linked directly, copies included. Null and empty texts are linked
    to nothing. Rows that repeat a doc_id each count as a copy.
    """
    bands = band_count(band_rows, similarity, recall)
    signed = kept_on_disk(signatures(docs.select("doc_id", "text"), band_rows, bands))
    reps = kept_on_disk(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")))
    buckets = reps.select("rep", F.explode("bands").alias("band"))
    first = buckets.groupBy("band").agg(F.min("rep").alias("first"), F.count("*").alias("n")).where("n > 1")
    edges = buckets.join(first, "band").where("rep <> first").select(F.col("rep").alias("u"), F.col("first").alias("v")).distinct()
    edges = kept_on_disk(edges)
    nodes = edges.select("u").union(edges.select("v")).distinct()
    clusters = kept_on_disk(connected_components(nodes, edges).select(F.col("u").alias("rep"), F.col("component").alias("cluster")))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    members = (clusters.join(sizes, "cluster").join(reps.select("rep", "copies"), "rep")
               .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")))
    found = kept_on_disk(verify_clusters(_with_shingles(docs, members), similarity))
    spans = found.where("rep <> other").select(F.col("rep").alias("u"), F.col("other").alias("v"))
    classes = connected_components(spans.select("u").union(spans.select("v")), spans).select(F.col("u").alias("rep"), "component")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = (reps.select("set_key", "rep", "copies").join(classes, "rep", "left").join(links, "rep", "left")
             .select("set_key", F.coalesce("component", "rep").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.select("doc_id", "set_key").join(named, "set_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _with_shingles(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with the shingle set of their representative's text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in few_at_once(batches):
            found = [shingle_set(text).view(np.int64) for text in some["text"].to_pylist()]
            yield pa.record_batch([*some.columns[:-1], pa.array(found, pa.list_(pa.int64()))],
                                  names=[*some.schema.names[:-1], "shingles"])

    texts = docs.select(F.col("doc_id").alias("rep"), "text").join(members, "rep").dropDuplicates(["rep"])
    return texts.select("cluster", "blocks", "block", "rep", "copies", "text").mapInArrow(
        cut, "cluster long, blocks int, block int, rep long, copies long, shingles array<long>")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole corpus."""
    return near_duplicates(read_table(spark, folder, "documents"))
