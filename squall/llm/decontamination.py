"""Benchmark decontamination: finds evaluation items inside training documents.

Every item has a SimHash fingerprint of its word shingles. A document is read
in windows of an item's own length, whose fingerprints come from running sums; a
document shorter than the item is one window.
An index finds the items near a window: with one block of bits more than the
radius has bits, two fingerprints within the radius agree in at least one whole
block. The weighted similarity of the shingles then decides.

A window without any shingle of the benchmark has similarity 0, so windows are
taken only where such a shingle stands. That loses nothing and leaves few.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.tables import as_arrow, few_at_once, read_table
from squall.llm.words import SHINGLE_WORDS, mixed, shingles, word_hashes

SIMILARITY = 0.8
BITS = 64
# Shingle sets at similarity 0.8 differ in 10 of 64 bits on average; few pairs differ in more than this many.
RADIUS = 20
# Items that one pass over the documents holds in memory.
ITEMS_PER_PASS = 200_000
FILTER_BITS = 1 << 20


def weights(found: np.ndarray, common: dict[int, float]) -> np.ndarray:
    """Weight of each shingle; one that many items share says less about any of them."""
    return np.array([common.get(int(x), 1.0) for x in found], dtype=np.float64)


def signs(found: np.ndarray) -> np.ndarray:
    """Bits of each shingle hash as +1 and -1."""
    bits = np.unpackbits(mixed(found).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.float64) * 2 - 1


def block_edges(radius: int = RADIUS) -> np.ndarray:
    """Cuts the fingerprint into ``radius`` + 1 blocks of nearly equal length."""
    return np.linspace(0, BITS, radius + 2).astype(int)


def weighted_similarity(a: dict[int, float], b: dict[int, float]) -> float:
    """Weighted Jaccard similarity of two shingle counts."""
    shared = sum(min(w, b.get(x, 0.0)) for x, w in a.items())
    return shared / max(1e-12, sum(a.values()) + sum(b.values()) - shared)


def _summed(found: np.ndarray, weight: np.ndarray) -> dict[int, float]:
    total: dict[int, float] = defaultdict(float)
    for x, w in zip(found.tolist(), weight.tolist()):
        total[x] += w
    return total


class ItemIndex:
    """Benchmark items by length in words and by the blocks of their fingerprints."""

    def __init__(self, items: list[tuple[int, np.ndarray]], radius: int = RADIUS):
        self.radius, self.edges = radius, block_edges(radius)
        seen: dict[int, int] = defaultdict(int)
        cut = [(item_id, len(words), shingles(words)) for item_id, words in items if len(words)]
        for _, _, found in cut:
            for x in set(found.tolist()):
                seen[x] += 1
        self.common = {x: 1.0 / n for x, n in seen.items() if n > 1}
        self.shingles = {width: np.array(sorted({x for _, n, found in cut if min(n, SHINGLE_WORDS) == width for x in found.tolist()}),
                                         dtype=np.uint64) for width in {min(n, SHINGLE_WORDS) for _, n, _ in cut}}
        self.filters = {}
        for width, known in self.shingles.items():
            self.filters[width] = np.zeros(FILTER_BITS, dtype=bool)
            self.filters[width][(known % np.uint64(FILTER_BITS)).astype(np.int64)] = True
        self.lengths: dict[int, dict[int, int]] = defaultdict(dict)  # shingle -> lengths of the items that hold it
        self.items: list[tuple[int, int, dict[int, float]]] = []
        self.prints: list[np.ndarray] = []
        self.blocks: dict[tuple[int, int, bytes], list[int]] = defaultdict(list)
        for item_id, n, found in cut:
            weight = weights(found, self.common)
            bits = weight @ signs(found) > 0
            for b in range(radius + 1):
                self.blocks[n, b, bits[self.edges[b]:self.edges[b + 1]].tobytes()].append(len(self.items))
            for at, x in enumerate(found.tolist()):
                self.lengths[x][n] = 1
            self.items.append((item_id, n, _summed(found, weight)))
            self.prints.append(bits)

    def near(self, n: int, bits: np.ndarray) -> list[int]:
        """All items of ``n`` words whose fingerprints lie within the radius."""
        found: set[int] = set()
        for b in range(self.radius + 1):
            found.update(self.blocks.get((n, b, bits[self.edges[b]:self.edges[b + 1]].tobytes()), ()))
        return [i for i in found if np.count_nonzero(self.prints[i] != bits) <= self.radius]

    def matches(self, words: np.ndarray, similarity: float) -> list[tuple[int, int, int, float]]:
        """(item_id, first word, words, similarity) of the best window for every item found in a text."""
        best: dict[int, tuple[int, int, int, float]] = {}
        for width, known in self.shingles.items():
            if len(words) < width:
                continue
            found = shingles(words, width)
            at = np.flatnonzero(self.filters[width][(found % np.uint64(FILTER_BITS)).astype(np.int64)])
            at = at[known[np.minimum(np.searchsorted(known, found[at]), len(known) - 1)] == found[at]]
            if not len(at):
                continue
            starts: dict[int, set[int]] = defaultdict(set)
            for i in at.tolist():
                for n in self.lengths[int(found[i])]:
                    if min(n, SHINGLE_WORDS) == width:
                        starts[n].update(range(max(0, i - (n - width)), min(i, len(words) - n) + 1) if n <= len(words) else (0,))
            for n, begins in starts.items():
                first = np.array(sorted(begins), dtype=np.int64)
                length = min(n, len(words))
                for item, start, score in self._windows(found, first, n, length - width + 1, similarity):
                    item_id = self.items[item][0]
                    if item not in best or score > best[item][3]:
                        best[item] = (item_id, start, length, score)
        return list(best.values())

    def _windows(self, found: np.ndarray, first: np.ndarray, n: int, count: int, similarity: float) -> Iterator[tuple[int, int, float]]:
        """Windows from ``first``, each a run of ``count`` shingles, that reach the similarity to an item of ``n`` words."""
        for part in np.split(first, np.flatnonzero(np.diff(first) > count) + 1):
            for begin in range(0, len(part), 4096):
                some = part[begin:begin + 4096]
                if not len(some):
                    continue
                here = found[some[0]:some[-1] + count]
                weight = weights(here, self.common)
                running = np.vstack([np.zeros(BITS), np.cumsum(signs(here) * weight[:, None], axis=0)])
                prints = running[some - some[0] + count] - running[some - some[0]] > 1e-9
                for start, bits in zip(some.tolist(), prints):
                    items = self.near(n, bits)
                    if items:
                        run = slice(start - some[0], start - some[0] + count)
                        window = _summed(here[run], weight[run])
                        for item in items:
                            score = weighted_similarity(window, self.items[item][2])
                            if score >= similarity:
                                yield item, start, score


LEAKS = "doc_id long, item_id long, first_word int, words int, similarity double"
LEAKS_IN_ARROW = pa.schema({"doc_id": pa.int64(), "item_id": pa.int64(), "first_word": pa.int32(), "words": pa.int32(),
                            "similarity": pa.float64()})


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Benchmark items in documents: (doc_id, item_id, first_word, words, similarity), one row per pair.

    ``first_word`` counts the document's lower-cased words from 0 and is the start of the window most like the
    item. Null and empty texts, of either table, match nothing. The items are read in parts of bounded size; each part
    goes once over all documents. Rows that repeat a document each report its leaks.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null")
    parts = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast([(r.item_id, word_hashes(r.text)) for r in rows])
        found.append(docs.select("doc_id", "text").mapInArrow(_search(shared, similarity, radius), LEAKS))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search(shared, similarity: float, radius: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value, radius)
        for some in few_at_once(batches):
            rows = [(doc_id, *match) for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist())
                    for match in index.matches(word_hashes(text), similarity)]
            yield as_arrow(rows, LEAKS_IN_ARROW)

    return search


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in the corpus, with the place where it stands."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
