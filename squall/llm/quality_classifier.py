"""Quality classification by compression.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A text that resembles the good examples compresses better
with the good dictionary. The difference of the two compressed sizes, divided
by the text's size, is the raw score; a rising curve fitted on further labelled
rows turns it into the probability of good quality.

Texts are compressed in blocks of equal length, because a long text soon
teaches the compressor its own words and then no dictionary matters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.labelled import isotonic_curve, labelled_sample, part_of
from squall.llm.tables import id_bucket, kept_on_disk, read_table

# Labelled documents used to fit, and the bytes of each class that its dictionary is built from.
FIT_DOCS = 12_000
DICTIONARY_TEXT_BYTES = 4_000_000
DICTIONARY_BYTES = 112_640
BLOCK_CHARS = 1_000
LEVEL = 3
KEEP_SCORE = 0.5


class QualityModel(NamedTuple):
    """Both dictionaries and the calibration curve: a few hundred kilobytes."""

    good: bytes
    bad: bytes
    raw: np.ndarray
    probability: np.ndarray


def blocks_of(text: str) -> list[bytes]:
    """The whole text as UTF-8 blocks of ``BLOCK_CHARS`` characters; the last may be shorter."""
    return [text[i:i + BLOCK_CHARS].encode("utf-8", "replace") for i in range(0, len(text), BLOCK_CHARS)]


def size_differences(texts: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    """(size with the bad dictionary - size with the good one) / plain size, for each text; 0 if empty."""
    sizes = []
    packers = [zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_dict_id=False,
                                        dict_data=zstandard.ZstdCompressionDict(d)) for d in (good, bad)]
    for text in texts:  # one at a time as a Python string
        blocks = blocks_of(text.as_py() or "")
        sizes.append([*(sum(len(p.compress(b)) for b in blocks) for p in packers), sum(map(len, blocks))])
    with_good, with_bad, plain = np.array(sizes, dtype=float).reshape(-1, 3).T
    return (with_bad - with_good) / np.maximum(plain, 1.0)


def build_dictionaries(sample: DataFrame) -> tuple[bytes, bytes]:
    """Dictionaries of label 1 and label 0, each trained in its own task on a bounded amount of text."""

    def train(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: dict[int, list[bytes]] = {0: [], 1: []}
        room = {0: DICTIONARY_TEXT_BYTES, 1: DICTIONARY_TEXT_BYTES}
        for batch in rows:
            for text, label in zip(batch["text"], batch["label"].astype(int)):
                for block in blocks_of(text or ""):
                    if room[label] > 0:
                        blocks[label].append(block)
                        room[label] -= len(block)
        for label, found in blocks.items():
            if found:
                yield pd.DataFrame({"label": [label], "dictionary": [dictionary_from(found)]})

    # Sorted, so that every run builds the same dictionaries.
    share = (sample.select("doc_id", "label", "text").repartition(2, "label").sortWithinPartitions("doc_id", "text")
             .mapInPandas(train, "label int, dictionary binary"))
    built = {r.label: bytes(r.dictionary) for r in share.collect()}
    return built.get(1, b""), built.get(0, b"")


def dictionary_from(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or the newest text itself where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def fit_quality(sample: DataFrame) -> QualityModel:
    """Fits on (doc_id, text, label): half of the rows build the dictionaries, the other half calibrates."""
    sample = kept_on_disk(sample)
    good, bad = build_dictionaries(sample.where(part_of(2) == 0))
    difference = F.arrow_udf(lambda texts: pa.array(size_differences(texts, good, bad)), "double")
    scored = sample.where(part_of(2) == 1).select("label", difference("text").alias("raw"))
    return QualityModel(good, bad, *isotonic_curve(scored))


def quality_of(text: Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality. Null and empty texts score as one that both dictionaries fit alike."""
    good, bad, corners, values = model
    return F.arrow_udf(lambda texts: pa.array(np.interp(size_differences(texts, good, bad), corners, values)), "double")(text)


def fitted_on(spark: SparkSession, folder: str, docs: DataFrame) -> QualityModel:
    """The model of the labelled rows that are not held out."""
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), "quality", id_bucket(F.col("doc_id"), 3) == 1, FIT_DOCS)
    return fit_quality(sample)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", quality_of(F.col("text"), fitted_on(spark, folder, docs)).alias("score"))
    return scored.select("doc_id", (id_bucket(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
