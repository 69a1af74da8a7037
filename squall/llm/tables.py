"""Reading the corpus tables and small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.session import checkpoint_dir_of

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# So many texts of a batch are held as Python objects, with what is found in them, before it goes to Spark.
TEXTS_AT_ONCE = 200
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """Remainder of the CRC-32 of the id's decimal text: a stable way to hold documents out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % buckets


def kept_on_disk(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder, so that later steps
    neither repeat its work nor lose it with an executor."""
    if checkpoint_dir_of(df.sparkSession) is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return df.checkpoint(eager=True)


def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, ``TEXTS_AT_ONCE`` at a time, so that memory does not follow the size of a batch.

    A Python worker lives on after its task, so memory that a batch took is given back to the machine.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)
        del batch
        pa.default_memory_pool().release_unused()


def as_arrow(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as an Arrow batch, with the schema's types for an empty one too."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(list(values), field.type) for values, field in zip(columns, schema)], schema=schema)
