"""Small made-up documents tables for the text operators."""

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
                          # Columns that share their names with what operators work with.
                          T.StructField("size", T.StringType()), T.StructField("row", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text) pairs."""

    def build(texts, source=lambda i: f"s{i % 3}"):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame([(i, text, source(n), len(text or ""), "x", "y") for n, (i, text) in enumerate(rows)], DOCUMENTS)

    return build
