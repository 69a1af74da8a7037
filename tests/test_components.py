"""Steps of iterated joins keep small plans."""

from pyspark.sql import functions as F

from squall.operators.ordering import stored


def test_stored_steps_have_their_true_size(spark):
    ids = spark.range(100)
    for _ in range(3):
        ids = stored(ids.join(ids.withColumnRenamed("id", "other"), F.col("id") == F.col("other")).select("id"))
    assert int(str(ids._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 100_000
