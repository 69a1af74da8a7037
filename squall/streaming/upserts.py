"""Streaming ingest of landed detail rows into a current-row-per-event table.

Detail rows are read with ``readStream`` and the declared landing schema.
A streaming aggregation keeps, per EVENT_ID, the row of the newest revision
(greatest ``_c`` creation stamp of its file; ties by landing time, then a
hash of the row) in Spark's checkpointed state store, so the answer does not
depend on the order or grouping in which files land. In update mode each
micro-batch hands ``foreachBatch`` the events whose current row it touched:

* the changed rows go to ``rows/batch=<id>``;
* signed contributions of each landed file per type (new row +1, replaced
  row -1) go to ``totals/batch=<id>``.

Both writes overwrite only their own batch folder, so a batch replayed after
a failure writes the same files again. The current table is the row of the
highest batch per event; the type totals are the sums of all contributions.
Progress (offsets and state) lives in the checkpoint folder, so a stopped
job resumes where it left off.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions.damage import parse_damage
from squall.functions.labels import title_case
from squall.sources.landed import DETAIL_SCHEMA, FIRST_YEAR, LAST_YEAR, table_path
from squall.session import output_root, path_exists

# Columns of the maintained event table (also what the state store keeps).
CURRENT_COLUMNS = ["EVENT_ID", "EPISODE_ID", "EVENT_TYPE", "STATE", "BEGIN_DATE_TIME", "DAMAGE_PROPERTY",
                   "DAMAGE_CROPS", "source_file", "landed_at"]


# A micro-batch takes landed files until they hold so many bytes. What a batch costs beside its rows, such as storing the state and
# looking up replaced rows, then follows the data and not the number of files.
BATCH_BYTES = 256 * 1024 * 1024


def data_year(source_file: Column) -> Column:
    return F.regexp_extract(source_file, r"_d(\d{4})", 1).try_cast("int")


def created_stamp(source_file: Column) -> Column:
    return F.regexp_extract(source_file, r"_c(\d+)", 1).try_cast("long")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def detail_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed detail rows as a stream, in micro-batches of ``files_per_trigger`` files or else of about ``BATCH_BYTES``.

    ``path`` is a folder of landed files or a single file; a single file is
    watched through its folder with a file-name filter.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(DETAIL_SCHEMA).option(*limit)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def current_rows(stream: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Streaming (EVENT_ID, row struct): the newest revision's row per event."""
    kept = stream.filter(data_year(F.col("source_file")).between(first_year, last_year))
    row = F.struct(*[F.col(c) for c in CURRENT_COLUMNS])
    order = F.struct(created_stamp(F.col("source_file")).alias("created"), F.col("landed_at").alias("landed"),
                     F.xxhash64(*[F.col(c) for c in CURRENT_COLUMNS]).alias("h"))
    return kept.groupBy("EVENT_ID").agg(F.max_by(row, order).alias("row"))


def _contributions(rows: DataFrame, sign: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Signed (EVENT_TYPE, count, total_damage, positive) of current rows, for each value of their columns ``by``."""
    total = F.coalesce(parse_damage(F.col("row.DAMAGE_PROPERTY")), F.lit(0.0)) + \
        F.coalesce(parse_damage(F.col("row.DAMAGE_CROPS")), F.lit(0.0))
    typed = rows.select(*[F.col(f"row.{c}") for c in by], title_case(F.col("row.EVENT_TYPE")).alias("EVENT_TYPE"), total.alias("d")) \
        .filter(F.col("EVENT_TYPE").isNotNull())
    return typed.groupBy(*by, "EVENT_TYPE").agg(
        (F.lit(sign) * F.count("*")).cast("long").alias("count"),
        (F.lit(float(sign)) * F.sum("d")).alias("total_damage"),
        (F.lit(sign) * F.sum((F.col("d") > 0).cast("long"))).cast("long").alias("positive"))


def table_before(spark: SparkSession, base: str, batch_id: int | None = None,
                 events: DataFrame | None = None) -> DataFrame | None:
    """(EVENT_ID, row) of the current table as of before ``batch_id`` (all batches when None).

    ``events`` (an EVENT_ID column) restricts the written rows before they
    are grouped, so a micro-batch only aggregates the history of the events
    it touches.
    """
    if not path_exists(spark, f"{base}/rows"):
        return None
    written = spark.read.parquet(f"{base}/rows")
    if batch_id is not None:
        written = written.filter(F.col("batch") < batch_id)
    if events is not None:
        written = written.join(events, "EVENT_ID", "left_semi")
    return written.groupBy("EVENT_ID").agg(F.max_by("row", "batch").alias("row"))


def _upsert_batch(base: str):
    def run(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        # The batch's changed rows are written first and read back, so the
        # micro-batch is computed once.
        changed.write.mode("overwrite").parquet(f"{base}/rows/batch={batch_id}")
        changed = spark.read.parquet(f"{base}/rows/batch={batch_id}")
        plus = _contributions(changed, 1, ("source_file",))
        replaced = table_before(spark, base, batch_id, changed.select("EVENT_ID"))
        if replaced is not None:
            plus = plus.unionByName(_contributions(replaced, -1, ("source_file",)))
        plus.write.mode("overwrite").parquet(f"{base}/totals/batch={batch_id}")
    return run


def run_upserts(spark: SparkSession, source: str, base: str, files_per_trigger: int | None = None) -> None:
    """Process every landed file not yet processed, then stop (resumable)."""
    query = (current_rows(detail_stream(spark, source, files_per_trigger)).writeStream
             .outputMode("update").foreachBatch(_upsert_batch(base))
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_table(spark: SparkSession, base: str) -> DataFrame:
    """The maintained event table: one current row per event."""
    table = table_before(spark, base)
    if table is None:
        return spark.createDataFrame([], DETAIL_SCHEMA).select(*CURRENT_COLUMNS)
    return table.select("row.*").select(*CURRENT_COLUMNS)


def type_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per-type count, total damage and damaging count over the current rows."""
    if not path_exists(spark, f"{base}/totals"):
        return spark.createDataFrame([], "EVENT_TYPE string, count bigint, total_damage double, positive bigint")
    parts = spark.read.parquet(f"{base}/totals")
    out = parts.groupBy("EVENT_TYPE").agg(F.sum("count").cast("long").alias("count"),
                                          F.sum("total_damage").alias("total_damage"),
                                          F.sum("positive").cast("long").alias("positive"))
    return out.filter(F.col("count") > 0)


def stream_folder(spark: SparkSession, root: str, name: str) -> str:
    """A stable folder per source, so a rerun resumes from its checkpoint."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/streams/{name}/{tag}"


def stream_detail_upserts(spark: SparkSession, root: str) -> DataFrame:
    base = stream_folder(spark, root, "detail_upserts")
    run_upserts(spark, table_path(root, "storm_details"), base)
    return current_table(spark, base)


def stream_event_type_totals(spark: SparkSession, root: str) -> DataFrame:
    base = stream_folder(spark, root, "detail_upserts")
    run_upserts(spark, table_path(root, "storm_details"), base)
    return type_totals(spark, base)
