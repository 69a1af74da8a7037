"""Landed archive files: the file listing and the raw detail rows.

The archive publishes one details file per data year and re-publishes a
year under a newer ``_c`` revision stamp whenever it corrects it. Only the
newest readable (non-empty) revision of each year is read.
"""

from __future__ import annotations

import csv
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.operators.common import broadcast_if_small

# Year range the archive covers for analysis.
FIRST_YEAR = 1996
LAST_YEAR = 2024

# Declared schema of the raw detail rows as landed (archive header names,
# upper case; the two landing columns in lower case). Times and damage stay text.
DETAIL_SCHEMA = T.StructType([
    T.StructField("EVENT_ID", T.LongType()),
    T.StructField("EPISODE_ID", T.LongType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("CZ_TYPE", T.StringType()),
    T.StructField("CZ_NAME", T.StringType()),
    T.StructField("EVENT_TYPE", T.StringType()),
    T.StructField("BEGIN_DATE_TIME", T.StringType()),
    T.StructField("END_DATE_TIME", T.StringType()),
    T.StructField("CZ_TIMEZONE", T.StringType()),
    T.StructField("BEGIN_LAT", T.DoubleType()),
    T.StructField("BEGIN_LON", T.DoubleType()),
    T.StructField("END_LAT", T.DoubleType()),
    T.StructField("END_LON", T.DoubleType()),
    T.StructField("DAMAGE_PROPERTY", T.StringType()),
    T.StructField("DAMAGE_CROPS", T.StringType()),
    T.StructField("INJURIES_DIRECT", T.LongType()),
    T.StructField("INJURIES_INDIRECT", T.LongType()),
    T.StructField("DEATHS_DIRECT", T.LongType()),
    T.StructField("DEATHS_INDIRECT", T.LongType()),
    T.StructField("TOR_F_SCALE", T.StringType()),
    T.StructField("TOR_LENGTH", T.DoubleType()),
    T.StructField("TOR_WIDTH", T.DoubleType()),
    T.StructField("MAGNITUDE", T.DoubleType()),
    T.StructField("MAGNITUDE_TYPE", T.StringType()),
    T.StructField("FLOOD_CAUSE", T.StringType()),
    T.StructField("SOURCE", T.StringType()),
    T.StructField("EPISODE_NARRATIVE", T.StringType()),
    T.StructField("EVENT_NARRATIVE", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

FILE_LISTING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("table_kind", T.StringType()),
    T.StructField("data_year", T.IntegerType()),
    T.StructField("created", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("checksum", T.StringType()),
])

# Up to so many ids of events with several rows are sent to every task.
MAX_REPEATED_EVENTS = 1_000_000

# Parts of a details file name: data year after ``_d``, revision after ``_c``.
FILE_NAME_PATTERN = r"_d(\d{4})_c(\d{8})"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw detail rows read with the declared schema."""
    return spark.read.schema(DETAIL_SCHEMA).parquet(table_path(root, "storm_details"))


def read_file_listing(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(FILE_LISTING_SCHEMA).parquet(table_path(root, "detail_files"))


def _readable_details(files: DataFrame, first_year: int, last_year: int) -> DataFrame:
    return files.filter((F.col("table_kind") == "details") & (F.col("size_bytes") > 0)
                        & F.col("data_year").between(first_year, last_year))


def latest_revision_files(files: DataFrame, first_year: int = FIRST_YEAR,
                          last_year: int = LAST_YEAR) -> DataFrame:
    """Newest readable details revision per data year.

    One row per year in range that has a non-empty details file: the file with
    the greatest ``created`` stamp (compared as a date) and the number of
    readable revisions of that year.
    """
    readable = _readable_details(files, first_year, last_year).withColumn(
        "created_date", F.to_date("created", "yyyyMMdd"))
    return (readable.groupBy("data_year")
            .agg(F.max_by(F.struct("file_name", "created"),
                          F.struct("created_date", "file_name")).alias("newest"),
                 F.count(F.lit(1)).alias("n_revisions"))
            .select(F.col("data_year").cast("int"), "newest.file_name", "newest.created",
                    "n_revisions"))


def missing_years(spark: SparkSession, files: DataFrame, first_year: int = FIRST_YEAR,
                  last_year: int = LAST_YEAR) -> DataFrame:
    """Years in range with no readable details file, and whether an empty one landed."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("data_year"))
    details = files.filter(F.col("table_kind") == "details")
    per_year = (details.groupBy("data_year")
                .agg(F.count_if(F.col("size_bytes") > 0).alias("readable"),
                     F.count_if(F.col("size_bytes") == 0).alias("empty")))
    joined = years.join(F.broadcast(per_year), "data_year", "left")
    return (joined.filter(F.coalesce(F.col("readable"), F.lit(0)) == 0)
            .select("data_year", (F.coalesce(F.col("empty"), F.lit(0)) > 0).alias("has_empty_file")))


def newest_revision_rows(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
                         last_year: int = LAST_YEAR) -> DataFrame:
    """Raw rows of the chosen files, exact repeats once, one row per EVENT_ID.

    The chosen-file list has at most one row per data year, so broadcasting
    it is bounded by the year range, not by the data. Should an event appear
    in two chosen files, the newer revision wins. Only rows whose event
    appears more than once are grouped; all others stay where they were read.
    """
    chosen = latest_revision_files(read_file_listing(spark, root), first_year, last_year)
    rows = read_detail_rows(spark, root)
    kept = rows.join(F.broadcast(chosen.select(F.col("file_name").alias("source_file"),
                                               F.col("created").alias("_created"))),
                     "source_file", "inner")
    columns = [f.name for f in DETAIL_SCHEMA.fields]
    repeated = broadcast_if_small(kept.groupBy(F.col("EVENT_ID").alias("_id")).count().where("count > 1").select("_id"),
                                  MAX_REPEATED_EVENTS)
    same_event = F.col("EVENT_ID").eqNullSafe(F.col("_id"))
    picked = (kept.join(repeated, same_event, "left_semi").groupBy("EVENT_ID")
              .agg(F.max_by(F.struct(*[c for c in columns if c != "EVENT_ID"]),
                            F.struct("_created", "source_file")).alias("r")))
    return (kept.join(repeated, same_event, "left_anti").select(*columns)
            .unionByName(picked.select("EVENT_ID", "r.*")))


def _first_line_and_fault(content: bytes, packed: bool) -> tuple[str | None, str | None]:
    """A CSV file's header line, and why the file can't be read whole (None if it can)."""
    header, quotes, size = b"", 0, 0
    reader = zlib.decompressobj(31) if packed else None
    try:
        for start in range(0, len(content), 1 << 20):
            part = content[start:start + (1 << 20)]
            while part:
                text = reader.decompress(part) if packed else part
                quotes, size = quotes + text.count(b'"'), size + len(text)
                if b"\n" not in header:
                    header += text
                part = reader.unused_data if packed and reader.eof else b""
                if part:  # another compressed member follows
                    reader = zlib.decompressobj(31)
    except zlib.error as error:
        return None, str(error)
    if packed and not reader.eof:
        return None, "ends early"
    if quotes % 2:
        return None, "ends inside a quoted field"
    if not size:
        return None, "empty"
    return header.split(b"\n")[0].decode("utf-8-sig", errors="replace").rstrip("\r"), None


def checked_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """(path, header, fault) of every CSV file of a folder, plain or compressed with gzip; ``fault`` is null if it can be read whole."""

    def check(paths: pd.Series, contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_first_line_and_fault(content, path.endswith(".gz")) for path, content in zip(paths, contents)],
                            columns=["header", "fault"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv*").load(folder)
    return files.select("path", F.pandas_udf(check, "header string, fault string")("path", "content").alias("found")).select("path", "found.*")


def csv_union_scan(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """All detail rows of a folder of CSV files, matched by column name, and the files skipped: (file_name, fault).

    A file is read whole or not at all. Columns that it lacks, empty fields and numbers that are NaN are null; other text is unchanged.
    ``source_file`` is the file's name. Repeated rows stay. A folder without a CSV file is an error. Files with the same
    header are one scan.
    """
    files = checked_csvs(spark, folder).collect()  # one row for each file
    if not files:
        raise FileNotFoundError(f"no CSV file in {folder}")
    skipped = spark.createDataFrame([(f["path"].rsplit("/", 1)[-1], f["fault"]) for f in files if f["fault"]], "file_name string, fault string")
    layouts: dict[str, list[str]] = {}
    for f in files:
        if not f["fault"]:
            layouts.setdefault(f["header"], []).append(f["path"])
    fields = [f for f in DETAIL_SCHEMA.fields if f.name not in ("source_file", "landed_at")]
    rows = spark.createDataFrame([], T.StructType([*fields, DETAIL_SCHEMA["source_file"]]))
    for header, paths in layouts.items():
        names = [name.strip().upper() for name in next(csv.reader([header]))]
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        read = spark.read.schema(schema).options(header=True, multiLine=True, escape='"', enforceSchema=True, mode="PERMISSIVE").csv(paths)
        text = {f.name: F.nullif(F.col(f"c{names.index(f.name)}"), F.lit("")) for f in fields if f.name in names}
        typed = []
        for f in fields:
            value = text.get(f.name, F.lit(None)).try_cast(f.dataType)
            typed.append((F.when(~F.isnan(value), value) if isinstance(f.dataType, T.DoubleType) else value).alias(f.name))
        rows = rows.unionByName(read.select(*typed, F.col("_metadata.file_name").alias("source_file")))
    return rows, skipped


def read_landed_csvs(spark: SparkSession, paths: list[str], listing: DataFrame | None = None) -> DataFrame:
    """Detail rows of landed yearly CSV files (gzip or plain), unioned by column name.

    Each file is parsed with its own header, since the archive's column
    order and set changed over the years; quoted fields may span lines.
    Columns are cast to the declared detail schema (unparseable numbers
    become null), ``source_file`` is the file's name, and ``landed_at`` comes
    from the file listing when one is given. A file that cannot be parsed is
    skipped; if none can, the call fails. Reading loops over files, not rows.
    """
    parts = []
    for path in paths:
        try:
            df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                  .csv(path).select("*", F.col("_metadata.file_name").alias("source_file")))
            df.schema  # parses the header now, so a broken file is skipped here
        except Exception:
            continue
        parts.append(df.toDF(*[c.strip().upper() if c != "source_file" else c for c in df.columns]))
    if not parts:
        raise FileNotFoundError("no readable detail CSV among the given paths")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    typed = []
    for field in DETAIL_SCHEMA.fields:
        if field.name == "landed_at":
            continue
        if field.name in rows.columns:
            col = F.col(field.name)
            typed.append((col if isinstance(field.dataType, T.StringType) else col.try_cast(field.dataType))
                         .alias(field.name))
        else:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
    out = rows.select(*typed)
    if listing is None:
        return out.withColumn("landed_at", F.lit(None).cast(T.TimestampNTZType()))
    # One row per landed file; broadcast once its size is checked.
    names = listing.select(F.col("file_name").alias("source_file"), "landed_at").dropDuplicates(["source_file"])
    return out.join(broadcast_if_small(names), "source_file", "left").select(*[f.name for f in DETAIL_SCHEMA.fields])
