"""Processed event table: the cleaned, feature-engineered input of every stage.

One scan of the newest revision rows, one projection of column expressions,
one aggregation for episode sizes and one global quantile for damage tiers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions.damage import damage_of, damage_text, log_damage
from squall.functions.geo import (begin_point_outside, ef_number, is_coastal, nan_to_null,
                                  path_length_deg)
from squall.functions.labels import title_case
from squall.functions.times import calendar_columns, duration_minutes, time_of, time_parts
from squall.sources.landed import FIRST_YEAR, LAST_YEAR, newest_revision_rows

# Largest episode size kept on an event row.
EPISODE_SIZE_CAP = 100

# Tier names from no damage to the top quartile of positive damage.
TIER_NONE, TIER_LOW, TIER_MEDIUM, TIER_HIGH, TIER_CATASTROPHIC = (
    "None", "Low", "Medium", "High", "Catastrophic")
TIER_ORDER = [TIER_NONE, TIER_LOW, TIER_MEDIUM, TIER_HIGH, TIER_CATASTROPHIC]

# Columns of the processed table, in order.
PROCESSED_COLUMNS = [
    "EVENT_ID", "EPISODE_ID", "STATE", "CZ_TYPE", "CZ_NAME", "EVENT_TYPE",
    "BEGIN_DATE_TIME", "END_DATE_TIME", "CZ_TIMEZONE",
    "BEGIN_LAT", "BEGIN_LON", "END_LAT", "END_LON",
    "DAMAGE_PROPERTY", "DAMAGE_CROPS",
    "INJURIES_DIRECT", "INJURIES_INDIRECT", "DEATHS_DIRECT", "DEATHS_INDIRECT",
    "TOR_F_SCALE", "TOR_LENGTH", "TOR_WIDTH", "MAGNITUDE", "MAGNITUDE_TYPE",
    "FLOOD_CAUSE", "SOURCE", "EPISODE_NARRATIVE", "EVENT_NARRATIVE",
    "DAMAGE_PROPERTY_NUM", "DAMAGE_CROPS_NUM", "TOTAL_DAMAGE", "LOG_DAMAGE",
    "DURATION_MIN", "YEAR", "MONTH", "HOUR", "DAY_OF_WEEK", "DECADE", "SEASON",
    "EF_NUMERIC", "PATH_LENGTH_DEG", "IS_COASTAL", "EPISODE_SIZE",
    "TOTAL_INJURIES", "TOTAL_DEATHS", "HUMAN_IMPACT", "DAMAGE_CLASS",
    "source_file", "landed_at",
]


def normalize_labels(df: DataFrame) -> DataFrame:
    """EVENT_TYPE and STATE trimmed and title-cased by letter runs."""
    return df.withColumns({"EVENT_TYPE": title_case(F.col("EVENT_TYPE")),
                           "STATE": title_case(F.col("STATE"))})


def with_damage(df: DataFrame) -> DataFrame:
    df = df.withColumns({"_property": damage_text(F.col("DAMAGE_PROPERTY")), "_crops": damage_text(F.col("DAMAGE_CROPS"))})
    df = df.withColumns({"DAMAGE_PROPERTY_NUM": damage_of(F.col("_property")),
                         "DAMAGE_CROPS_NUM": damage_of(F.col("_crops"))}).drop("_property", "_crops")
    df = df.withColumn("TOTAL_DAMAGE", F.col("DAMAGE_PROPERTY_NUM") + F.col("DAMAGE_CROPS_NUM"))
    return df.withColumn("LOG_DAMAGE", log_damage(F.col("TOTAL_DAMAGE")))


def with_times(df: DataFrame) -> DataFrame:
    """Parsed begin/end times, clipped duration and calendar features."""
    times = ["BEGIN_DATE_TIME", "END_DATE_TIME"]
    df = df.withColumns({c: time_parts(F.col(c)) for c in times})
    df = df.withColumns({c: time_of(F.col(c)) for c in times})
    df = df.withColumn("DURATION_MIN", duration_minutes(F.col("BEGIN_DATE_TIME"), F.col("END_DATE_TIME")))
    return df.withColumns(calendar_columns(F.col("BEGIN_DATE_TIME")))


def clean_coordinates(df: DataFrame) -> DataFrame:
    """NaN as null; begin points outside the accepted box nulled together.

    Adds ``_begin_nulled`` so callers can report how many points were nulled.
    """
    df = df.withColumns({c: nan_to_null(F.col(c)) for c in ("BEGIN_LAT", "BEGIN_LON", "END_LAT", "END_LON")})
    outside = begin_point_outside(F.col("BEGIN_LAT"), F.col("BEGIN_LON"))
    return df.withColumns({"_begin_nulled": outside,
                           "BEGIN_LAT": F.when(~outside, F.col("BEGIN_LAT")),
                           "BEGIN_LON": F.when(~outside, F.col("BEGIN_LON"))})


def with_geo(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "PATH_LENGTH_DEG": path_length_deg(F.col("BEGIN_LAT"), F.col("BEGIN_LON"),
                                           F.col("END_LAT"), F.col("END_LON")),
        "IS_COASTAL": is_coastal(F.col("BEGIN_LAT"), F.col("BEGIN_LON")),
        "EF_NUMERIC": ef_number(F.col("TOR_F_SCALE")),
    })


def with_human_impact(df: DataFrame) -> DataFrame:
    counts = ["INJURIES_DIRECT", "INJURIES_INDIRECT", "DEATHS_DIRECT", "DEATHS_INDIRECT"]
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in counts})
    df = df.withColumns({"TOTAL_INJURIES": F.col("INJURIES_DIRECT") + F.col("INJURIES_INDIRECT"),
                         "TOTAL_DEATHS": F.col("DEATHS_DIRECT") + F.col("DEATHS_INDIRECT")})
    return df.withColumn("HUMAN_IMPACT", F.col("TOTAL_INJURIES") + 10 * F.col("TOTAL_DEATHS"))


def with_episode_size(df: DataFrame, cap: int = EPISODE_SIZE_CAP,
                      name: str = "EPISODE_SIZE") -> DataFrame:
    """Events sharing the row's EPISODE_ID, capped; 1 for a null episode.

    Counts are partially aggregated before the shuffle, so a hot episode costs
    one row per map task. The lookup join keeps one row per episode on its
    build side; adaptive skew handling splits a hot episode on the event side.
    The sizes are hashed, so the wide event rows are not sorted for the join.
    """
    sizes = (df.filter(F.col("EPISODE_ID").isNotNull()).groupBy("EPISODE_ID")
             .agg(F.count(F.lit(1)).alias("_episode_rows")))
    joined = df.join(sizes.hint("shuffle_hash"), "EPISODE_ID", "left")
    return joined.withColumn(
        name, F.when(F.col("EPISODE_ID").isNull(), F.lit(1))
        .otherwise(F.least(F.col("_episode_rows"), F.lit(cap))).cast("int")).drop("_episode_rows")


@dataclass(frozen=True)
class TierCuts:
    """Interpolated quartiles of positive total damage."""
    q1: float | None
    q2: float | None
    q3: float | None


def damage_tier_cuts(df: DataFrame, damage_col: str = "TOTAL_DAMAGE") -> TierCuts:
    """Exact linearly interpolated quartiles (position p*(n-1)) of positive damage.

    Spark's exact ``percentile`` keeps a value-to-count map per task, so its
    size is bounded by distinct damage values, not rows.
    """
    positive = F.when(F.col(damage_col) > 0, F.col(damage_col))  # a filter would parse the damage text twice
    row = df.agg(F.percentile(positive, [0.25, 0.5, 0.75]).alias("q")).first()
    q = row["q"] if row is not None else None
    if not q:
        return TierCuts(None, None, None)
    return TierCuts(float(q[0]), float(q[1]), float(q[2]))


def tier_expression(damage, cuts: TierCuts):
    """DAMAGE_CLASS for a damage column given the cut points."""
    if cuts.q1 is None:
        return F.when(damage == 0, TIER_NONE).otherwise(TIER_LOW)
    return (F.when(damage == 0, TIER_NONE)
            .when(damage <= cuts.q1, TIER_LOW)
            .when(damage <= cuts.q2, TIER_MEDIUM)
            .when(damage <= cuts.q3, TIER_HIGH)
            .otherwise(TIER_CATASTROPHIC))


def clean_and_engineer(raw: DataFrame) -> DataFrame:
    """All derived columns that need no other row."""
    df = normalize_labels(raw)
    df = with_damage(df)
    df = with_times(df)
    df = clean_coordinates(df)
    df = with_geo(df)
    return with_human_impact(df)


def process_events(raw: DataFrame) -> tuple[DataFrame, TierCuts]:
    """Processed table and its tier cut points from deduplicated raw rows."""
    engineered = clean_and_engineer(raw)
    cuts = damage_tier_cuts(engineered)
    processed = with_episode_size(engineered).withColumn("DAMAGE_CLASS", tier_expression(F.col("TOTAL_DAMAGE"), cuts))
    return processed.select(*PROCESSED_COLUMNS), cuts


def build_processed_events(spark: SparkSession, root: str, first_year: int = FIRST_YEAR,
                           last_year: int = LAST_YEAR) -> tuple[DataFrame, TierCuts]:
    """Processed events from the landed tables under ``root``."""
    return process_events(newest_revision_rows(spark, root, first_year, last_year))


def write_processed(processed: DataFrame, cuts: TierCuts, path: str) -> None:
    """Store the table partitioned by YEAR, with its cut points beside it.

    Rows are range-partitioned on (YEAR, EVENT_ID) before the write, so each
    task holds a contiguous slice and writes files for one or two years
    instead of one small file per year it happens to hold; within a file the
    EVENT_IDs are ordered, which keeps their Parquet min/max statistics tight.
    """
    laid_out = processed.repartitionByRange("YEAR", "EVENT_ID")
    laid_out.write.mode("overwrite").partitionBy("YEAR").parquet(f"{path}/events")
    spark = processed.sparkSession
    spark.createDataFrame([(cuts.q1, cuts.q2, cuts.q3)], "q1 double, q2 double, q3 double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/tier_cuts")


def read_processed(spark: SparkSession, path: str) -> tuple[DataFrame, TierCuts]:
    events = spark.read.parquet(f"{path}/events")
    row = spark.read.parquet(f"{path}/tier_cuts").first()
    return events.select(*PROCESSED_COLUMNS), TierCuts(row["q1"], row["q2"], row["q3"])
