"""What a newer revision of a landed file changed, and which landed rows are faulty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squall.functions.damage import parse_damage, unreadable_damage
from squall.functions.geo import begin_point_outside, nan_to_null
from squall.functions.labels import strip_blanks
from squall.functions.times import parse_event_time
from squall.operators.common import broadcast_if_small

# Columns that say where a row came from, and the event key: they aren't compared.
NOT_COMPARED = {"EVENT_ID", "source_file", "landed_at"}
# Long free text is compared by its digest, so that a row stays short in the shuffle.
LONG_TEXT = {"EPISODE_NARRATIVE", "EVENT_NARRATIVE"}


def successive_revisions(files: DataFrame) -> DataFrame:
    """(data_year, old_file, new_file): each readable details file of a year that has one before it."""
    order = Window.partitionBy("data_year").orderBy("created", "file_name")
    readable = files.where("table_kind = 'details' and size_bytes > 0")
    return readable.select("data_year", F.lag("file_name").over(order).alias("old_file"), F.col("file_name").alias("new_file")).where("old_file is not null")


def _comparable(field: T.StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        value = nan_to_null(value)
    return (F.unhex(F.sha2(value, 256)) if field.name in LONG_TEXT else value).alias(field.name)


def revision_changes(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Events that each newer file of a year added, removed or changed, with their damage before and after.

    Files without a neighbour in their year leave at the first join. One grouping then brings the two sides of an event
    together and merges repeated rows; a group holds the copies of one event in two files.
    """
    pairs = successive_revisions(files)
    sides = pairs.select("data_year", "old_file", "new_file", F.explode(F.array(
        F.struct(F.lit("old").alias("side"), F.col("old_file").alias("source_file")),
        F.struct(F.lit("new").alias("side"), F.col("new_file").alias("source_file")))).alias("s")).select("*", "s.*").drop("s")
    fields = sorted((f for f in rows.schema.fields if f.name not in NOT_COMPARED), key=lambda f: f.name)
    damage = parse_damage(F.col("DAMAGE_PROPERTY")) + parse_damage(F.col("DAMAGE_CROPS"))
    packed = rows.select("source_file", "EVENT_ID", F.struct(*map(_comparable, fields), damage.alias("_damage")).alias("row"))
    both = packed.join(broadcast_if_small(sides), "source_file").groupBy("data_year", "old_file", "new_file", "EVENT_ID").agg(
        *[F.max(F.when(F.col("side") == side, F.col("row"))).alias(side) for side in ("old", "new")])
    old, new = F.col("old"), F.col("new")
    unequal = F.filter(F.array(*[F.when(~old[f.name].eqNullSafe(new[f.name]), F.lit(f.name)) for f in fields]), lambda name: name.isNotNull())
    present = old.isNotNull() & new.isNotNull()
    compared = both.select("*", F.when(present, unequal).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").when(F.size("changed_columns") > 0, "changed")
    return compared.select("data_year", "old_file", "new_file", "EVENT_ID", change.alias("change"), "changed_columns",
                           old["_damage"].alias("old_damage"), new["_damage"].alias("new_damage")).where("change is not null")


def _rules() -> dict[str, Column]:
    """Name and test of each rule that looks at one row alone."""
    kind = strip_blanks(F.col("EVENT_TYPE"))
    begin, end = parse_event_time(F.col("BEGIN_DATE_TIME")), parse_event_time(F.col("END_DATE_TIME"))
    point = begin_point_outside(nan_to_null(F.col("BEGIN_LAT")), nan_to_null(F.col("BEGIN_LON")))
    return {"no_event_type": kind.isNull() | (kind == ""), "no_begin_time": begin.isNull(), "end_before_begin": end < begin,
            "bad_damage": unreadable_damage(F.col("DAMAGE_PROPERTY")) | unreadable_damage(F.col("DAMAGE_CROPS")), "bad_point": point}


# Rules that a landed row is held against, in report order.
RULES = ["no_event_type", "no_begin_time", "end_before_begin", "bad_damage", "bad_point", "repeated_row"]


def with_faults(rows: DataFrame, place: list[str]) -> DataFrame:
    """``rows`` and ``faults``, the names of the rules that each fails.

    ``place``: columns that tell every row apart, such as its file and position. Of the rows of an event in one file, the first by
    ``place`` is no repeat. Repeats are found on these few columns, so whole rows are shuffled only if the repeats are many.
    """
    keys = ["source_file", "EVENT_ID"]
    spots = rows.select(*keys, F.struct(*place).alias("spot"))
    firsts = spots.groupBy(*keys).agg(F.min("spot").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = spots.join(firsts, keys).where("spot > first").select("spot.*", F.lit(True).alias("_repeated"))
    tests = _rules() | {"repeated_row": F.col("_repeated")}
    faults = F.filter(F.array(*[F.when(tests[rule], F.lit(rule)) for rule in RULES]), lambda name: name.isNotNull())
    return rows.join(broadcast_if_small(repeats), place, "left").withColumn("faults", faults).drop("_repeated")


def fault_counts(rows: DataFrame, faulty: DataFrame) -> DataFrame:
    """(source_file, rule, n_rows, n_failed) for each file of ``rows`` and each rule, also where none fails."""
    files = rows.groupBy("source_file").agg(F.count("*").alias("n_rows"))
    failed = faulty.select("source_file", F.explode("faults").alias("rule")).groupBy("source_file", "rule").agg(F.count("*").alias("n_failed"))
    asked = files.select("source_file", F.explode(F.array(*map(F.lit, RULES))).alias("rule"), "n_rows")
    return asked.join(failed, ["source_file", "rule"], "left").select("source_file", "rule", "n_rows", F.coalesce("n_failed", F.lit(0)).alias("n_failed"))
