"""Profiling of the processed event table: summaries, rankings, distributions.

Every operator is a DataFrame-in, DataFrame-out aggregation. Group keys are
low-cardinality labels (types, states, years, tiers), so results are small;
partial aggregation before each shuffle keeps a hot key (one state holding a
large share of rows) from landing on a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.operators.common import adjusted_skewness, rank_small, top_values, value_grid

SEASONS = ["Winter", "Spring", "Summer", "Fall"]
DAMAGE = "TOTAL_DAMAGE"


def _positive(df: DataFrame) -> DataFrame:
    return df.filter(F.col(DAMAGE) > 0)


def dataset_summary(df: DataFrame) -> DataFrame:
    """One-row overview: size, year range, label variety, geocoding, damage, casualties."""
    geocoded = F.col("BEGIN_LAT").isNotNull() & F.col("BEGIN_LON").isNotNull()
    return df.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("YEAR").cast("int").alias("first_year"),
        F.max("YEAR").cast("int").alias("last_year"),
        F.count_distinct("EVENT_TYPE").alias("n_event_types"),
        F.count_distinct("STATE").alias("n_states"),
        (100.0 * F.avg(geocoded.cast("double"))).alias("pct_geocoded"),
        (100.0 * F.avg((F.col(DAMAGE) > 0).cast("double"))).alias("pct_positive"),
        F.sum(DAMAGE).alias("total_damage"),
        F.sum("TOTAL_DEATHS").cast("long").alias("total_deaths"),
        F.sum("TOTAL_INJURIES").cast("long").alias("total_injuries"))


def yearly_trend(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("YEAR").isNotNull()).groupBy("YEAR")
            .agg(F.count(F.lit(1)).alias("event_count"), F.sum(DAMAGE).alias("total_damage")))


def top_event_types(df: DataFrame, n_count: int = 15, n_damage: int = 15,
                    n_deaths: int = 8) -> DataFrame:
    """Leading types by events, damage and deaths, with each value's share."""
    per_type = (df.filter(F.col("EVENT_TYPE").isNotNull()).groupBy("EVENT_TYPE")
                .agg(F.count(F.lit(1)).cast("double").alias("count"),
                     F.sum(DAMAGE).cast("double").alias("damage"),
                     F.sum("TOTAL_DEATHS").cast("double").alias("deaths")))
    long = per_type.select("EVENT_TYPE", F.expr(
        "stack(3, 'count', count, 'damage', damage, 'deaths', deaths) as (metric, value)"))
    w_total = Window.partitionBy("metric")
    ranked = rank_small(long, [F.desc("value"), F.asc("EVENT_TYPE")], partition=["metric"])
    ranked = ranked.withColumn("share", F.try_divide(F.col("value"), F.sum("value").over(w_total)))
    limits = (F.when(F.col("metric") == "count", n_count)
              .when(F.col("metric") == "damage", n_damage).otherwise(n_deaths))
    return (ranked.filter(F.col("rank") <= limits)
            .select("metric", "rank", "EVENT_TYPE", "value", "share"))


def log_damage_by_type(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Log-damage quartiles of damaging rows for the most frequent types."""
    leaders = top_values(df, "EVENT_TYPE", top_n).select("EVENT_TYPE")
    rows = _positive(df).join(F.broadcast(leaders), "EVENT_TYPE", "left_semi")
    stats = (rows.groupBy("EVENT_TYPE")
             .agg(F.count(F.lit(1)).alias("n_positive"),
                  F.percentile("LOG_DAMAGE", [0.25, 0.5, 0.75]).alias("q")))
    stats = stats.select("EVENT_TYPE", "n_positive", F.col("q")[0].alias("q1"),
                         F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    return rank_small(stats, [F.desc("median"), F.asc("EVENT_TYPE")], name="order_rank")


def seasonal_crosstab(df: DataFrame, top_n: int = 12) -> DataFrame:
    """Row shares of the four seasons for each leading type, zero-filled."""
    leaders = top_values(df, "EVENT_TYPE", top_n, alias="type_rows")
    counts = (df.join(F.broadcast(leaders.select("EVENT_TYPE")), "EVENT_TYPE", "left_semi")
              .groupBy("EVENT_TYPE", "SEASON").agg(F.count(F.lit(1)).alias("n")))
    grid = value_grid(leaders, "SEASON", SEASONS, "string")
    out = grid.join(counts, ["EVENT_TYPE", "SEASON"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    return out.select("EVENT_TYPE", "SEASON", "n", (100.0 * F.col("n") / F.col("type_rows")).alias("pct"))


def hex_density(df: DataFrame, gridsize: int = 80, x_col: str = "BEGIN_LON",
                y_col: str = "BEGIN_LAT") -> DataFrame:
    """Counts per non-empty hexagon of two offset lattices over the point extent."""
    pts = df.filter(F.col(x_col).isNotNull() & F.col(y_col).isNotNull()).select(
        F.col(x_col).alias("x"), F.col(y_col).alias("y"))
    ext = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    schema = "lattice string, i int, j int, centre_lon double, centre_lat double, count bigint"
    if ext is None or ext[0] is None:
        return df.sparkSession.createDataFrame([], schema)
    xmin, xmax, ymin, ymax = (float(v) for v in ext)
    nx = gridsize
    ny = int(math.floor(nx / math.sqrt(3)))
    sx = (xmax - xmin) / nx if xmax > xmin else 1.0
    sy = (ymax - ymin) / ny if ymax > ymin else 1.0
    u = (F.col("x") - xmin) / sx
    v = (F.col("y") - ymin) / sy
    ia, ja = F.bround(u, 0), F.bround(v, 0)
    ib, jb = F.floor(u), F.floor(v)
    da = (u - ia) ** 2 + 3 * (v - ja) ** 2
    db = (u - ib - 0.5) ** 2 + 3 * (v - jb - 0.5) ** 2
    use_a = da < db
    cells = pts.select(
        F.when(use_a, "A").otherwise("B").alias("lattice"),
        F.when(use_a, ia).otherwise(ib).cast("int").alias("i"),
        F.when(use_a, ja).otherwise(jb).cast("int").alias("j"))
    counted = cells.groupBy("lattice", "i", "j").agg(F.count(F.lit(1)).alias("count"))
    offset = F.when(F.col("lattice") == "A", 0.0).otherwise(0.5)
    return counted.select("lattice", "i", "j",
                          (F.lit(xmin) + (F.col("i") + offset) * sx).alias("centre_lon"),
                          (F.lit(ymin) + (F.col("j") + offset) * sy).alias("centre_lat"), "count")


CORRELATION_COLUMNS = ["TOTAL_DAMAGE", "DAMAGE_PROPERTY_NUM", "DAMAGE_CROPS_NUM", "DURATION_MIN",
                       "INJURIES_DIRECT", "DEATHS_DIRECT", "TOTAL_INJURIES", "TOTAL_DEATHS",
                       "HUMAN_IMPACT", "BEGIN_LAT", "BEGIN_LON", "MAGNITUDE"]


def correlation_matrix(df: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r of every ordered column pair over pairwise-complete rows, in one scan.

    Each row yields one (pair, x, y) record per unordered column pair and a
    single grouped aggregation takes the co-moments with ``regr_*``, which
    skip a record when either value is null; r is null for fewer than two
    pairs or a constant column. Four aggregates over a pair key keep the
    generated code small however many columns are asked for, and partial
    aggregation leaves one record per pair and task for the shuffle.
    """
    pairs = [(a, b) for ia, a in enumerate(columns) for b in columns[ia:]]
    records = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                        for a, b in pairs])
    moments = (df.select(F.inline(records))
               .groupBy("col_a", "col_b")
               .agg(F.regr_count("y", "x").cast("long").alias("n_pairs"), F.regr_sxx("y", "x").alias("sxx"),
                    F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy")))
    r = F.when((F.col("n_pairs") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    r = F.when(F.col("col_a") == F.col("col_b"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    both = F.array(F.struct(F.col("col_a"), F.col("col_b")),
                   F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b")))
    return (moments.select(F.explode(F.array_distinct(both)).alias("p"), "n_pairs", r.alias("r"))
            .select("p.col_a", "p.col_b", "n_pairs", "r"))


def missing_profile(raw: DataFrame, top_n: int = 25) -> DataFrame:
    """Null count and share per raw column (NaN counts as null), worst first."""
    checks = []
    for field in raw.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if field.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        checks.append(F.count_if(missing).alias(field.name))
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"), *checks)
    long = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("null_count"))
        for f in raw.schema.fields])))
    long = long.filter(F.col("null_count") > 0).select(
        "column_name", "null_count", (100.0 * F.col("null_count") / F.col("_rows")).alias("null_pct"))
    return long.orderBy(F.desc("null_count"), F.asc("column_name")).limit(top_n)


def temporal_counts(df: DataFrame) -> DataFrame:
    """Counts by hour, month, weekday and season, each value present even at 0."""
    spark: SparkSession = df.sparkSession
    long = df.select(F.expr(
        "stack(4, 'hour', cast(HOUR as string), 'month', cast(MONTH as string), "
        "'weekday', cast(DAY_OF_WEEK as string), 'season', SEASON) as (dimension, value)"))
    counts = (long.filter(F.col("value").isNotNull()).groupBy("dimension", "value")
              .agg(F.count(F.lit(1)).alias("count")))
    grid_rows = ([("hour", str(h)) for h in range(24)] + [("month", str(m)) for m in range(1, 13)]
                 + [("weekday", str(d)) for d in range(7)] + [("season", s) for s in SEASONS])
    grid = spark.createDataFrame(grid_rows, "dimension string, value string")
    return (grid.join(counts, ["dimension", "value"], "left")
            .select("dimension", "value", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def damage_vs_impact(df: DataFrame, duration_cap: float = 500.0) -> DataFrame:
    rows = df.filter((F.col(DAMAGE) > 0) & (F.col("HUMAN_IMPACT") > 0))
    return rows.select("EVENT_ID", "EVENT_TYPE", F.log10(DAMAGE).alias("log_damage"),
                       F.log10(F.col("HUMAN_IMPACT") + 1).alias("log_impact"),
                       F.when(F.col("DURATION_MIN").isNotNull(),
                              F.least(F.col("DURATION_MIN"), F.lit(duration_cap))).alias("duration_capped"))


def state_stats(df: DataFrame, top_n: int | None = None) -> DataFrame:
    per_state = (df.filter(F.col("STATE").isNotNull()).groupBy("STATE")
                 .agg(F.count(F.lit(1)).alias("count"), F.sum(DAMAGE).alias("total_damage"),
                      F.sum("TOTAL_DEATHS").cast("long").alias("total_deaths")))
    per_state = per_state.withColumn("mean_damage", F.col("total_damage") / F.col("count"))
    ranked = rank_small(per_state, [F.desc("total_damage"), F.asc("STATE")], name="damage_rank")
    if top_n is not None:
        ranked = ranked.filter(F.col("damage_rank") <= top_n)
    return ranked.select("STATE", "count", "total_damage", "mean_damage", "total_deaths", "damage_rank")


def event_type_stats(df: DataFrame) -> DataFrame:
    """Per type: counts, damage totals and typical values, casualties, duration."""
    return (df.filter(F.col("EVENT_TYPE").isNotNull()).groupBy("EVENT_TYPE")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum(DAMAGE).alias("total_damage"),
                 F.avg(DAMAGE).alias("mean_damage"),
                 F.percentile(DAMAGE, 0.5).alias("median_damage"),
                 F.max(DAMAGE).alias("max_damage"),
                 F.sum("TOTAL_DEATHS").cast("long").alias("total_deaths"),
                 F.sum("TOTAL_INJURIES").cast("long").alias("total_injuries"),
                 F.avg("DURATION_MIN").alias("mean_duration"),
                 (100.0 * F.avg((F.col(DAMAGE) > 0).cast("double"))).alias("pct_with_damage")))


def tier_stats(df: DataFrame) -> DataFrame:
    per_tier = (df.groupBy("DAMAGE_CLASS")
                .agg(F.count(F.lit(1)).alias("count"), F.avg(DAMAGE).alias("mean_damage"),
                     F.percentile(DAMAGE, 0.5).alias("median_damage")))
    everything = Window.partitionBy()
    damaging = F.sum(F.when(F.col("DAMAGE_CLASS") != "None", F.col("count"))).over(everything)
    return per_tier.select(
        "DAMAGE_CLASS", "count", "mean_damage", "median_damage",
        (100.0 * F.col("count") / F.sum("count").over(everything)).alias("pct_of_all"),
        F.when(F.col("DAMAGE_CLASS") != "None", 100.0 * F.col("count") / damaging).alias("pct_of_damaging"))


def damage_histogram(df: DataFrame, bins: int = 100, clip_quantile: float = 0.99) -> DataFrame:
    """Equal-width histogram of positive damage capped at its upper quantile."""
    values = _positive(df).select(F.col(DAMAGE).alias("v"))
    ext = values.agg(F.min("v"), F.percentile("v", clip_quantile)).first()
    spark = df.sparkSession
    if ext is None or ext[0] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(ext[0]), float(ext[1])
    if lo == hi:
        lo, hi = lo - 0.5, lo + 0.5
    return equal_width_histogram(values.select(F.least(F.col("v"), F.lit(hi)).alias("v")), "v", lo, hi, bins)


def equal_width_histogram(values: DataFrame, col: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Counts in ``bins`` equal bins over [lo, hi]; the last bin holds hi; empty bins kept."""
    width = (hi - lo) / bins
    b = F.least(F.greatest(F.floor((F.col(col) - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = (values.filter(F.col(col).between(lo, hi)).select(b.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * width).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def tier_box_stats(df: DataFrame) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and flier counts of log10 damage per tier."""
    rows = _positive(df).filter(F.col("DAMAGE_CLASS") != "None").select(
        "DAMAGE_CLASS", F.log10(DAMAGE).alias("x"))
    quart = (rows.groupBy("DAMAGE_CLASS")
             .agg(F.count(F.lit(1)).alias("n"), F.percentile("x", [0.25, 0.5, 0.75]).alias("q"))
             .select("DAMAGE_CLASS", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                     F.col("q")[2].alias("q3")))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # At most five tiers: broadcasting their statistics is bounded.
    joined = rows.join(F.broadcast(quart), "DAMAGE_CLASS")
    whiskers = joined.groupBy("DAMAGE_CLASS").agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("whisker_high"))
    out = quart.join(whiskers, "DAMAGE_CLASS")
    fliers = rows.join(F.broadcast(out.select("DAMAGE_CLASS", "whisker_low", "whisker_high")), "DAMAGE_CLASS") \
        .groupBy("DAMAGE_CLASS").agg(F.count_if((F.col("x") < F.col("whisker_low"))
                                                | (F.col("x") > F.col("whisker_high"))).alias("n_fliers"))
    return out.join(fliers, "DAMAGE_CLASS").select(
        "DAMAGE_CLASS", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_fliers")


def damage_skew(df: DataFrame) -> DataFrame:
    pos = F.when(F.col(DAMAGE) > 0, F.col(DAMAGE))
    return df.agg(
        (100.0 * F.avg((F.col(DAMAGE) == 0).cast("double"))).alias("pct_zero"),
        F.count(pos).alias("n_positive"),
        adjusted_skewness(pos).alias("skew_damage"),
        adjusted_skewness(F.log10(pos)).alias("skew_log_damage"))


def damage_concentration(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Damage of the costliest ``share`` of damaging rows and its share of all damage.

    Works on (value, count) pairs: a running count over distinct values in
    descending order tells how many rows of each value fall inside the top k,
    so repeated values are taken partially at the cut.
    """
    totals = df.agg(F.count_if(F.col(DAMAGE) > 0).alias("n_positive"),
                    F.sum(DAMAGE).alias("all_damage")).first()
    n_positive = int(totals["n_positive"])
    all_damage = totals["all_damage"]
    k = int(math.floor(n_positive * share))
    per_value = _positive(df).groupBy(F.col(DAMAGE).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    # The running count is over distinct values, not event rows.
    before = F.coalesce(F.sum("c").over(Window.orderBy(F.desc("v")).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    taken = per_value.withColumn("take", F.least(F.greatest(F.lit(k) - before, F.lit(0)), F.col("c")))
    top = taken.agg(F.coalesce(F.sum(F.col("take") * F.col("v")), F.lit(0.0)).alias("top_damage"))
    all_col = F.lit(all_damage).cast("double")
    return top.select(F.lit(n_positive).cast("long").alias("n_positive"), F.lit(k).cast("long").alias("k"),
                      "top_damage", all_col.alias("all_damage"),
                      F.when(all_col != 0, F.col("top_damage") / all_col).alias("top_share"))


def headline_findings(df: DataFrame) -> DataFrame:
    """Costliest and deadliest type, and worst year and season by damage, in one scan."""
    grouped = (df.groupingSets([["EVENT_TYPE"], ["YEAR"], ["SEASON"]], "EVENT_TYPE", "YEAR", "SEASON")
               .agg(F.sum(DAMAGE).alias("dmg"), F.sum("TOTAL_DEATHS").cast("long").alias("deaths"),
                    F.grouping_id().alias("gid")))
    # grouping_id sets a bit for each column not grouped, first column highest.
    by_type = F.col("EVENT_TYPE").isNotNull() & (F.col("gid") == 3)
    by_year = F.col("YEAR").isNotNull() & (F.col("gid") == 5)
    by_season = F.col("SEASON").isNotNull() & (F.col("gid") == 6)

    def best(key: str, cond, value: str):
        order = F.when(cond, F.struct((-F.col(value)).alias("v"), F.col(key).alias("k")))
        return F.min_by(F.struct(F.col(key).alias("key"), F.col(value).alias("value")), order)

    picked = grouped.agg(best("EVENT_TYPE", by_type, "dmg").alias("c"),
                         best("EVENT_TYPE", by_type, "deaths").alias("d"),
                         best("YEAR", by_year, "dmg").alias("y"),
                         best("SEASON", by_season, "dmg").alias("s"))
    return picked.select(
        F.col("c.key").alias("costliest_type"), F.col("c.value").alias("costliest_damage"),
        F.col("d.key").alias("deadliest_type"), F.col("d.value").alias("deadliest_deaths"),
        (F.col("c.key") != F.col("d.key")).alias("types_differ"),
        F.col("y.key").cast("int").alias("worst_year"), F.col("y.value").alias("worst_year_damage"),
        F.col("s.key").alias("worst_season"), F.col("s.value").alias("worst_season_damage"))


def extreme_events(df: DataFrame, top_n: int = 50) -> DataFrame:
    """The costliest rows (ties by id), numbered, then only those with a map position."""
    top = df.orderBy(F.desc(DAMAGE), F.asc("EVENT_ID")).limit(top_n)
    ranked = rank_small(top, [F.desc(DAMAGE), F.asc("EVENT_ID")], name="damage_rank")
    return ranked.filter(F.col("BEGIN_LAT").isNotNull() & F.col("BEGIN_LON").isNotNull()).select(
        "EVENT_ID", "damage_rank", "EVENT_TYPE", "STATE", DAMAGE, "TOTAL_DEATHS", "YEAR",
        "BEGIN_LAT", "BEGIN_LON")
