"""Feature preparation for damage-tier classification."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.operators.common import broadcast_if_small
from squall.operators.neighbours import knn
from squall.operators.ordering import checkpointed, global_positions
from squall.operators.sampling import keyed_uniform

# Tier names in label order 0..3.
TIER_LABELS = ["Low", "Medium", "High", "Catastrophic"]
CATEGORICAL = ["EVENT_TYPE", "SEASON"]
NUMERIC = ["DURATION_MIN", "LOG_DURATION", "HOUR", "MONTH", "YEAR", "DECADE", "DAY_OF_WEEK", "INJURIES_DIRECT",
           "INJURIES_INDIRECT", "DEATHS_DIRECT", "DEATHS_INDIRECT", "HUMAN_IMPACT", "BEGIN_LAT", "BEGIN_LON",
           "IS_COASTAL", "PATH_LENGTH_DEG", "MAGNITUDE", "HAS_MAGNITUDE", "EF_NUMERIC", "EPISODE_SIZE"]
# Episode size cap used by the classifier features.
CLASSIFIER_EPISODE_CAP = 50
_FOLD_SALT = 202


def classification_features(events: DataFrame) -> DataFrame:
    """Labelled feature rows of damaging events (tier other than None)."""
    label = F.array_position(F.array(*[F.lit(t) for t in TIER_LABELS]), F.col("DAMAGE_CLASS")).cast("int") - 1
    rows = events.filter(F.col("DAMAGE_CLASS").isin(*TIER_LABELS))
    return rows.select(
        "EVENT_ID", label.alias("label"), "EVENT_TYPE", "SEASON", "DURATION_MIN",
        F.log1p("DURATION_MIN").alias("LOG_DURATION"), "HOUR", "MONTH", "YEAR", "DECADE", "DAY_OF_WEEK",
        "INJURIES_DIRECT", "INJURIES_INDIRECT", "DEATHS_DIRECT", "DEATHS_INDIRECT", "HUMAN_IMPACT",
        "BEGIN_LAT", "BEGIN_LON", "IS_COASTAL", "PATH_LENGTH_DEG", "MAGNITUDE",
        F.when(F.col("MAGNITUDE") > 0, 1).otherwise(0).alias("HAS_MAGNITUDE"), "EF_NUMERIC",
        F.least(F.col("EPISODE_SIZE"), F.lit(CLASSIFIER_EPISODE_CAP)).cast("int").alias("EPISODE_SIZE"),
        "STATE")


def impute_features(rows: DataFrame) -> DataFrame:
    """Fixed fills, state-median coordinates (then the filled column's median), drop incomplete rows."""
    filled = rows.fillna({"MAGNITUDE": 0.0, "PATH_LENGTH_DEG": 0.0, "EF_NUMERIC": -1, "EPISODE_SIZE": 0,
                          "LOG_DURATION": 0.0, "DECADE": 0, "IS_COASTAL": 0})
    # One row per state; broadcast once its size is checked.
    medians = (filled.filter(F.col("STATE").isNotNull()).groupBy("STATE")
               .agg(F.percentile("BEGIN_LAT", 0.5).alias("_mlat"), F.percentile("BEGIN_LON", 0.5).alias("_mlon")))
    filled = filled.join(broadcast_if_small(medians), "STATE", "left").withColumns({
        "BEGIN_LAT": F.coalesce("BEGIN_LAT", "_mlat"), "BEGIN_LON": F.coalesce("BEGIN_LON", "_mlon")})
    filled = filled.persist(StorageLevel.MEMORY_AND_DISK)
    overall = filled.agg(F.percentile("BEGIN_LAT", 0.5), F.percentile("BEGIN_LON", 0.5)).first()
    filled = filled.withColumns({"BEGIN_LAT": F.coalesce(F.col("BEGIN_LAT"), F.lit(overall[0]).cast("double")),
                                 "BEGIN_LON": F.coalesce(F.col("BEGIN_LON"), F.lit(overall[1]).cast("double"))})
    keep = ["EVENT_ID", "label", *CATEGORICAL, *NUMERIC]
    complete = F.lit(True)
    for c in keep:
        complete = complete & F.col(c).isNotNull()
    return filled.filter(complete).select(*keep)


def _quotas(counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Per-label test counts: floor or ceil of fraction*n, summing to round(fraction*N)."""
    total = sum(counts.values())
    want = int(math.floor(fraction * total + 0.5))
    base = {c: int(math.floor(fraction * n)) for c, n in counts.items()}
    order = sorted(counts, key=lambda c: (-(fraction * counts[c] - base[c]), c))
    extra = want - sum(base.values())
    for c in order:
        if extra <= 0:
            break
        if base[c] < counts[c] and fraction * counts[c] > base[c]:
            base[c] += 1
            extra -= 1
    return base


def ranked_within_label(rows: DataFrame, seed: int, salt: int) -> tuple[DataFrame, dict[int, int]]:
    """Rows with a 0-based rank in keyed random order within their label.

    Ranks come from one range-partitioned global order on (label, draw), so
    a large class spreads over many tasks; label offsets are scalars.
    """
    keyed = rows.withColumn("_u", keyed_uniform(F.col("EVENT_ID"), seed, salt))
    counts = {int(r["label"]): int(r["count"]) for r in keyed.groupBy("label").count().collect()}
    numbered = global_positions(keyed, "label", [F.col("_u"), F.col("EVENT_ID")], name="_gpos")
    offsets, running = {}, 0
    for c in sorted(counts):
        offsets[c] = running
        running += counts[c]
    offset_map = F.create_map(*[x for c, off in offsets.items() for x in (F.lit(c), F.lit(off))])
    ranked = numbered.withColumn("_rank", F.col("_gpos") - F.element_at(offset_map, F.col("label")))
    return ranked.drop("_gpos", "_u"), counts


def stratified_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``rows`` plus ``split`` (train/test), exact per-label quotas, keyed by id and seed."""
    ranked, counts = ranked_within_label(rows, seed, 101)
    quotas = _quotas(counts, test_fraction)
    qmap = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    split = F.when(F.col("_rank") < F.element_at(qmap, F.col("label")), "test").otherwise("train")
    return ranked.withColumn("split", split).drop("_rank")


def split_sizes(split_rows: DataFrame) -> DataFrame:
    per = split_rows.groupBy("label").agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                                          F.count_if(F.col("split") == "test").alias("test_rows"))
    total = per.agg(F.lit(None).cast("int").alias("label"), F.sum("train_rows").alias("train_rows"),
                    F.sum("test_rows").alias("test_rows"))
    return per.unionByName(total)


def stratified_folds(train_rows: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """Fold 0..k-1 per training row; within a label fold sizes differ by at most one."""
    ranked, _ = ranked_within_label(train_rows, seed, _FOLD_SALT)
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank")


def standardize(rows: DataFrame, columns: list[str] = NUMERIC, fit_filter=None) -> DataFrame:
    """(v - mean)/population deviation with statistics from the fit rows; 0 for a constant column."""
    fit = rows if fit_filter is None else rows.filter(fit_filter)
    stats = fit.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    out = []
    for i, c in enumerate(columns):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if s is None or s == 0 or m is None:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    others = [c for c in rows.columns if c not in columns]
    return rows.select(*others, *out)


INFREQUENT = "infrequent"


def one_hot_levels(train: DataFrame, column: str, min_frequency: int = 500) -> tuple[list[str], bool]:
    """Frequent training levels of a column (sorted) and whether an infrequent bucket exists."""
    counts = train.groupBy(column).count().collect()
    frequent = sorted(r[column] for r in counts if r["count"] >= min_frequency and r[column] is not None)
    rare = any(r["count"] < min_frequency for r in counts)
    return frequent, rare


def one_hot_codes(rows: DataFrame, levels: dict[str, tuple[list[str], bool]]) -> DataFrame:
    """Per categorical column: the row's level code and the number of one-hot columns."""
    cols = []
    for column, (frequent, rare) in levels.items():
        fallback = F.lit(INFREQUENT) if rare else F.lit(None).cast("string")
        code = F.when(F.col(column).isin(*frequent), F.col(column)).otherwise(fallback) if frequent else fallback
        cols.append(code.alias(f"{column}_code"))
    return rows.select("*", *cols)


def encoded_vector(rows: DataFrame, levels: dict[str, tuple[list[str], bool]], numeric: list[str] = NUMERIC):
    """Dense feature array: standardised numerics then one-hot codes; and the feature names."""
    names = list(numeric)
    parts = [F.col(c).cast("double") for c in numeric]
    for column, (frequent, rare) in levels.items():
        cats = frequent + ([INFREQUENT] if rare else [])
        for level in cats:
            names.append(f"{column}_{level}")
            parts.append(F.when(F.col(f"{column}_code") == level, 1.0).otherwise(0.0))
    return rows.withColumn("features", F.array(*parts)), names


def smote(train: DataFrame, k: int = 5, seed: int = 42, id_col: str = "row_id") -> DataFrame:
    """Grow every class to the largest class size with interpolated synthetic rows.

    Returns (id, label, features, synthetic, seed_id); see ``training_sets``.
    """
    return training_sets(train.withColumnRenamed(id_col, "id"), k, seed=seed).select(
        F.col("id").alias(id_col), "label", "features", "synthetic", "seed_id")


def training_sets(rows: DataFrame, k: int = 5, n_folds: int = 0, seed: int = 42, group: str | None = None) -> DataFrame:
    """The training rows of every cross-validation fold, each grown to equal class sizes from its own rows only.

    Returns (group, set, id, label, features, fold, synthetic, seed_id). Set -1 has all rows; set f, for each of ``n_folds`` folds, has
    those outside fold f. Within a class, fold sizes differ by at most one. A synthetic row is x + u * (y - x), with u in [0, 1], for a row
    x and one of its k nearest other rows y of the same class and set. Each row of a class seeds floor or ceil(needed / rows) of them.
    Synthetic ids are negative and unique in a set. With ``group``, a column of small whole numbers, each group is grown by itself.
    """
    given = F.col(group).cast("long") if group else F.lit(0).cast("long")
    rows = rows.select(given.alias("group"), "id", "label", F.col("features").cast("array<double>").alias("features"))
    counts = {(r["group"], int(r["label"])): r["count"] for r in rows.groupBy("group", "label").count().collect()}
    groups, labels = max([g for g, _ in counts], default=0) + 1, max([c for _, c in counts], default=0) + 1
    keyed = rows.withColumns({"EVENT_ID": F.col("id") * groups + F.col("group"), "own": F.col("label")}).withColumn(
        "label", (F.col("group") * labels + F.col("label")).cast("int"))
    ranked, _ = ranked_within_label(keyed, seed, _FOLD_SALT)
    fold = F.pmod("_rank", F.lit(n_folds)).cast("int") if n_folds else F.lit(-2)
    ranked = checkpointed(ranked.withColumn("fold", fold))

    plan = []
    for held_out in range(-1, n_folds):
        inside = {key: n - (len(range(held_out, n, n_folds)) if held_out >= 0 else 0) for key, n in counts.items()}
        for (g, c), n in inside.items():
            need = max(m for (h, _), m in inside.items() if h == g) - n
            if need > 0 and n > 1:
                plan.append((held_out, g * labels + c, need // n, need % n, min(k, n - 1)))
    sets = F.filter(F.sequence(F.lit(-1), F.lit(n_folds - 1)), lambda s: s != F.col("fold")) if n_folds else F.array(F.lit(-1))
    members = ranked.withColumn("set", F.explode(sets))
    real = members.select("group", "set", "id", F.col("own").alias("label"), "features", "fold", F.lit(False).alias("synthetic"), F.col("id").alias("seed_id"))
    if not plan:
        return real
    # A few rows for each set and class.
    planned = F.broadcast(rows.sparkSession.createDataFrame(plan, "set int, label int, per_row int, extra int, choice int"))
    # The nearest rows of every fold by itself: without one of them, they still hold the nearest of all others.
    near = (knn(ranked, ranked, k, id_col="EVENT_ID", vec_col="features", within="label", each="fold").groupBy("qid")
            .agg(F.array_sort(F.collect_list(F.struct("d", "rid", F.col("fold").cast("int").alias("fold")))).alias("near")))
    before = F.when(F.col("set") < 0, F.col("_rank")).otherwise(
        F.col("_rank") - F.floor((F.col("_rank") + n_folds - 1 - F.col("set")) / F.lit(max(n_folds, 1)))) if n_folds else F.col("_rank")
    seeds = (members.join(planned, ["set", "label"]).withColumn("m", F.col("per_row") + (before < F.col("extra")).cast("int")).where("m > 0")
             .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("m") - 1))))
    pick = F.floor(keyed_uniform(F.struct("EVENT_ID", "set"), seed, F.col("j") * 2 + 1) * F.col("choice")).cast("int")
    drawn = seeds.join(near, F.col("EVENT_ID") == F.col("qid")).withColumns({
        "rid": F.get(F.filter("near", lambda x: x["fold"] != F.col("set")), pick)["rid"],
        "u": keyed_uniform(F.struct("EVENT_ID", "set"), seed, F.col("j") * 2 + 2)})
    others = ranked.select(F.col("EVENT_ID").alias("rid"), F.col("features").alias("y"))
    stride = max(per_row for _, _, per_row, _, _ in plan) + 1
    synthetic = drawn.join(others, "rid").select(
        "group", "set", (-(F.col("id") * stride + F.col("j")) - 1).cast("long").alias("id"), F.col("own").alias("label"),
        F.zip_with("features", "y", lambda a, b: a + F.col("u") * (b - a)).alias("features"), F.lit(None).cast("int").alias("fold"),
        F.lit(True).alias("synthetic"), F.col("id").alias("seed_id"))
    return real.unionByName(synthetic)
