"""Feature preparation jobs of the damage-tier classifiers.

The labelled, imputed and split feature table is built once per run and
checkpointed, so every model and report reads the same split.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import features as ft
from squall.operators.ordering import checkpointed
from squall.plans.tables import processed_events
from squall.session import output_root
from squall.sinks import write_result_csv

_CACHE: dict[tuple, object] = {}
# Folds used by the tree, boosting and forest searches, the neighbour search, and the kernel machine.
FOLDS_DEFAULT, FOLDS_KNN, FOLDS_SVM = 10, 5, 3


def _key(spark: SparkSession, root: str, name: str) -> tuple:
    return spark.sparkContext.applicationId, root.rstrip("/"), name


def classification_features(spark: SparkSession, root: str) -> DataFrame:
    return ft.classification_features(processed_events(spark, root)).drop("STATE")


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    key = _key(spark, root, "imputed")
    if key not in _CACHE:
        rows = ft.impute_features(ft.classification_features(processed_events(spark, root)))
        _CACHE[key] = rows.persist(StorageLevel.MEMORY_AND_DISK)
    return _CACHE[key]


def split_table(spark: SparkSession, root: str) -> DataFrame:
    """Imputed feature rows with their train/test split (stored as a column)."""
    key = _key(spark, root, "split")
    if key not in _CACHE:
        split = ft.stratified_split(impute_features(spark, root)).transform(checkpointed)
        _CACHE[key] = split
    return _CACHE[key]


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """The split of every row; the result ``split_sizes`` holds its sizes per label and in total."""
    write_result_csv(split_sizes(spark, root), "split_sizes", f"{output_root(spark)}/results")
    return split_table(spark, root).select("EVENT_ID", "label", "split")


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label and split, plus a total row (label null)."""
    return ft.split_sizes(split_table(spark, root))


def stratified_folds(spark: SparkSession, root: str, k: int = FOLDS_DEFAULT) -> DataFrame:
    train = split_table(spark, root).filter(F.col("split") == "train")
    return ft.stratified_folds(train, k).select("EVENT_ID", "label", "fold")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    split = split_table(spark, root)
    scaled = ft.standardize(split, ft.NUMERIC, F.col("split") == "train")
    return scaled.select("EVENT_ID", "split", *[F.col(c).cast("double") for c in ft.NUMERIC])


def category_levels(spark: SparkSession, root: str, min_frequency: int = 500) -> dict:
    key = _key(spark, root, f"levels{min_frequency}")
    if key not in _CACHE:
        train = split_table(spark, root).filter(F.col("split") == "train")
        _CACHE[key] = {c: ft.one_hot_levels(train, c, min_frequency) for c in ft.CATEGORICAL}
    return _CACHE[key]


def one_hot_infrequent(spark: SparkSession, root: str) -> DataFrame:
    levels = category_levels(spark, root)
    coded = ft.one_hot_codes(split_table(spark, root), levels)
    n_cols = {c: len(f) + (1 if rare else 0) for c, (f, rare) in levels.items()}
    return coded.select("EVENT_ID", "EVENT_TYPE_code", "SEASON_code",
                        F.lit(n_cols["EVENT_TYPE"]).alias("event_type_columns"),
                        F.lit(n_cols["SEASON"]).alias("season_columns"))


def encoded_table(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """(EVENT_ID, label, split, YEAR raw, features array) and the encoded feature names."""
    key = _key(spark, root, "encoded")
    if key not in _CACHE:
        levels = category_levels(spark, root)
        split = split_table(spark, root).withColumn("YEAR_RAW", F.col("YEAR"))
        scaled = ft.standardize(split, ft.NUMERIC, F.col("split") == "train")
        coded = ft.one_hot_codes(scaled, levels)
        enc, names = ft.encoded_vector(coded, levels)
        enc = enc.select("EVENT_ID", "label", "split", "YEAR_RAW", "features").transform(checkpointed)
        _CACHE[key] = (enc, names)
    return _CACHE[key]


def smote_oversample(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    enc, _ = encoded_table(spark, root)
    train = enc.filter(F.col("split") == "train").select(F.col("EVENT_ID").alias("row_id"), "label", "features")
    return ft.smote(train, k).select("row_id", "label", "synthetic", "features")
