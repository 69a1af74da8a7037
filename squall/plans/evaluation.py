"""Evaluation stage jobs over stored labels, models and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import evaluation as ev
from squall.session import scratch_path
from squall.sources.landed import table_path


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stored test-split predictions, one row per (model, event)."""
    pred = spark.read.parquet(table_path(root, "tier_predictions")).select(
        "model", F.col("event_id").cast("long"), F.col("label").cast("int"),
        F.col("prediction").cast("int"), F.col("probability").cast("array<double>"))
    return ev.one_per_model_event(pred)


def read_models(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "tier_models"))


def read_labelled(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "labelled_events")).select(
        F.col("event_id").cast("long"), F.col("label").cast("int"), "damage_class", "split").dropDuplicates(["event_id"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_matrix(read_predictions(spark, root))


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return ev.model_comparison(read_predictions(spark, root), read_models(spark, root))


def class_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.class_report(read_predictions(spark, root))


def roc_curves(spark: SparkSession, root: str) -> DataFrame:
    return ev.roc_curves(read_predictions(spark, root))


def pr_curves(spark: SparkSession, root: str) -> DataFrame:
    return ev.pr_curves(read_predictions(spark, root))


def calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    return ev.calibration_bins(read_predictions(spark, root))


def cohen_kappa(spark: SparkSession, root: str) -> DataFrame:
    return ev.cohen_kappa(read_predictions(spark, root))


def baseline_classifiers(spark: SparkSession, root: str) -> DataFrame:
    return ev.baseline_classifiers(read_labelled(spark, root))


def bootstrap_ci(spark: SparkSession, root: str, n_boot: int = 1000) -> DataFrame:
    return ev.bootstrap_ci(read_predictions(spark, root), n_boot=n_boot)


def mcnemar_tests(spark: SparkSession, root: str) -> DataFrame:
    return ev.mcnemar_tests(read_predictions(spark, root))


def model_evaluation_report(spark: SparkSession, root: str, n_boot: int = 1000) -> DataFrame:
    """Evaluation stage as a whole, gathered in one long summary table.

    Rows are (section, subject, measure, value, lower, upper): baselines on
    the stored labels, bootstrap intervals and kappa of the stored
    predictions, McNemar statistics of every model pair, and the temporal
    validation of the forest trained here. Each part is also saved as a
    result table.
    """
    from squall.plans.models import temporal_validation

    pred = read_predictions(spark, root)
    folder = scratch_path(spark, "evaluation")
    saved = {}
    for name, df in (("baselines", ev.baseline_classifiers(read_labelled(spark, root))), ("bootstrap", ev.bootstrap_ci(pred, n_boot=n_boot)),
                     ("kappa", ev.cohen_kappa(pred)), ("mcnemar", ev.mcnemar_tests(pred)), ("temporal", temporal_validation(spark, root))):
        df.write.parquet(f"{folder}/{name}")  # read back below, so that no part is worked out twice
        saved[name] = spark.read.parquet(f"{folder}/{name}")
    base, boot, kappa, tests, temporal = saved.values()
    none = F.lit(None).cast("double")
    parts = [
        base.select(F.lit("baseline").alias("section"), F.col("baseline").alias("subject"),
                    F.explode(F.create_map(*[x for m in ("accuracy", "macro_f1", "kappa")
                                             for x in (F.lit(m), F.col(m).cast("double"))])).alias("measure", "value"))
        .select("section", "subject", "measure", "value", none.alias("lower"), none.alias("upper")),
        boot.select(F.lit("bootstrap").alias("section"), F.col("model").alias("subject"),
                    F.col("metric").alias("measure"), F.col("point").alias("value"), "lower", "upper"),
        kappa.select(F.lit("kappa").alias("section"), F.col("model").alias("subject"), F.lit("kappa").alias("measure"),
                     F.col("kappa").cast("double").alias("value"), none.alias("lower"), none.alias("upper")),
        tests.select(F.lit("mcnemar").alias("section"), F.concat_ws(" vs ", "Model_A", "Model_B").alias("subject"),
                     F.explode(F.create_map(F.lit("chi2"), F.col("Chi2").cast("double"), F.lit("p_value"),
                                            F.col("p_value").cast("double"))).alias("measure", "value"))
        .select("section", "subject", "measure", "value", none.alias("lower"), none.alias("upper")),
        temporal.select(F.lit("temporal").alias("section"), F.lit("random_forest").alias("subject"),
                        F.explode(F.create_map(*[x for m in temporal.columns
                                                 for x in (F.lit(m), F.col(m).cast("double"))])).alias("measure", "value"))
        .select("section", "subject", "measure", "value", none.alias("lower"), none.alias("upper")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
