"""Damage-tier model jobs: tune on training folds, refit, predict the test split, save.

Every family trains on the encoded training rows plus SMOTE's synthetic
rows. Each training fold grows its own, from its own rows only, so nothing of
a validation row is known before it is scored. Fitted models are saved under a
version tag and their test predictions are written as a table.
"""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squall.operators import classifiers as cl
from squall.operators import evaluation as ev
from squall.operators import features as ft
from squall.operators import forest
from squall.operators.ordering import checkpointed
from squall.operators.ordering import global_positions
from squall.operators.sampling import keyed_uniform
from squall.plans.features import FOLDS_DEFAULT, FOLDS_KNN, FOLDS_SVM, encoded_table, impute_features
from squall.session import output_root, path_exists
from squall.sources.landed import table_path

_CACHE: dict[tuple, object] = {}

# Search budget of the registered jobs: (draws, folds) per family. The
# library defaults in ``classifiers.SEARCH_DRAWS`` are the full searches.
REGISTERED_SEARCH = {
    "decision_tree": (30, FOLDS_DEFAULT),
    "random_forest": (20, FOLDS_DEFAULT),
    "knn": (8, FOLDS_KNN),
    "svm": (6, FOLDS_SVM),
    "xgboost": (4, 3),
    "lightgbm": (4, 3),
}
# The seven families of the whole training job, in report order.
FAMILIES = ["decision_tree", "random_forest", "knn", "svm", "xgboost", "lightgbm", "neural_network"]
# SMOTE neighbours: 3 for nearest neighbours and the kernel machine, else 5.
SMOTE_K = {"knn": 3, "svm": 3}
# Model names of the stored-model table for each family.
MODEL_NAMES = {"decision_tree": "decision_tree", "random_forest": "random_forest", "knn": "knn", "svm": "svm",
               "xgboost": "xgboost", "lightgbm": "lightgbm", "neural_network": "neural_network"}


def _key(spark: SparkSession, root: str, *parts) -> tuple:
    return (spark.sparkContext.applicationId, root.rstrip("/"), *parts)


def training_rows(spark: SparkSession, root: str, n_folds: int, smote_k: int) -> DataFrame:
    """The training split as a table of ``features.training_sets``."""
    key = _key(spark, root, "train", n_folds, smote_k)
    if key not in _CACHE:
        enc, _ = encoded_table(spark, root)
        train = enc.filter(F.col("split") == "train").select(F.col("EVENT_ID").alias("id"), "label", "features")
        _CACHE[key] = ft.training_sets(train, smote_k, n_folds).transform(checkpointed)
    return _CACHE[key]


def test_rows(spark: SparkSession, root: str) -> DataFrame:
    enc, _ = encoded_table(spark, root)
    return enc.filter(F.col("split") == "test").select(F.col("EVENT_ID").alias("id"), "label", "features")


def train_tier_model(spark: SparkSession, root: str, family: str, draws: int | None = None,
                     n_folds: int | None = None, params: dict | None = None,
                     version_tag: str | None = None) -> tuple[cl.TierModel, DataFrame, dict]:
    """Tune (unless ``params`` is given), refit on all training rows, predict the test split, save.

    Returns the model, its test predictions (EVENT_ID, label, prediction,
    probability) and a summary with the chosen setting, CV score and paths.
    """
    reg_draws, reg_folds = REGISTERED_SEARCH.get(family, (1, 3))
    draws = draws or reg_draws
    n_folds = n_folds or reg_folds
    smote_k = SMOTE_K.get(family, 5)
    searched = params is None and family in cl.SEARCH_SPACES
    rows = training_rows(spark, root, n_folds if searched else 0, smote_k)  # only a search needs the folds
    cv_score = None
    if searched:
        params, cv_score, _, model = cl.random_search_cv(family, rows, draws)
    else:
        params = params or {}
        model = cl.fit(family, params, rows.where("set = -1").select("id", "label", "features"))
    pred = model.predict(test_rows(spark, root)).select(
        F.col("id").alias("EVENT_ID"), "label", "prediction", "probability").persist(StorageLevel.MEMORY_AND_DISK)
    tag = version_tag or f"run-{uuid.uuid4().hex[:10]}"
    base = f"{output_root(spark)}/models/{MODEL_NAMES.get(family, family)}/{tag}"
    model.save(spark, base)
    pred.write.parquet(f"{output_root(spark)}/predictions/{MODEL_NAMES.get(family, family)}/{tag}")
    summary = {"family": family, "params": params, "cv_macro_f1": cv_score, "version_tag": tag, "path": base}
    return model, pred, summary


def _tiers(spark: SparkSession, root: str, family: str) -> DataFrame:
    key = _key(spark, root, "model", family)
    if key not in _CACHE:
        _CACHE[key] = train_tier_model(spark, root, family)
    return _CACHE[key][1]


def decision_tree_tiers(spark: SparkSession, root: str) -> DataFrame:
    return _tiers(spark, root, "decision_tree")


def random_forest_tiers(spark: SparkSession, root: str) -> DataFrame:
    return _tiers(spark, root, "random_forest")


def knn_tiers(spark: SparkSession, root: str) -> DataFrame:
    return _tiers(spark, root, "knn")


def rbf_svm_tiers(spark: SparkSession, root: str) -> DataFrame:
    return _tiers(spark, root, "svm")


def boosted_tree_tiers(spark: SparkSession, root: str, preset: str = "xgboost") -> DataFrame:
    """Depth-wise preset by default; ``preset="lightgbm"`` grows by leaf count."""
    return _tiers(spark, root, preset)


def mlp_tiers(spark: SparkSession, root: str) -> DataFrame:
    return _tiers(spark, root, "neural_network")


def mlp_history(spark: SparkSession, root: str) -> DataFrame:
    """Training and held-out loss and accuracy per epoch of the network."""
    _tiers(spark, root, "neural_network")
    model = _CACHE[_key(spark, root, "model", "neural_network")][0]
    rows = [(h["epoch"], h["train_loss"], h["train_accuracy"], h["val_loss"], h["val_accuracy"])
            for h in model.params["history"]]
    return spark.createDataFrame(rows, "epoch int, train_loss double, train_accuracy double, val_loss double, "
                                       "val_accuracy double")


def random_search_cv(spark: SparkSession, root: str, family: str = "decision_tree") -> DataFrame:
    """Every sampled setting of one family with its mean validation macro F1, best first.

    The best one is fitted to all training rows; ``test_macro_f1`` is that model's score on the test split.
    """
    draws, n_folds = REGISTERED_SEARCH[family]
    rows = training_rows(spark, root, n_folds, SMOTE_K.get(family, 5))
    best, score, table, model = cl.random_search_cv(family, rows, draws)
    tested = cl.macro_f1(model.predict(test_rows(spark, root)))
    out = [(json.dumps(s, sort_keys=True), float(v), s == best, tested if s == best else None) for s, v in table]
    df = spark.createDataFrame(out, "setting string, cv_macro_f1 double, chosen boolean, test_macro_f1 double")
    return df.orderBy(F.desc("cv_macro_f1"), "setting")


def _stored_models(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "tier_models"))


# Stored setting names mapped to this library's setting names, per family.
_PARAM_NAMES = {
    "random_forest": {"n_estimators": "n_trees", "max_depth": "max_depth", "max_features": "max_features",
                      "class_weight": "class_weight"},
    "decision_tree": {"max_depth": "max_depth", "min_samples_leaf": "min_leaf", "criterion": "impurity"},
    "knn": {"n_neighbors": "k", "weights": "weights", "metric": "metric"},
    "svm": {"C": "C", "gamma": "gamma"},
    "xgboost": {"n_estimators": "rounds", "max_depth": "max_depth", "learning_rate": "rate",
                "subsample": "subsample"},
    "lightgbm": {"n_estimators": "rounds", "num_leaves": "num_leaves", "learning_rate": "rate"},
    "neural_network": {"epochs": "epochs"},
}
_PARAM_DEFAULTS = {
    "random_forest": {"n_trees": 100, "max_depth": None, "min_split": 2, "max_features": "sqrt", "class_weight": None},
    "decision_tree": {"max_depth": 10, "min_leaf": 1, "min_split": 2, "impurity": "gini", "class_weight": None},
    "knn": {"k": 5, "weights": "uniform", "metric": "euclidean"},
    "svm": {"C": 1.0, "gamma": "scale"},
    "xgboost": {"rounds": 100, "max_depth": 6, "rate": 0.1, "subsample": 1.0, "colsample": 1.0, "min_child": 1},
    "lightgbm": {"rounds": 100, "num_leaves": 31, "rate": 0.1, "subsample": 1.0, "colsample": 1.0, "min_child": 20},
    "neural_network": {"epochs": 50},
}


def recorded_params(family: str, text: str) -> dict:
    """This library's settings for a stored model's recorded settings (JSON text)."""
    given = json.loads(text) if text else {}
    params = dict(_PARAM_DEFAULTS[family])
    for src, dst in _PARAM_NAMES[family].items():
        if src in given:
            params[dst] = given[src]
    return params


def batch_predict(spark: SparkSession, root: str, model: str = "random_forest") -> DataFrame:
    """Score every prepared event row with the saved model of the stored version tag.

    The model saved under ``models/<model>/<version_tag>`` is loaded; if this
    deployment has none yet, it is fitted once with the stored settings and
    saved under that tag, then loaded back. The predictions are written as a
    table, which is returned. An unknown model name raises.
    """
    info = _stored_models(spark, root).filter(F.col("model") == model).select("version_tag", "params").first()
    if info is None:
        raise KeyError(f"no stored model named {model!r}")
    family = model if model in _PARAM_NAMES else None
    if family is None:
        raise KeyError(f"model family of {model!r} is not supported")
    path = f"{output_root(spark)}/models/{model}/{info['version_tag']}"
    if not path_exists(spark, path):
        train_tier_model(spark, root, family, params=recorded_params(family, info["params"]),
                         version_tag=info["version_tag"])
    scored = predict_with_version(spark, root, model, info["version_tag"])
    out = f"{output_root(spark)}/predictions/{model}/batch-{uuid.uuid4().hex[:10]}"
    scored.write.parquet(out)
    return spark.read.parquet(out)


def predict_with_version(spark: SparkSession, root: str, model: str, version_tag: str) -> DataFrame:
    """Score every prepared event row with the model saved under a version tag. An unknown tag raises."""
    path = f"{output_root(spark)}/models/{model}/{version_tag}"
    if not path_exists(spark, path):
        raise KeyError(f"no model {model!r} is saved under the tag {version_tag!r}")
    return load_and_predict(spark, root, cl.TierModel.load(spark, path), model)


def load_and_predict(spark: SparkSession, root: str, loaded: cl.TierModel, name: str) -> DataFrame:
    enc, _ = encoded_table(spark, root)
    rows = enc.select(F.col("EVENT_ID").alias("id"), "label", "features")
    return loaded.predict(rows).select(F.col("id").alias("EVENT_ID"), F.lit(name).alias("model"), "prediction",
                                       "probability")


def trained(spark: SparkSession, root: str, family: str) -> tuple[cl.TierModel, DataFrame, dict]:
    """The tuned model of a family, its test predictions and its summary (built once per run)."""
    _tiers(spark, root, family)
    return _CACHE[_key(spark, root, "model", family)]


def damage_tier_training(spark: SparkSession, root: str) -> DataFrame:
    """Tune and fit all seven families, compare them on the test split and save the best.

    Returns the comparison table (one row per model, ranked by macro F1);
    the best model is saved again under ``models/best/<its tag>``.
    """
    preds, summaries = [], []
    for family in FAMILIES:
        _, pred, summary = trained(spark, root, family)
        preds.append(pred.select(F.lit(MODEL_NAMES[family]).alias("model"), F.col("EVENT_ID").alias("event_id"),
                                 "label", "prediction", "probability"))
        summaries.append((MODEL_NAMES[family], summary["version_tag"], json.dumps(summary["params"], default=str),
                          float(summary["cv_macro_f1"]) if summary["cv_macro_f1"] is not None else float("nan")))
    all_pred = preds[0]
    for p in preds[1:]:
        all_pred = all_pred.unionByName(p)
    models = spark.createDataFrame(summaries, "model string, version_tag string, params string, cv_macro_f1 double")
    table = ev.model_comparison(all_pred, models).persist(StorageLevel.MEMORY_AND_DISK)
    best = table.filter(F.col("rank") == 1).select("Model").first()
    if best is not None:
        family = next(f for f in FAMILIES if MODEL_NAMES[f] == best["Model"])
        model, _, summary = trained(spark, root, family)
        model.save(spark, f"{output_root(spark)}/models/best/{summary['version_tag']}")
    table.write.mode("overwrite").parquet(f"{output_root(spark)}/results/model_comparison")
    return table


def tree_importance(spark: SparkSession, root: str, top: int = 25) -> DataFrame:
    """Largest impurity importances of the tuned forest over encoded feature names."""
    model, _, _ = trained(spark, root, "random_forest")
    _, names = encoded_table(spark, root)
    setting = cl.forest_setting(model.params)
    found = forest.impurity_importance(model.parts["trees"], cl.N_CLASSES, setting["n_trees"], setting["max_depth"], setting["min_split"])
    share = {r["feature"]: r["importance"] for r in found.collect()}  # one row for each feature
    rows = sorted(((name, float(share.get(i, 0.0))) for i, name in enumerate(names)), key=lambda t: (-t[1], t[0]))[:top]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def _raw_feature_slots(names: list[str]) -> list[tuple[str, int, int]]:
    """(raw feature, first slot, slot count) of each raw feature in the encoded array."""
    out = []
    for raw in ft.NUMERIC:
        out.append((raw, names.index(raw), 1))
    for raw in ft.CATEGORICAL:
        idx = [i for i, n in enumerate(names) if n.startswith(f"{raw}_")]
        if idx:
            out.append((raw, min(idx), len(idx)))
    return out


def permutation_importance(spark: SparkSession, root: str, repeats: int = 5, seed: int = 42) -> DataFrame:
    """Mean and deviation of the test macro-F1 drop when one raw feature is shuffled.

    Every (feature, repeat) permutation of the whole test split is built at
    once by ``permuted_copies`` and all copies are scored in one pass of the
    forest.
    """
    model, _, _ = trained(spark, root, "random_forest")
    _, names = encoded_table(spark, root)
    slots = _raw_feature_slots(names)
    test = test_rows(spark, root)
    permuted = permuted_copies(test, [(a, n) for _, a, n in slots], len(names), repeats, seed)
    copies = len(slots) * repeats
    feat_idx = F.floor(F.col("perm") / repeats).cast("int")
    scored = model.predict(permuted.select((F.col("id") * copies + F.col("perm")).alias("id"), "label", "features"))
    per_perm = cl.macro_f1_by(scored.withColumn("perm", F.pmod("id", F.lit(copies)).cast("int")), ["perm"])
    base_f1 = cl.macro_f1(model.predict(test))
    feature_names = F.element_at(F.array(*[F.lit(r) for r, _, _ in slots]), feat_idx + 1)
    drops = per_perm.select(feature_names.alias("feature"), (F.lit(base_f1) - F.col("macro_f1")).alias("drop"))
    out = drops.groupBy("feature").agg(F.avg("drop").alias("importance_mean"),
                                       F.stddev_pop("drop").alias("importance_std"))
    return out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("importance_mean"), "feature")).cast("int")).orderBy("rank")


def permuted_copies(rows: DataFrame, slots: list[tuple[int, int]], width: int, repeats: int,
                    seed: int = 42) -> DataFrame:
    """(perm, id, label, features): one copy of ``rows`` per (slot group, repeat).

    Copy ``perm`` shuffles the array slots ``slots[perm // repeats]`` (first
    0-based slot, slot count) across rows and keeps the others. Rows are
    numbered by id; each copy also numbers them by a keyed random draw, and
    a row receives the slots of the row whose random number equals its id
    number - an equi-join on unique keys, with no group held in one task.
    """
    by_id = global_positions(rows.withColumn("_g", F.lit(0)), "_g", [F.col("id")], name="pos")
    n_rows = by_id.count()
    n_perm = len(slots) * repeats
    exploded = by_id.withColumn("perm", F.explode(F.sequence(F.lit(0), F.lit(n_perm - 1))))
    start_map = F.create_map(*[x for i, (a, _) in enumerate(slots) for x in (F.lit(i), F.lit(a + 1))])
    len_map = F.create_map(*[x for i, (_, n) in enumerate(slots) for x in (F.lit(i), F.lit(n))])
    feat_idx = (F.col("perm") / repeats).cast("int")
    a = F.element_at(start_map, feat_idx)
    n = F.element_at(len_map, feat_idx)
    keyed = exploded.withColumn("_draw", keyed_uniform(F.col("id"), seed, F.col("perm")))
    # Positions run on across copies; each copy holds n_rows rows.
    donors = global_positions(keyed, "perm", [F.col("_draw"), F.col("id")], name="pos").select(
        "perm", (F.col("pos") - F.col("perm") * F.lit(n_rows)).alias("pos"),
        F.slice("features", a, n).alias("donor"))
    receivers = exploded.select("perm", "pos", "id", "label", "features")
    joined = receivers.join(donors, ["perm", "pos"])
    empty = F.array().cast("array<double>")
    return joined.select("perm", "id", "label", F.concat(
        F.when(a > 1, F.slice("features", F.lit(1), F.greatest(a - 1, F.lit(1)))).otherwise(empty),
        "donor",
        F.when(a + n <= width, F.slice("features", a + n, F.greatest(F.lit(width) - (a + n) + 1, F.lit(1))))
        .otherwise(empty)).alias("features"))


def _forest_params(spark: SparkSession, root: str) -> dict:
    return dict(trained(spark, root, "random_forest")[2]["params"])


def learning_curve(spark: SparkSession, root: str, sizes: int = 5, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Train and validation macro-F1 of the tuned forest at growing training shares.

    Shares run from 15% to 100%; a row of a smaller share is in every larger one. Each share is cut into folds and grown to equal class
    sizes by itself, and all forests grow together. Scores are of real rows only.
    """
    enc, _ = encoded_table(spark, root)
    shares = [0.15 + i * (1.0 - 0.15) / (sizes - 1) for i in range(sizes)]
    part = F.explode(F.filter(F.sequence(F.lit(0), F.lit(sizes - 1)), lambda i: F.col("draw") < F.element_at(F.array(*map(F.lit, shares)), i + 1)))
    train = enc.where("split = 'train'").select(F.col("EVENT_ID").alias("id"), "label", "features", keyed_uniform(F.col("EVENT_ID"), seed).alias("draw"))
    sets = ft.training_sets(train.withColumn("part", part), 5, n_folds, seed, "part").transform(checkpointed)
    setting = cl.forest_setting(_forest_params(spark, root))
    number = (F.col("group") * n_folds + F.col("fold")).cast("int")
    inside = sets.where("set >= 0").withColumn("fold", F.col("set")).withColumn("set", number).select("set", "id", "label", "features", "synthetic")
    trees = checkpointed(forest.grow_forests(inside, setting["n_trees"], cl.N_CLASSES, [(setting["rule"], setting["balanced"])], seed,
                                             setting["max_depth"], setting["min_split"]))
    outside = sets.where("set = -1 and not synthetic").withColumn("set", number).select("set", "id", "label", "features")
    scores = []
    for kind, rows in (("train", inside.where("not synthetic")), ("val", outside)):
        scored = forest.score_forests(rows, trees, [setting], cl.N_CLASSES)
        scores.append(cl.macro_f1_by(scored, ["set"]).withColumnRenamed("macro_f1", f"{kind}_f1"))
    counted = inside.where("not synthetic").groupBy("set").agg(F.count("*").alias("rows"))
    share = F.element_at(F.array(*map(F.lit, shares)), F.floor(F.col("set") / n_folds).cast("int") + 1)
    return counted.join(scores[0], "set").join(scores[1], "set").groupBy(share.alias("share")).agg(
        F.avg("rows").alias("train_rows"), F.avg("train_f1").alias("train_f1_mean"), F.stddev_pop("train_f1").alias("train_f1_std"),
        F.avg("val_f1").alias("val_f1_mean"), F.stddev_pop("val_f1").alias("val_f1_std")).orderBy("share")


# What the features measure; the ablation leaves out one group at a time. Each feature is in one group.
MEASURED = {
    "kind of event": ["EVENT_TYPE"],
    "intensity": ["EF_NUMERIC", "MAGNITUDE", "HAS_MAGNITUDE"],
    "extent": ["DURATION_MIN", "LOG_DURATION", "PATH_LENGTH_DEG", "EPISODE_SIZE"],
    "casualties": ["DEATHS_DIRECT", "DEATHS_INDIRECT", "INJURIES_DIRECT", "INJURIES_INDIRECT", "HUMAN_IMPACT"],
    "position": ["BEGIN_LAT", "BEGIN_LON", "IS_COASTAL"],
    "time": ["SEASON", "MONTH", "DAY_OF_WEEK", "HOUR", "YEAR", "DECADE"],
}
# Forest used by the ablation.
ABLATION_FOREST = {"n_trees": 200, "max_depth": 30, "min_split": 2, "max_features": "sqrt", "class_weight": None}


def feature_ablation(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Forest quality without each feature group, and its change from the full model.

    A variant sets its missing features to 0 everywhere, which takes them out of all distances and splits. Each grows its own synthetic
    rows; all forests grow together.
    """
    enc, names = encoded_table(spark, root)
    slots = {raw: list(range(a, a + n)) for raw, a, n in _raw_feature_slots(names)}
    variants = [("Full Model", []), *MEASURED.items()]
    kept = [[float(i not in {x for raw in removed for x in slots.get(raw, [])}) for i in range(len(names))] for _, removed in variants]
    masks = F.array(*[F.array(*map(F.lit, mask)) for mask in kept])
    rows = enc.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(len(variants) - 1)))).select(
        "variant", "split", F.col("EVENT_ID").alias("id"), "label",
        F.zip_with("features", F.get(masks, F.col("variant")), lambda x, keep: x * keep).alias("features"))
    grown = ft.training_sets(rows.where("split = 'train'"), 5, seed=seed, group="variant")
    setting = cl.forest_setting(ABLATION_FOREST)
    trees = checkpointed(forest.grow_forests(grown.withColumn("set", F.col("group").cast("int")).select("set", "id", "label", "features"),
                                             setting["n_trees"], cl.N_CLASSES, [(setting["rule"], setting["balanced"])], seed, setting["max_depth"]))
    scored = forest.score_forests(rows.where("split = 'test'").withColumn("set", F.col("variant")), trees, [setting], cl.N_CLASSES)
    _, pred = cl.normalized_prediction(F.col("probability"))
    found = ev.label_metrics(ev.confusion_counts(scored.select(F.col("set").cast("string").alias("model"), "label", pred.alias("prediction")), ["model"]),
                             ["model"]).collect()  # one row for each variant
    results = {int(r["model"]): (float(r["accuracy"]), float(r["macro_f1"])) for r in found}
    out = [(label, ",".join(removed), int(sum(kept[i])), *results[i], results[i][0] - results[0][0], results[i][1] - results[0][1])
           for i, (label, removed) in enumerate(variants) if i in results]
    return spark.createDataFrame(out, "feature_group string, removed string, n_features int, accuracy double, "
                                      "macro_f1 double, accuracy_change double, f1_change double")


def temporal_validation(spark: SparkSession, root: str, cutoff_year: int = 2018,
                        min_test_rows: int = 100) -> DataFrame:
    """Forest with the tuned settings, trained on years up to the cutoff, tested on later years."""
    schema = "train_rows bigint, test_rows bigint, accuracy double, macro_f1 double, roc_auc double, kappa double"
    rows = impute_features(spark, root).withColumn(
        "split", F.when(F.col("YEAR") <= cutoff_year, "train").when(F.col("YEAR") > cutoff_year, "test"))
    rows = rows.filter(F.col("split").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    n_train, n_test = counts.get("train", 0), counts.get("test", 0)
    if n_test < min_test_rows or n_train == 0:
        return spark.createDataFrame([], schema)
    train = rows.filter(F.col("split") == "train")
    levels = {c: ft.one_hot_levels(train, c) for c in ft.CATEGORICAL}
    scaled = ft.standardize(rows, ft.NUMERIC, F.col("split") == "train")
    enc, _ = ft.encoded_vector(ft.one_hot_codes(scaled, levels), levels)
    enc = enc.select(F.col("EVENT_ID").alias("id"), "label", "split", "features")
    model = cl.fit("random_forest", _forest_params(spark, root),
                   enc.filter(F.col("split") == "train").select("id", "label", "features"))
    pred = model.predict(enc.filter(F.col("split") == "test").select("id", "label", "features")) \
        .withColumn("model", F.lit("temporal"))
    m = ev.label_metrics(ev.confusion_counts(pred, ["model"]), ["model"]).first()
    auc = ev.macro_auc(ev.long_scores(pred, ["model"]), ["model"]).first()["roc_auc"]
    rows.unpersist()
    return spark.createDataFrame([(n_train, n_test, float(m["accuracy"]), float(m["macro_f1"]),
                                   float(auc) if auc is not None else None, float(m["kappa"]))], schema)
