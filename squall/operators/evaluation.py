"""Evaluation of stored damage-tier predictions.

Input is a prediction table ``(model, event_id, label, prediction,
probability[0..K-1])``. Every metric is an aggregation: confusion counts are
partially aggregated before the shuffle, and curve points are computed per
distinct score, so a result never grows with the number of rows scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squall.functions.special import chi2_sf_1df
from squall.operators.ordering import checkpointed
from squall.operators.sampling import keyed_uniform, salted_hashes, uniform_of

N_CLASSES = 4


def one_per_model_event(pred: DataFrame) -> DataFrame:
    """One row per (model, event_id); repeated rows are copies."""
    return pred.dropDuplicates(["model", "event_id"])


def confusion_counts(pred: DataFrame, keys: list[str], weight: Column | None = None) -> DataFrame:
    w = F.count(F.lit(1)).cast("double") if weight is None else F.sum(weight).cast("double")
    return (pred.groupBy(*keys, F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
            .agg(w.alias("n")))


def confusion_matrix(pred: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Actual-by-predicted counts per model, every cell present."""
    counts = confusion_counts(pred, ["model"])
    models = pred.select("model").distinct()
    grid = (models.withColumn("actual", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))))
            .withColumn("predicted", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1)))))
    return (grid.join(counts, ["model", "actual", "predicted"], "left")
            .select("model", F.col("actual").cast("int"), F.col("predicted").cast("int"),
                    F.coalesce(F.col("n"), F.lit(0.0)).cast("long").alias("n")))


def per_class_counts(conf: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and class: label count, prediction count and true positives."""
    cells = conf.select(*keys, F.inline(F.array(
        F.struct(F.col("actual").alias("class"), F.col("n").alias("label_n"), F.lit(0.0).alias("pred_n"),
                 F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0.0).alias("tp")),
        F.struct(F.col("predicted").alias("class"), F.lit(0.0).alias("label_n"), F.col("n").alias("pred_n"),
                 F.lit(0.0).alias("tp")))))
    per = cells.groupBy(*keys, "class").agg(F.sum("label_n").alias("label_n"), F.sum("pred_n").alias("pred_n"),
                                            F.sum("tp").alias("tp"))
    precision = F.when(F.col("pred_n") > 0, F.col("tp") / F.col("pred_n")).otherwise(0.0)
    recall = F.when(F.col("label_n") > 0, F.col("tp") / F.col("label_n")).otherwise(0.0)
    per = per.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return per.withColumn("f1", f1)


def label_metrics(conf: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy, macro/weighted F1, macro precision and recall, and kappa per key.

    Macro means run over classes present in labels or predictions.
    """
    per = per_class_counts(conf, keys)
    present = (F.col("label_n") > 0) | (F.col("pred_n") > 0)
    agg = per.groupBy(*keys).agg(
        F.sum("tp").alias("_tp"), F.sum("label_n").alias("_total"),
        F.avg(F.when(present, F.col("f1"))).alias("macro_f1"),
        F.avg(F.when(present, F.col("precision"))).alias("macro_precision"),
        F.avg(F.when(present, F.col("recall"))).alias("macro_recall"),
        F.sum(F.col("f1") * F.col("label_n")).alias("_wf1"),
        F.sum(F.col("label_n") * F.col("pred_n")).alias("_pe_num"))
    total = F.col("_total")
    po = F.col("_tp") / total
    pe = F.col("_pe_num") / (total * total)
    return agg.select(*keys, po.alias("accuracy"), "macro_f1", "macro_precision", "macro_recall",
                      (F.col("_wf1") / total).alias("weighted_f1"),
                      F.when(pe != 1.0, (po - pe) / (1.0 - pe)).alias("kappa"))


def long_scores(pred: DataFrame, keys: list[str], n_classes: int = N_CLASSES,
                weight: Column | None = None) -> DataFrame:
    """One row per (row, class): the class score and whether the row's label is that class."""
    w = F.lit(1.0) if weight is None else weight
    return pred.select(*keys, "label", w.alias("w"),
                       F.posexplode(F.slice(F.col("probability"), 1, n_classes)).alias("class", "score")) \
        .withColumn("is_pos", (F.col("label") == F.col("class")))


def ovr_auc(scores: DataFrame, keys: list[str]) -> DataFrame:
    """One-vs-rest AUC per key and class: P(pos score > neg score), ties one half.

    Rows collapse to per-distinct-score weights first; the running sum of
    negative weight below each score is a window over distinct scores only.
    """
    per_score = scores.groupBy(*keys, "class", "score").agg(
        F.sum(F.when(F.col("is_pos"), F.col("w")).otherwise(0.0)).alias("pos"),
        F.sum(F.when(~F.col("is_pos"), F.col("w")).otherwise(0.0)).alias("neg"))
    w = Window.partitionBy(*keys, "class").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0.0)))
    out = per_score.groupBy(*keys, "class").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_u"),
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    return out.select(*keys, "class", F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                             F.col("_u") / (F.col("_p") * F.col("_n"))).alias("auc"),
                      (F.col("_p") > 0).alias("has_positive"))


def macro_auc(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of one-vs-rest AUC over classes present in the labels."""
    per = ovr_auc(scores, keys)
    return per.groupBy(*keys).agg(F.avg(F.when(F.col("has_positive"), F.col("auc"))).alias("roc_auc"))


def model_comparison(pred: DataFrame, models: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Test metrics per model with its recorded CV score, ranked by macro F1."""
    metrics = label_metrics(confusion_counts(pred, ["model"]), ["model"])
    auc = macro_auc(long_scores(pred, ["model"], n_classes), ["model"])
    cv = models.select("model", F.when(~F.isnan("cv_macro_f1"), F.col("cv_macro_f1")).alias("cv"))
    out = metrics.join(auc, "model", "left").join(F.broadcast(cv), "model", "left")
    ranked = out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("macro_f1"), F.asc("model"))).cast("int"))
    return ranked.select(F.col("model").alias("Model"), F.col("accuracy").alias("Test_Accuracy"),
                         F.col("macro_f1").alias("Test_Macro_F1"), F.col("cv").alias("CV_Macro_F1"),
                         F.col("weighted_f1").alias("Test_Weighted_F1"),
                         F.col("macro_precision").alias("Test_Precision"),
                         F.col("macro_recall").alias("Test_Recall"), F.col("roc_auc").alias("Test_ROC_AUC"),
                         "rank")


def class_report(pred: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    per = per_class_counts(confusion_counts(pred, ["model"]), ["model"])
    grid = pred.select("model").distinct().withColumn(
        "class", F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))))
    return (grid.join(per, ["model", "class"], "left")
            .select("model", F.col("class").cast("int"),
                    F.coalesce("precision", F.lit(0.0)).alias("precision"),
                    F.coalesce("recall", F.lit(0.0)).alias("recall"),
                    F.coalesce("f1", F.lit(0.0)).alias("f1"),
                    F.coalesce("label_n", F.lit(0.0)).cast("long").alias("support")))


def _score_points(pred: DataFrame, n_classes: int) -> DataFrame:
    """Per (model, class, distinct score): cumulative positives and rows at or above it."""
    scores = long_scores(pred, ["model"], n_classes)
    per_score = scores.groupBy("model", "class", "score").agg(
        F.count_if("is_pos").cast("double").alias("pos"), F.count_if(~F.col("is_pos")).cast("double").alias("neg"))
    part = Window.partitionBy("model", "class")
    run = part.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    return per_score.withColumns({
        "cum_pos": F.sum("pos").over(run), "cum_neg": F.sum("neg").over(run),
        "P": F.sum("pos").over(part), "N": F.sum("neg").over(part),
        "point": F.row_number().over(part.orderBy(F.desc("score"))).cast("int")})


def roc_curves(pred: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    pts = _score_points(pred, n_classes).filter((F.col("P") > 0) & (F.col("N") > 0))
    pts = pts.select("model", "class", "point", F.col("score").alias("threshold"),
                     (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr"))
    origin = pts.select("model", "class").distinct().select(
        "model", "class", F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    allpts = origin.unionByName(pts)
    w = Window.partitionBy("model", "class").orderBy("point")
    area = ((F.col("fpr") - F.lag("fpr").over(w)) * (F.col("tpr") + F.lag("tpr").over(w)) / 2.0)
    allpts = allpts.withColumn("_a", F.coalesce(area, F.lit(0.0)))
    return allpts.withColumn("auc", F.sum("_a").over(Window.partitionBy("model", "class"))).select(
        "model", F.col("class").cast("int"), "point", "threshold", "fpr", "tpr", "auc")


def pr_curves(pred: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    pts = _score_points(pred, n_classes).filter(F.col("P") > 0)
    pts = pts.select("model", "class", "point", F.col("score").alias("threshold"),
                     (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                     (F.col("cum_pos") / F.col("P")).alias("recall"))
    w = Window.partitionBy("model", "class").orderBy("point")
    step = (F.col("recall") - F.coalesce(F.lag("recall").over(w), F.lit(0.0))) * F.col("precision")
    return pts.withColumn("_s", step).withColumn(
        "ap", F.sum("_s").over(Window.partitionBy("model", "class"))).select(
        "model", F.col("class").cast("int"), "point", "threshold", "precision", "recall", "ap")


def calibration_bins(pred: DataFrame, n_classes: int = N_CLASSES, bins: int = 10) -> DataFrame:
    scores = long_scores(pred, ["model"], n_classes)
    b = F.greatest(F.ceil(F.col("score") * bins) - 1, F.lit(0)).cast("int")
    return (scores.withColumn("bin", b).groupBy("model", "class", "bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_predicted"),
                 F.avg(F.col("is_pos").cast("double")).alias("fraction_positive"))
            .select("model", F.col("class").cast("int"), "bin", "n", "mean_predicted", "fraction_positive"))


def cohen_kappa(pred: DataFrame) -> DataFrame:
    return label_metrics(confusion_counts(pred, ["model"]), ["model"]).select("model", "kappa")


def mcnemar_tests(pred: DataFrame) -> DataFrame:
    """Continuity-corrected McNemar test for every pair of models.

    Rows pivot to one row per event with a correctness flag per model (the
    model list is small and known up front), then one aggregation counts the
    discordant pairs for every model pair; no per-event pair rows are made.
    """
    models = sorted(r["model"] for r in pred.select("model").distinct().collect())
    right = (pred.groupBy("event_id").pivot("model", models)
             .agg(F.first(F.col("prediction") == F.col("label"))))
    pairs = [(a, b) for i, a in enumerate(models) for b in models[i + 1:]]
    if not pairs:
        return pred.sparkSession.createDataFrame(
            [], "Model_A string, Model_B string, b bigint, c bigint, Chi2 double, p_value double, Significant string")
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ca, cb = F.col(f"`{a}`"), F.col(f"`{b}`")
        aggs += [F.count_if(ca & ~cb).alias(f"b{i}"), F.count_if(~ca & cb).alias(f"c{i}")]
    counts = right.agg(*aggs)
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("Model_A"), F.lit(b).alias("Model_B"), F.col(f"b{i}").alias("b"),
                 F.col(f"c{i}").alias("c")) for i, (a, b) in enumerate(pairs)])))
    bc = (F.col("b") + F.col("c")).cast("double")
    chi2 = F.when(bc > 0, (F.abs(F.col("b") - F.col("c")) - 1.0) ** 2 / bc).otherwise(0.0)
    rows = rows.withColumn("Chi2", chi2)
    p = F.when(bc > 0, chi2_sf_1df(F.col("Chi2"))).otherwise(1.0)
    rows = rows.withColumn("p_value", p)
    stars = (F.when(F.col("p_value") < 0.001, "***").when(F.col("p_value") < 0.01, "**")
             .when(F.col("p_value") < 0.05, "*").otherwise("ns"))
    return rows.withColumn("Significant", stars)


def baseline_classifiers(labelled: DataFrame, seed: int = 42, n_classes: int = N_CLASSES, repeats: int = 50) -> DataFrame:
    """Majority-class and prior-sampling baselines scored on the test labels.

    The prior-sampling baseline draws a class for each test row by itself, with the training priors as chances. It does so ``repeats``
    times, and its scores are means over these.
    """
    train = labelled.filter(F.col("split") == "train")
    test = labelled.filter(F.col("split") == "test").select("event_id", "label")
    priors = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in priors)
    prior = {int(r["label"]): r["n"] / total for r in priors}
    majority = min(prior, key=lambda c: (-prior[c], c))
    maj_pred = test.select(F.lit("majority").alias("model"), "event_id", "label",
                           F.lit(majority).alias("prediction"))
    cum = []
    acc = 0.0
    for c in range(n_classes):
        acc += prior.get(c, 0.0)
        cum.append((c, acc))
    drawn = test.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(repeats)))).withColumn(
        "_u", keyed_uniform(F.col("event_id"), seed, F.col("turn")))
    pick = F.lit(cum[-1][0])
    for c, edge in reversed(cum[:-1]):
        pick = F.when(F.col("_u") < edge, F.lit(c)).otherwise(pick)
    strat_pred = drawn.select(F.concat(F.lit("stratified,"), "turn").alias("model"), "event_id", "label", pick.alias("prediction"))
    both = maj_pred.unionByName(strat_pred)
    m = label_metrics(confusion_counts(both, ["model"]), ["model"])
    return m.groupBy(F.substring_index("model", ",", 1).alias("baseline")).agg(
        *[F.avg(name).alias(name) for name in ("accuracy", "macro_f1", "kappa")])


def _poisson_counts(hashes: np.ndarray) -> np.ndarray:
    """Poisson(1) counts of signed 64-bit hashes, by the inverse of the distribution function.

    The first 12 bits settle nearly all of them; the others are compared in full.
    """
    counts = _COUNT_OF_BITS[(hashes >> 52) + 2 ** 11]
    unsure = np.flatnonzero(counts < 0)
    counts[unsure] = np.searchsorted(_POISSON_EDGES, uniform_of(hashes[unsure]), side="right")
    return counts


_POISSON_EDGES = np.cumsum([math.exp(-1.0) / math.factorial(k) for k in range(12)])
_lowest = np.searchsorted(_POISSON_EDGES, np.arange(2 ** 12) / 2 ** 12, side="right")
_COUNT_OF_BITS = np.where(_lowest == np.searchsorted(_POISSON_EDGES, np.arange(1, 2 ** 12 + 1) / 2 ** 12, side="right"), _lowest, -1).astype(float)

# Rows of a task that draws all replicates; it holds a few numbers for each.
ROWS_AT_ONCE = 25_000
_CELLS = "model string, label int, prediction int, rep int, n double"
_PIECES = "model string, class int, score double, rep int, inner double, pos double, neg double"


def _resampled_counts(pred: DataFrame, n_boot: int, tasks: int) -> DataFrame:
    """(model, rep, actual, predicted, n): confusion counts of every replicate. ``pred`` has a ``key`` to draw by."""
    cell = ["model", "label", "prediction"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                cells = pa.table([batch[c] for c in cell], names=cell).group_by(cell).aggregate([]).select(cell)
                known = {tuple(row.values()): i for i, row in enumerate(cells.to_pylist())}
                code = np.array([known[row] for row in zip(*[batch[c].to_pylist() for c in cell])])
                keys = batch["key"].to_numpy()
                found = np.stack([np.bincount(code, _poisson_counts(salted_hashes(keys, rep)), len(known)) for rep in range(n_boot)], axis=1)
                for row, i in known.items():
                    totals[row] = totals.get(row, 0.0) + found[i]
        for (model, label, prediction), n in totals.items():
            yield pa.record_batch([pa.array([model] * n_boot, pa.string()), pa.array([label] * n_boot, pa.int32()),
                                   pa.array([prediction] * n_boot, pa.int32()), np.arange(n_boot, dtype=np.int32), n],
                                  names=[*cell, "rep", "n"])

    cells = pred.select(*cell, "key").repartition(tasks, "key").mapInArrow(count, _CELLS).where("n > 0")
    return confusion_counts(cells, ["model", "rep"], F.col("n"))


def _resampled_auc(pred: DataFrame, n_boot: int, n_classes: int, tasks: int) -> DataFrame:
    """(model, rep, roc_auc): macro AUC of every replicate. ``pred`` has a ``key`` to draw by.

    The scores of each model and class are sorted over all tasks. A task sums its stretch of them for every replicate, its first and
    its last score by themselves, since these may go on in other tasks. Only the sums are shuffled again.
    """
    scores = long_scores(pred, ["model", "key"], n_classes).select(
        "model", F.col("class").cast("int").alias("class"), F.nanvl(F.coalesce("score", F.lit(-math.inf)), F.lit(math.inf)).alias("score"), "key",
        F.coalesce(F.col("is_pos"), F.lit(False)).alias("pos"), F.coalesce(~F.col("is_pos"), F.lit(False)).alias("neg"))
    order = ["model", "class", "score"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if rows is None:
            return
        model = rows["model"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        kind, score, keys = rows["class"].to_numpy(), rows["score"].to_numpy(), rows["key"].to_numpy()
        neg, mine = rows["neg"].to_numpy().astype(float), np.flatnonzero(rows["pos"].to_numpy())
        begins = np.append(True, (np.diff(model) != 0) | (np.diff(kind) != 0))  # another model or class
        ties = np.flatnonzero(begins | np.append(True, score[1:] != score[:-1]))
        first = begins[ties]
        pieces = ties[first | np.append(first[1:], True) | np.append(True, first[:-1])]  # the first score, those between, the last one
        ends, ties = np.append(pieces, len(keys)), np.append(ties, len(keys))
        tie, own = np.searchsorted(ties, mine, side="right"), np.searchsorted(mine, ends)
        lower, equal = ties[tie - 1], ties[tie]
        sums = np.empty((3, n_boot, len(pieces)))
        for rep in range(n_boot):
            n = _poisson_counts(salted_hashes(keys, rep))
            below = np.append(0.0, np.cumsum(n * neg))
            n = n[mine]
            above, p = (np.diff(np.append(0.0, np.cumsum(x))[own]) for x in (n * (below[lower] + below[equal]) / 2, n))
            sums[:, rep] = above - p * (below[ends[:-1]] + below[ends[1:]]) / 2, p, np.diff(below[ends])
        at = pa.array(np.tile(pieces, n_boot))
        yield from pa.table([*[rows[c].take(at) for c in order], np.repeat(np.arange(n_boot, dtype=np.int32), len(pieces)),
                             *sums.reshape(3, -1)], names=[*order, "rep", "inner", "pos", "neg"]).combine_chunks().to_batches()

    found = scores.repartitionByRange(tasks * n_classes, *order, "key").sortWithinPartitions(*order).mapInArrow(add_up, _PIECES)
    keys = ["model", "rep", "class"]
    pieces = found.groupBy(*keys, "score").agg(*[F.sum(c).alias(c) for c in ("inner", "pos", "neg")])
    below = F.sum("neg").over(Window.partitionBy(*keys).orderBy("score")) - F.col("neg") / 2
    per = (pieces.withColumn("above", F.col("inner") + F.col("pos") * below).groupBy(*keys)
           .agg(F.sum("above").alias("above"), F.sum("pos").alias("p"), F.sum("neg").alias("n")).where("p + n > 0"))
    return per.groupBy("model", "rep").agg(F.avg(F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("above") / (F.col("p") * F.col("n")))).alias("roc_auc"))


def bootstrap_ci(pred: DataFrame, n_boot: int = 1000, ci: float = 0.95, seed: int = 42,
                 n_classes: int = N_CLASSES, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Percentile intervals of accuracy, macro F1, kappa and macro AUC per model.

    Each replicate weights every row by a Poisson(1) count keyed by
    (event id, replicate, seed), the distributed form of resampling with
    replacement. Tasks draw the counts and add them up, so no row is
    written out once per replicate; replicates whose weighted rows hold a
    single label are skipped.
    """
    keys = ["model", "rep"]
    keyed = pred.withColumn("key", F.xxhash64("event_id", F.lit(seed)))
    tasks = math.ceil(pred.count() / rows_at_once) or 1
    counts = checkpointed(_resampled_counts(keyed, n_boot, tasks))
    labels_per_rep = counts.groupBy(*keys).agg(F.count_distinct("actual").alias("n_labels"))
    auc = _resampled_auc(keyed, n_boot, n_classes, tasks)
    per_rep = label_metrics(counts, keys).join(auc, keys).join(labels_per_rep, keys).filter(F.col("n_labels") > 1)
    long = per_rep.select("model", F.expr(
        "stack(4, 'accuracy', accuracy, 'macro_f1', macro_f1, 'kappa', kappa, 'roc_auc', roc_auc) as (metric, value)"))
    lo, hi = (1 - ci) / 2, 1 - (1 - ci) / 2
    intervals = long.groupBy("model", "metric").agg(
        F.percentile("value", [lo, hi]).alias("q"), F.count(F.lit(1)).cast("int").alias("n_used"))
    point_m = label_metrics(confusion_counts(pred, ["model"]), ["model"]).join(
        macro_auc(long_scores(pred, ["model"], n_classes), ["model"]), "model")
    points = point_m.select("model", F.expr(
        "stack(4, 'accuracy', accuracy, 'macro_f1', macro_f1, 'kappa', kappa, 'roc_auc', roc_auc) as (metric, point)"))
    return points.join(intervals, ["model", "metric"], "left").select(
        "model", "metric", "point", F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper"),
        F.coalesce("n_used", F.lit(0)).alias("n_used"))
