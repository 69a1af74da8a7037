"""Prediction-evaluation jobs against their DuckDB statements, plus baseline laws."""

import pytest

from squall.plans import evaluation
from squall.plans import evaluation_sql as E
from squall.testing import assert_same_rows, duckdb_frame

CASES = [
    (evaluation.confusion_matrix, E.CONFUSION_MATRIX_SQL, ["model", "actual", "predicted"]),
    (evaluation.class_report, E.CLASS_REPORT_SQL, ["model", "class"]),
    (evaluation.cohen_kappa, E.COHEN_KAPPA_SQL, ["model"]),
    (evaluation.model_comparison, E.MODEL_COMPARISON_SQL, ["Model"]),
    (evaluation.roc_curves, E.ROC_CURVES_SQL, ["model", "class", "point"]),
    (evaluation.pr_curves, E.PR_CURVES_SQL, ["model", "class", "point"]),
    (evaluation.calibration_bins, E.CALIBRATION_BINS_SQL, ["model", "class", "bin"]),
    (evaluation.mcnemar_tests, E.MCNEMAR_TESTS_SQL, ["Model_A", "Model_B"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, key):
    root = f"{data_root}/{folder}"
    actual = job(spark, root).toPandas()
    expected = duckdb_frame(sql, root)
    assert_same_rows(actual, expected, key=key, rel=1e-7, abs_tol=1e-9)


def test_baselines_near_expectation(spark, data_root):
    import duckdb
    root = f"{data_root}/sf0.01"
    out = {r["baseline"]: r for r in evaluation.baseline_classifiers(spark, root).collect()}
    con = duckdb.connect()
    shares = con.execute(f"""
        SELECT label, avg(CASE WHEN split = 'train' THEN 1.0 ELSE 0.0 END) FILTER (WHERE true) AS x,
               count(*) FILTER (WHERE split = 'train') AS ntr, count(*) FILTER (WHERE split = 'test') AS nte
        FROM read_parquet('{root}/labelled_events.parquet') GROUP BY label""").fetchall()
    ntr = sum(r[2] for r in shares)
    nte = sum(r[3] for r in shares)
    ptr = {r[0]: r[2] / ntr for r in shares}
    pte = {r[0]: r[3] / nte for r in shares}
    exp_acc = sum(ptr[c] * pte[c] for c in ptr)
    exp_f1 = sum(2 * ptr[c] * pte[c] / (ptr[c] + pte[c]) for c in ptr) / len(ptr)
    s = out["stratified"]
    assert abs(s["accuracy"] - exp_acc) <= 0.02
    assert abs(s["macro_f1"] - exp_f1) <= 0.02
    assert abs(s["kappa"]) <= 0.02
    m = out["majority"]
    top = min(ptr, key=lambda c: (-ptr[c], c))
    assert abs(m["accuracy"] - pte[top]) < 1e-12
    assert abs(m["kappa"]) < 1e-12
