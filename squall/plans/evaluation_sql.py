"""DuckDB statements of the prediction-evaluation results, used to check the Spark jobs."""

from __future__ import annotations

_PRED = """
WITH pred AS (
  SELECT model, event_id, label, prediction, probability
  FROM (SELECT *, row_number() OVER (PARTITION BY model, event_id) AS _rn FROM tier_predictions) WHERE _rn = 1
)"""

_PER_CLASS = _PRED + """
, classes AS (SELECT range AS class FROM range(4)),
models AS (SELECT DISTINCT model FROM pred),
per AS (
  SELECT m.model, c.class,
         count(p.event_id) FILTER (WHERE p.label = c.class) AS label_n,
         count(p.event_id) FILTER (WHERE p.prediction = c.class) AS pred_n,
         count(p.event_id) FILTER (WHERE p.label = c.class AND p.prediction = c.class) AS tp
  FROM models m CROSS JOIN classes c LEFT JOIN pred p ON p.model = m.model
  GROUP BY m.model, c.class
), prf AS (
  SELECT *, CASE WHEN pred_n > 0 THEN tp / pred_n ELSE 0.0 END AS precision,
            CASE WHEN label_n > 0 THEN tp / label_n ELSE 0.0 END AS recall FROM per
), prf1 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM prf
)"""

CONFUSION_MATRIX_SQL = _PRED + """
, cells AS (SELECT m.model, a.range AS actual, p.range AS predicted
            FROM (SELECT DISTINCT model FROM pred) m, range(4) a, range(4) p)
SELECT c.model, CAST(c.actual AS INTEGER) AS actual, CAST(c.predicted AS INTEGER) AS predicted,
       count(pr.event_id) AS n
FROM cells c LEFT JOIN pred pr ON pr.model = c.model AND pr.label = c.actual AND pr.prediction = c.predicted
GROUP BY ALL"""

CLASS_REPORT_SQL = _PER_CLASS + """
SELECT model, CAST(class AS INTEGER) AS class, precision, recall, f1, label_n AS support FROM prf1"""

COHEN_KAPPA_SQL = _PER_CLASS + """
, k AS (SELECT model, sum(tp) / sum(label_n) AS po, sum(label_n * pred_n) / (sum(label_n) * sum(label_n)) AS pe
        FROM prf1 GROUP BY model)
SELECT model, CASE WHEN pe <> 1 THEN (po - pe) / (1 - pe) END AS kappa FROM k"""

_AUC = """
, long AS (SELECT model, label, unnest(generate_series(0, 3)) AS class, unnest(probability[1:4]) AS score FROM pred),
pairs AS (
  SELECT model, class, score, count(*) FILTER (WHERE label = class) AS pos, count(*) FILTER (WHERE label <> class) AS neg
  FROM long GROUP BY ALL
), cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, class ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM pairs
), auc AS (
  SELECT model, class, sum(pos) AS p, sum(neg) AS n,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY model, class
)"""

MODEL_COMPARISON_SQL = _PER_CLASS + _AUC + """
, m AS (
  SELECT model, sum(tp) / sum(label_n) AS acc,
         avg(f1) FILTER (WHERE label_n > 0 OR pred_n > 0) AS macro_f1,
         avg(precision) FILTER (WHERE label_n > 0 OR pred_n > 0) AS mp,
         avg(recall) FILTER (WHERE label_n > 0 OR pred_n > 0) AS mr,
         sum(f1 * label_n) / sum(label_n) AS wf1
  FROM prf1 GROUP BY model
), a AS (SELECT model, avg(auc) FILTER (WHERE p > 0) AS roc FROM auc GROUP BY model)
SELECT m.model AS Model, acc AS Test_Accuracy, macro_f1 AS Test_Macro_F1,
       CASE WHEN isnan(t.cv_macro_f1) THEN NULL ELSE t.cv_macro_f1 END AS CV_Macro_F1,
       wf1 AS Test_Weighted_F1, mp AS Test_Precision, mr AS Test_Recall, roc AS Test_ROC_AUC,
       CAST(row_number() OVER (ORDER BY macro_f1 DESC, m.model) AS INTEGER) AS rank
FROM m LEFT JOIN a USING (model) LEFT JOIN tier_models t ON t.model = m.model"""

_POINTS = _PRED + """
, long AS (SELECT model, label, unnest(generate_series(0, 3)) AS class, unnest(probability[1:4]) AS score FROM pred),
per AS (SELECT model, class, score, count(*) FILTER (WHERE label = class) AS pos,
               count(*) FILTER (WHERE label <> class) AS neg FROM long GROUP BY ALL),
pts AS (
  SELECT model, class, score,
         sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY model, class) AS P, sum(neg) OVER (PARTITION BY model, class) AS N,
         CAST(row_number() OVER (PARTITION BY model, class ORDER BY score DESC) AS INTEGER) AS point
  FROM per WINDOW w AS (PARTITION BY model, class ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

ROC_CURVES_SQL = _POINTS + """
, r AS (
  SELECT model, class, point, score AS threshold, cum_neg / N AS fpr, cum_pos / P AS tpr FROM pts WHERE P > 0 AND N > 0
  UNION ALL
  SELECT DISTINCT model, class, 0, NULL, 0.0, 0.0 FROM pts WHERE P > 0 AND N > 0
), t AS (
  SELECT *, coalesce((fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2, 0) AS a
  FROM r WINDOW w AS (PARTITION BY model, class ORDER BY point)
)
SELECT model, CAST(class AS INTEGER) AS class, point, threshold, fpr, tpr,
       sum(a) OVER (PARTITION BY model, class) AS auc FROM t"""

PR_CURVES_SQL = _POINTS + """
, r AS (SELECT model, class, point, score AS threshold, cum_pos / (cum_pos + cum_neg) AS precision,
               cum_pos / P AS recall FROM pts WHERE P > 0),
s AS (SELECT *, (recall - coalesce(lag(recall) OVER (PARTITION BY model, class ORDER BY point), 0)) * precision AS st FROM r)
SELECT model, CAST(class AS INTEGER) AS class, point, threshold, precision, recall,
       sum(st) OVER (PARTITION BY model, class) AS ap FROM s"""

CALIBRATION_BINS_SQL = _PRED + """
, long AS (SELECT model, label, unnest(generate_series(0, 3)) AS class, unnest(probability[1:4]) AS score FROM pred)
SELECT model, CAST(class AS INTEGER) AS class, CAST(greatest(ceil(score * 10) - 1, 0) AS INTEGER) AS bin,
       count(*) AS n, avg(score) AS mean_predicted, avg(CASE WHEN label = class THEN 1.0 ELSE 0.0 END) AS fraction_positive
FROM long GROUP BY ALL"""

MCNEMAR_TESTS_SQL = _PRED + """
, pairs AS (
  SELECT a.model AS Model_A, b.model AS Model_B,
         count(*) FILTER (WHERE a.prediction = a.label AND b.prediction <> b.label) AS b,
         count(*) FILTER (WHERE a.prediction <> a.label AND b.prediction = b.label) AS c
  FROM pred a JOIN pred b ON a.event_id = b.event_id AND a.model < b.model GROUP BY ALL
), chi AS (
  SELECT *, CASE WHEN b + c > 0 THEN (abs(b - c) - 1.0) ** 2 / (b + c) ELSE 0.0 END AS Chi2 FROM pairs
), z AS (SELECT *, sqrt(Chi2 / 2) AS zz, 1.0 / (1.0 + 0.5 * sqrt(Chi2 / 2)) AS t FROM chi),
p AS (
  SELECT Model_A, Model_B, b, c, Chi2,
         CASE WHEN b + c = 0 THEN 1.0 ELSE t * exp(-zz * zz - 1.26551223 + t * (1.00002368 + t * (0.37409196
           + t * (0.09678418 + t * (-0.18628806 + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587
           + t * (-0.82215223 + t * 0.17087277))))))))) END AS p_value
  FROM z
)
SELECT *, CASE WHEN p_value < 0.001 THEN '***' WHEN p_value < 0.01 THEN '**' WHEN p_value < 0.05 THEN '*'
               ELSE 'ns' END AS Significant FROM p"""
