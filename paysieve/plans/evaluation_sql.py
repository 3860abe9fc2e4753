"""Reference SQL for the expected output of the evaluation jobs.

ROC AUC is computed from rank sums rather than by integrating the curve.
"""

SCORED = "(SELECT *, (probability > 0.5)::INT AS prediction FROM model_scores WHERE probability IS NOT NULL)"

CONFUSION_AGGREGATES = """
    count(*) FILTER (isfraud = 1 AND prediction = 1) AS tp, count(*) FILTER (isfraud = 0 AND prediction = 1) AS fp,
    count(*) FILTER (isfraud = 1 AND prediction = 0) AS fn, count(*) FILTER (isfraud = 0 AND prediction = 0) AS tn"""

_CURVE_POINTS = f"""(
    SELECT *, caught / flagged AS fraud_precision, caught / nullif(positives, 0) AS fraud_recall
    FROM (SELECT model_name, probability AS threshold, row_number() OVER falling AS point_no,
                 sum(sum(isfraud)) OVER falling AS caught, (sum(count(*)) OVER falling)::BIGINT AS flagged,
                 sum(sum(isfraud)) OVER (PARTITION BY model_name) AS positives,
                 sum(sum(1 - isfraud)) OVER (PARTITION BY model_name) AS negatives
          FROM {SCORED} GROUP BY model_name, probability
          WINDOW falling AS (PARTITION BY model_name ORDER BY probability DESC)))"""


def _metrics_sql(group_by: str) -> str:
    return f"""(
    SELECT *, tp + fn AS positives, fp + tn AS negatives, (tp + tn) / (positives + negatives) AS accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) AS fraud_precision, tp / nullif(positives, 0) AS fraud_recall,
           (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT {group_by}, {CONFUSION_AGGREGATES}, sum(mid_rank * isfraud) AS rank_sum
          FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
                FROM {SCORED} WINDOW rising AS (PARTITION BY {group_by} ORDER BY probability))
          GROUP BY {group_by}))"""


_METRICS_BY_MODEL = _metrics_sql("model_name")

ROC_AUC_BY_MODEL = (
    f"SELECT model_name, positives, negatives, roc_auc FROM {_METRICS_BY_MODEL}"
)

PR_AUC_BY_MODEL = f"""
SELECT model_name, count(*) AS points, sum(trapezoid) FILTER (negatives > 0) AS pr_auc
FROM (SELECT *, (fraud_recall - coalesce(lag(fraud_recall) OVER curve, 0))
                * (fraud_precision + coalesce(lag(fraud_precision) OVER curve, fraud_precision)) / 2 AS trapezoid
      FROM {_CURVE_POINTS} WINDOW curve AS (PARTITION BY model_name ORDER BY point_no))
GROUP BY model_name
"""

HARD_PREDICTION_AUC = f"""
SELECT model_name, (fraud_recall + tn / nullif(negatives, 0)) / 2 AS roc_auc_hard,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL
            WHEN tp + fp = 0 OR fn + tn = 0 THEN fraud_share
            ELSE fraud_recall * fraud_precision + (1 - fraud_recall) * (fraud_precision + fraud_share) / 2
       END AS pr_auc_hard
FROM (SELECT *, positives / (positives + negatives) AS fraud_share FROM {_METRICS_BY_MODEL})
"""

ACCURACIES = f"""
SELECT model_name, positives + negatives AS row_count, tp + tn AS correct, accuracy, accuracy AS weighted_recall
FROM {_METRICS_BY_MODEL}
"""

CLASS_METRICS = f"""
SELECT * EXCLUDE (hits), coalesce(hits / nullif(predicted_rows, 0), 0) AS class_precision,
       hits / nullif(actual_rows, 0) AS class_recall
FROM (SELECT model_name, unnest([0, 1]) AS class_label, unnest([negatives, positives]) AS actual_rows,
             unnest([tn + fn, tp + fp]) AS predicted_rows, unnest([tn, tp]) AS hits
      FROM {_METRICS_BY_MODEL})
"""

CONFUSION_MATRICES = f"""
SELECT model_name, unnest([0, 0, 1, 1]) AS isfraud, unnest([0, 1, 0, 1]) AS prediction,
       unnest([tn, fp, fn, tp]) AS row_count
FROM {_METRICS_BY_MODEL}
"""

MISCLASSIFIED_ROWS = f"SELECT * FROM {SCORED} WHERE prediction <> isfraud"

ROC_POINTS = f"""
SELECT model_name, point_no, threshold, (flagged - caught) / negatives AS fpr, fraud_recall AS tpr
FROM {_CURVE_POINTS} WHERE positives > 0 AND negatives > 0
UNION ALL SELECT model_name, 0, NULL, 0, 0 FROM {_METRICS_BY_MODEL} WHERE positives > 0 AND negatives > 0
"""

PR_POINTS = f"""
SELECT model_name, point_no, threshold, flagged, fraud_precision, fraud_recall
FROM {_CURVE_POINTS} WHERE positives > 0 AND negatives > 0
"""

RECALL_CUTOFFS = f"""
SELECT model_name, target_percent, threshold, flagged, fraud_recall, fraud_precision
FROM (SELECT *, unnest([50, 80, 90, 95]) AS target_percent FROM {_CURVE_POINTS})
WHERE positives > 0 AND caught * 100 >= target_percent * positives
QUALIFY row_number() OVER (PARTITION BY model_name, target_percent ORDER BY threshold DESC) = 1
"""

MODEL_SCORECARD = f"""
SELECT model_name, roc_auc, pr_auc, accuracy, fraud_precision, fraud_recall,
       if(fraud_recall IS NULL, NULL, rank() OVER (ORDER BY fraud_recall DESC NULLS LAST))::INT AS recall_rank
FROM {_METRICS_BY_MODEL} JOIN ({PR_AUC_BY_MODEL}) USING (model_name)
"""

MEAN_FOLD_AUC = f"""
SELECT *, mean_auc IS NOT NULL
          AND row_number() OVER (ORDER BY round(mean_auc, 9) DESC NULLS LAST, model_name) = 1 AS is_best
FROM (SELECT model_name, count(roc_auc)::INT AS folds, avg(roc_auc) AS mean_auc, stddev_pop(roc_auc) AS stddev_auc
      FROM {_metrics_sql("model_name, fold")} GROUP BY model_name)
"""

PRODUCT_SCORECARD = f"""
SELECT model_name, productcd, tp, fp, fn, tn, fraud_precision, fraud_recall, roc_auc
FROM {_metrics_sql("model_name, productcd")}
"""
