"""Reference SQL for the jobs that read the tuning log."""

CANDIDATE_SUMMARIES = """
WITH counting AS (
    SELECT * FROM tuning_log
    QUALIFY row_number() OVER (PARTITION BY run_id, candidate_no, fold ORDER BY entry_id DESC) = 1)
SELECT run_id, candidate_no, model_family, reg_param, elastic_net, max_iter, max_depth, max_bins,
       (count(metric) OVER candidate)::INT AS folds, avg(metric) OVER candidate AS mean_metric,
       stddev_pop(metric) OVER candidate AS stddev_metric
FROM counting
WINDOW candidate AS (PARTITION BY run_id, candidate_no)
QUALIFY entry_id = max(entry_id) OVER candidate
"""

BEST_AND_WORST_CANDIDATES = f"""
SELECT run_id, count(*)::INT AS finished_candidates,
       first(candidate_no ORDER BY round(mean_metric, 9) DESC, candidate_no) AS best_candidate,
       max(mean_metric) AS best_metric,
       first(candidate_no ORDER BY round(mean_metric, 9), candidate_no) AS worst_candidate,
       min(mean_metric) AS worst_metric
FROM ({CANDIDATE_SUMMARIES}) WHERE folds = 4 GROUP BY run_id
"""

LOGGED_HISTORY = f"""
SELECT run_id::VARCHAR AS run_name, * EXCLUDE (run_id, stddev_metric),
       folds > 0 AND row_number() OVER (run ORDER BY folds DESC, -round(mean_metric, 9), candidate_no) = 1 AS is_best,
       folds > 0 AND row_number() OVER (run ORDER BY folds DESC, round(mean_metric, 9), candidate_no) = 1 AS is_worst
FROM ({CANDIDATE_SUMMARIES}) WINDOW run AS (PARTITION BY run_id)
"""
