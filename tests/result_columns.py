"""Expected output schema of each job, which downstream consumers rely on."""

from paysieve.layout import IDENTITY_SCHEMA, PROVIDER_FEATURES, TRANSACTION_SCHEMA


def _to_ddl(fields) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in fields
    )


_NARROW_FIELDS = [
    field for field in TRANSACTION_SCHEMA if field.name not in PROVIDER_FEATURES
]

# These jobs pass their input columns through, so a narrower input yields fewer output columns.
PASSTHROUGH_JOBS = ("csv_round_trip", "join_identity", "project_columns")

RESULT_COLUMNS = {
    "ingest_transaction_csv": "transactionid bigint, isfraud int, transactiondt bigint, transactionamt double, "
    "productcd string, card4 string, filled_fields int",
    "ingest_identity_csv": _to_ddl(IDENTITY_SCHEMA),
    "load_and_merge_csv": "transactionid bigint, isfraud int, transactionamt double, productcd string, card4 string, "
    "id_31 string, deviceinfo string, filled_fields int",
    "fraud_report_from_csv": "report string, group_value string, count_fraud bigint, count bigint",
    "csv_infer_schema": "table_name string, column_no int, column_name string, value_count bigint, data_type string",
    "csv_malformed_audit": "table_name string, file_id bigint, blank_lines bigint, records bigint, "
    "too_few_fields bigint, too_many_fields bigint, bad_number bigint, kept bigint",
    "csv_round_trip": _to_ddl(IDENTITY_SCHEMA),
    "join_identity": _to_ddl([*TRANSACTION_SCHEMA, *IDENTITY_SCHEMA[1:]]),
    "project_columns": _to_ddl(_NARROW_FIELDS).replace("isfraud", "label"),
    "prune_sparse_columns": "column_name string, column_no int, kept boolean, new_column_no int",
    "drop_incomplete_rows": "transactionid bigint, isfraud int, transactiondt bigint, transactionamt double, "
    "productcd string",
    "drop_high_cardinality": "column_name string, column_no int, levels bigint",
    "select_features": "column_name string, column_role string, term_no int, reduced_term_no int",
    "preview_clean_rows": "row_no int, transactionid bigint, isfraud int, transactiondt bigint, "
    "transactionamt double, productcd string",
    "clean_and_checkpoint": "column_name string, column_no int, data_type string, value_count bigint, "
    "distinct_values bigint, total double",
    "completeness_threshold_sweep": "min_percent int, columns_kept int, rows_kept bigint, fraud_kept bigint",
    "cleaning_loss_by_column": "column_name string, gap_rows bigint, sole_gap_rows bigint, sole_gap_fraud bigint",
    "stage_shapes": "stage string, row_count bigint, column_count int, column_names string",
    "describe_numeric": "column_name string, value_count bigint, mean double, stddev double, min_value double, "
    "max_value double",
    "describe_text": "column_name string, value_count bigint, mean double, stddev double, min_value string, "
    "max_value string",
    "describe_by_class": "column_name string, isfraud int, value_count bigint, mean double, stddev double, "
    "min_value double, max_value double",
    "completeness_profile": "variable string, not_null_count bigint, not_null_proportion double",
    "complete_columns": "variable string, null_count bigint",
    "unlabelled_profile_shift": "column_name string, train_share double, test_share double, dense_in string",
    "categorical_cardinality": "column_name string, merged_levels bigint, clean_levels bigint",
    "high_cardinality_columns": "column_name string, levels bigint",
    "approx_cardinality": "column_name string, value_count bigint, approx_distinct bigint",
    "approx_feature_bins": "column_name string, cut_no int, cut_value double",
    "feature_roc_auc": "column_name string, distinct_values bigint, roc_auc double",
    "filter_positive": "transactionid bigint, isfraud int, transactiondt bigint, transactionamt double, "
    "productcd string, card1 bigint, card4 string, devicetype string, deviceinfo string",
    "class_balance": "isfraud int, count bigint, share double",
    "fraud_by_product": "productcd string, count_fraud bigint, count bigint",
    "fraud_by_card_company": "card4 string, count_fraud bigint, count bigint",
    "fraud_by_card": "card1 bigint, count_fraud bigint, count bigint",
    "fraud_rate_by_category": "column_name string, level_value string, count_fraud bigint, count bigint, "
    "fraud_rate double, fraud_share double",
    "fraud_retention_by_stage": "productcd string, stage string, payments bigint, fraud_payments bigint, "
    "fraud_rate double, retained_share double",
    "string_index": "column_name string, level_value string, level_index int, row_count bigint",
    "one_hot_encode": "transactionid bigint, column_name string, level_value string, width int, hot_slot int",
    "encode_unlabelled": "transactionid bigint, column_name string, level_index int, width int, hot_slot int",
    "unseen_levels": "column_name string, level_value string, row_count bigint, first_dt bigint",
    "feature_slot_map": "slot int, column_name string, level_value string, nonzero_rows bigint",
    "build_design_matrix": "transactionid bigint, label double, width int, slots array<int>, slot_values array<double>",
    "resume_from_checkpoint": "transactionid bigint, isfraud int, level_indexes array<int>",
    "train_holdout_split": "transactionid bigint, isfraud int, side string",
    "assign_folds": "transactionid bigint, isfraud int, fold int",
    "fit_decision_tree": "transactionid bigint, isfraud int, side string, probability double, prediction int",
    "fit_logistic": "transactionid bigint, isfraud int, side string, probability double, prediction int, margin double",
    "fit_boosted_trees": "transactionid bigint, isfraud int, side string, probability double, prediction int, "
    "margin double",
    "reduced_tree_review": "transactionid bigint, isfraud int, side string, probability double, prediction int, "
    "misclassified boolean",
    "score_unlabelled": "transactionid bigint, scorable boolean, probability double, prediction int",
    "model_save_load": "transactionid bigint, isfraud int, model_family string, probability double, "
    "reloaded_probability double",
    "logistic_coefficients": "term string, odds_ratio double",
    "boosting_loss_by_round": "round_no int, kept_rows bigint, train_loss double, holdout_loss double",
    "decision_tree_rules": "node_no int, column_name string, threshold double, level_value string, row_count bigint, "
    "fraud_count bigint",
    "feature_importance": "column_name string, splits int, importance double, importance_rank int",
    "backtest_over_time": "period_no bigint, kept_columns int, train_rows bigint, period_rows bigint, "
    "scorable_rows bigint, scorable_fraud bigint, roc_auc double, fraud_recall double",
    "reusable_model_stages": "transactionid bigint, slots array<int>, slot_values array<double>, probability double",
    "tune_decision_tree": "candidate_no int, fold int, max_depth int, max_bins int, fold_rows bigint, "
    "fold_auc double, mean_auc double, is_best boolean",
    "tune_logistic": "candidate_no int, fold int, reg_param double, elastic_net double, max_iter int, "
    "fold_rows bigint, fold_auc double, mean_auc double, is_best boolean",
    "tune_boosted_trees": "candidate_no int, fold int, max_depth int, max_bins int, max_iter int, fold_rows bigint, "
    "fold_auc double, mean_auc double, is_best boolean",
    "tune_across_families": "candidate_no int, fold int, model_family string, reg_param double, elastic_net double, "
    "max_iter int, max_depth int, max_bins int, fold_rows bigint, fold_auc double, mean_auc double, is_best boolean",
    "tune_by_raw_score": "candidate_no int, fold int, leaf_no int, max_depth int, fit_rows bigint, fit_fraud bigint, "
    "fold_rows bigint, fold_fraud bigint, raw_auc double, probability_auc double, mean_raw_auc double, "
    "mean_probability_auc double, best_by_raw boolean, best_by_probability boolean",
    "select_best_classifier": "transactionid bigint, isfraud int, side string, probability double, prediction int, "
    "winner int",
    "select_boosted_classifier": "transactionid bigint, isfraud int, side string, probability double, prediction int, "
    "winner int",
    "training_roc_curve": "point_no bigint, winner int, threshold double, tp bigint, fp bigint, tpr double, fpr double",
    "cv_results_table": "run_id bigint, candidate_no int, model_family string, reg_param double, elastic_net double, "
    "max_iter int, max_depth int, max_bins int, folds int, mean_metric double, stddev_metric double",
    "search_history": "run_name string, candidate_no int, model_family string, reg_param double, elastic_net double, "
    "max_iter int, max_depth int, max_bins int, folds int, mean_metric double, is_best boolean, is_worst boolean",
    "best_worst_candidates": "run_id bigint, finished_candidates int, best_candidate int, best_metric double, "
    "worst_candidate int, worst_metric double",
    "roc_auc": "model_name string, positives bigint, negatives bigint, roc_auc double",
    "pr_auc": "model_name string, points bigint, pr_auc double",
    "approx_curve_areas": "model_name string, positives bigint, negatives bigint, approx_roc_auc double, "
    "approx_pr_auc double",
    "hard_prediction_areas": "model_name string, roc_auc_hard double, pr_auc_hard double",
    "accuracy_and_weighted_recall": "model_name string, row_count bigint, correct bigint, accuracy double, "
    "weighted_recall double",
    "precision_recall_by_class": "model_name string, class_label int, actual_rows bigint, predicted_rows bigint, "
    "class_precision double, class_recall double",
    "confusion_matrix": "model_name string, isfraud int, prediction int, row_count bigint",
    "misclassified_rows": "transactionid bigint, model_name string, fold int, isfraud int, transactiondt bigint, "
    "transactionamt double, productcd string, card1 bigint, probability double, prediction int",
    "roc_curve": "model_name string, point_no bigint, threshold double, fpr double, tpr double",
    "thinned_roc_curve": "model_name string, point_no int, threshold double, fpr double, tpr double",
    "pr_curve": "model_name string, point_no bigint, threshold double, flagged bigint, fraud_precision double, "
    "fraud_recall double",
    "cutoff_for_recall": "model_name string, target_percent int, threshold double, flagged bigint, "
    "fraud_recall double, fraud_precision double",
    "compare_models": "model_name string, roc_auc double, pr_auc double, accuracy double, fraud_precision double, "
    "fraud_recall double, recall_rank int",
    "cross_validated_roc_auc": "model_name string, folds int, mean_auc double, stddev_auc double, is_best boolean",
    "scorecard_by_product": "model_name string, productcd string, tp bigint, fp bigint, fn bigint, tn bigint, "
    "fraud_precision double, fraud_recall double, roc_auc double",
    "csv_to_scorecard": "model_name string, clean_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "accuracy double, fraud_precision double, fraud_recall double, roc_auc double, pr_auc double",
    "stream_csv_ingest": "file_id bigint, kept bigint, count_fraud bigint, amount double",
    "stream_join_identity": "transactionid bigint, isfraud int, transactiondt bigint, transactionamt double, "
    "productcd string, card1 bigint, id_31 string, devicetype string, deviceinfo string",
    "stream_daily_fraud_by_product": "day_no bigint, productcd string, count_fraud bigint, count bigint, "
    "fraud_rate double",
    "stream_completeness_profile": "variable string, row_count bigint, not_null_count bigint, "
    "not_null_proportion double, dense boolean",
    "stream_daily_confusion": "model_name string, day_no bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "fraud_recall double",
    "stream_score_payments": "transactionid bigint, status string, probability double, prediction int",
    "stream_card_alerts": "model_name string, card1 bigint, alerts bigint, amount double, first_dt bigint, "
    "last_dt bigint",
}
