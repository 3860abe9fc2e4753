"""Check each job that has a SQL equivalent against its reference query, on supplied and edge-case tables."""

from contextlib import closing

import pytest

from paysieve.plans import (
    cleaning,
    cleaning_sql,
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    profiling,
    profiling_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    tuning,
    tuning_sql,
)
from paysieve.sources.inputs import read_input
from paysieve.sources.outputs import read_table
from tests.support import (
    ConcurrentJobRunner,
    assert_matches_sql,
    assert_rows,
    expected_merged_table,
    scale_dir,
)

REFERENCE_SQL_BY_JOB = {
    ingest.ingest_transaction_csv: ingest_sql.VALID_TRANSACTIONS,
    ingest.ingest_identity_csv: ingest_sql.VALID_IDENTITIES,
    ingest.load_and_merge_csv: ingest_sql.MERGED_RECORDS,
    ingest.fraud_report_from_csv: ingest_sql.FRAUD_OVERVIEW,
    ingest.csv_infer_schema: ingest_sql.INFERRED_COLUMNS,
    ingest.csv_malformed_audit: ingest_sql.LINES_BY_OUTCOME,
    ingest.csv_round_trip: ingest_sql.UNCHANGED_IDENTITIES,
    cleaning.join_identity: cleaning_sql.MERGED_ROWS,
    cleaning.project_columns: cleaning_sql.PAYMENTS_WITHOUT_PROVIDER_FEATURES,
    cleaning.prune_sparse_columns: cleaning_sql.PRUNING_OUTCOMES,
    cleaning.drop_incomplete_rows: cleaning_sql.CLEAN_ROWS,
    cleaning.drop_high_cardinality: cleaning_sql.LOW_CARDINALITY_COLUMNS,
    cleaning.select_features: cleaning_sql.COLUMN_ROLES,
    cleaning.preview_clean_rows: cleaning_sql.CLEAN_ROWS_PREVIEW,
    cleaning.clean_and_checkpoint: cleaning_sql.CLEAN_CONTROL_TOTALS,
    cleaning.completeness_threshold_sweep: cleaning_sql.RETENTION_BY_THRESHOLD,
    cleaning.cleaning_loss_by_column: cleaning_sql.DROPPED_ROWS_BY_COLUMN,
    profiling.stage_shapes: profiling_sql.STAGE_SHAPES,
    profiling.describe_numeric: profiling_sql.NUMERIC_STATISTICS,
    profiling.describe_text: profiling_sql.TEXT_STATISTICS,
    profiling.describe_by_class: profiling_sql.STATISTICS_BY_CLASS,
    profiling.non_null_counts: profiling_sql.TRANSACTION_VALUE_COUNTS,
    profiling.completeness_profile: profiling_sql.NON_NULL_RATIOS,
    profiling.complete_columns: profiling_sql.COMPLETE_COLUMNS,
    profiling.unlabelled_profile_shift: profiling_sql.NON_NULL_RATIOS_BY_SPLIT,
    profiling.categorical_cardinality: profiling_sql.LEVELS_BY_STAGE,
    profiling.high_cardinality_columns: profiling_sql.HIGH_CARDINALITY_COLUMNS,
    profiling.feature_roc_auc: profiling_sql.AUC_BY_FEATURE,
    reports.class_balance: reports_sql.CLASS_BALANCE,
    reports.filter_positive: reports_sql.FRAUD_ROWS,
    reports.fraud_by_product: reports_sql.FRAUD_BY_PRODUCT,
    reports.fraud_by_card_company: reports_sql.FRAUD_BY_CARD_COMPANY,
    reports.fraud_by_card: reports_sql.FRAUD_BY_CARD,
    reports.fraud_rate_by_category: reports_sql.FRAUD_RATES_BY_LEVEL,
    reports.fraud_retention_by_stage: reports_sql.RETENTION_BY_STAGE,
    encoding.string_index: encoding_sql.VOCABULARIES,
    encoding.one_hot_encode: encoding_sql.ONE_HOT_CELLS,
    encoding.encode_unlabelled: encoding_sql.UNLABELLED_ONE_HOT_CELLS,
    encoding.unseen_levels: encoding_sql.UNSEEN_LEVELS,
    encoding.feature_slot_map: encoding_sql.SLOT_USAGE,
    encoding.build_design_matrix: encoding_sql.DESIGN_MATRIX,
    encoding.resume_from_checkpoint: encoding_sql.LEVEL_INDEXES_BY_ROW,
    tuning.cv_results_table: tuning_sql.CANDIDATE_SUMMARIES,
    tuning.best_worst_candidates: tuning_sql.BEST_AND_WORST_CANDIDATES,
    evaluation.roc_auc: evaluation_sql.ROC_AUC_BY_MODEL,
    evaluation.pr_auc: evaluation_sql.PR_AUC_BY_MODEL,
    evaluation.hard_prediction_areas: evaluation_sql.HARD_PREDICTION_AUC,
    evaluation.accuracy_and_weighted_recall: evaluation_sql.ACCURACIES,
    evaluation.precision_recall_by_class: evaluation_sql.CLASS_METRICS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRICES,
    evaluation.misclassified_rows: evaluation_sql.MISCLASSIFIED_ROWS,
    evaluation.roc_curve: evaluation_sql.ROC_POINTS,
    evaluation.pr_curve: evaluation_sql.PR_POINTS,
    evaluation.cutoff_for_recall: evaluation_sql.RECALL_CUTOFFS,
    evaluation.compare_models: evaluation_sql.MODEL_SCORECARD,
    evaluation.cross_validated_roc_auc: evaluation_sql.MEAN_FOLD_AUC,
    evaluation.scorecard_by_product: evaluation_sql.PRODUCT_SCORECARD,
    streams.stream_csv_ingest: streams_sql.TOTALS_BY_FILE,
    streams.stream_join_identity: streams_sql.DISTINCT_MERGED_PAYMENTS,
    streams.stream_daily_fraud_by_product: streams_sql.DAILY_FRAUD,
    streams.stream_completeness_profile: streams_sql.TRANSACTION_COMPLETENESS,
    streams.stream_daily_confusion: streams_sql.DAILY_CONFUSION,
    streams.stream_card_alerts: streams_sql.ALERTS_BY_CARD,
}

# Jobs that must return a specific result on empty input, or are prone to failing on it.
EMPTY_INPUT_JOBS = [
    ingest.load_and_merge_csv,
    ingest.csv_infer_schema,
    cleaning.prune_sparse_columns,
    cleaning.drop_incomplete_rows,
    cleaning.clean_and_checkpoint,
    cleaning.completeness_threshold_sweep,
    profiling.stage_shapes,
    profiling.describe_numeric,
    profiling.completeness_profile,
    profiling.categorical_cardinality,
    encoding.build_design_matrix,
    evaluation.compare_models,
    streams.stream_completeness_profile,
]


@pytest.fixture(scope="module")
def supplied(spark, tmp_path_factory):
    with closing(
        ConcurrentJobRunner(
            spark,
            scale_dir("sf0.001"),
            REFERENCE_SQL_BY_JOB,
            tmp_path_factory.mktemp("out"),
        )
    ) as runner:
        yield runner


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir, tmp_path_factory):
    with closing(
        ConcurrentJobRunner(
            spark, awkward_dir, REFERENCE_SQL_BY_JOB, tmp_path_factory.mktemp("out")
        )
    ) as runner:
        yield runner


@pytest.fixture(scope="module")
def empty(spark, empty_dir, tmp_path_factory):
    with closing(
        ConcurrentJobRunner(
            spark, empty_dir, EMPTY_INPUT_JOBS, tmp_path_factory.mktemp("out")
        )
    ) as runner:
        yield runner


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_matches_sql_on_supplied_tables(supplied, job):
    assert_matches_sql(
        supplied.result(job), supplied.data_dir, REFERENCE_SQL_BY_JOB[job]
    )


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_matches_sql_on_edge_case_tables(awkward, job):
    assert_matches_sql(awkward.result(job), awkward.data_dir, REFERENCE_SQL_BY_JOB[job])


@pytest.mark.parametrize(
    ("job", "table", "width"),
    [
        (ingest.ingest_transaction_csv, "records", 394),
        (ingest.load_and_merge_csv, "merged", 434),
        (cleaning.drop_incomplete_rows, "clean", 15),
    ],
)
def test_tables_are_written_with_all_columns(spark, awkward, job, table, width):
    row_count = awkward.result(job).num_rows
    output_df = read_table(spark, f"{awkward.folder(job)}/{table}")
    assert (output_df.count(), len(output_df.columns)) == (row_count, width)


def test_dropped_lines_are_quarantined_verbatim(spark, awkward):
    audit = (
        awkward.result(ingest.csv_malformed_audit)
        .to_pandas()
        .groupby("table_name")
        .sum()
    )
    quarantine = read_table(
        spark, f"{awkward.folder(ingest.csv_malformed_audit)}/quarantine"
    ).collect()
    for table, counts in audit.iterrows():
        lines = {
            (row.file_id, row.line_no, row.line_text)
            for row in quarantine
            if row.table_name == table
        }
        assert len(lines) == counts.records - counts.kept > 0
        assert lines < set(
            map(tuple, read_input(spark, awkward.data_dir, table).collect())
        )


def test_report_from_csv_summarises_every_merged_column(spark, awkward):
    report = (
        awkward.result(ingest.fraud_report_from_csv).to_pandas().groupby("report").sum()
    )
    summary = read_table(
        spark, f"{awkward.folder(ingest.fraud_report_from_csv)}/column_summary"
    )
    assert summary.count() == 434
    fraud_rate = report.count_fraud["isfraud"] / report["count"]["isfraud"]
    assert summary.where("column_name = 'isfraud'").first().mean == pytest.approx(
        fraud_rate
    )


@pytest.mark.parametrize("job", EMPTY_INPUT_JOBS)
def test_matches_sql_on_empty_tables(empty, job):
    assert_matches_sql(empty.result(job), empty.data_dir, REFERENCE_SQL_BY_JOB[job])


def test_column_pruning_preserves_row_count(spark, awkward):
    retained_columns = (
        awkward.result(cleaning.prune_sparse_columns)
        .to_pandas()
        .query("kept")
        .sort_values("new_column_no")
    )
    pruned = read_table(
        spark, f"{awkward.folder(cleaning.prune_sparse_columns)}/pruned"
    )
    assert (pruned.count(), pruned.columns) == (
        len(expected_merged_table(awkward.data_dir)),
        list(retained_columns.column_name),
    )


def test_csv_merge_reports_row_and_column_counts(spark, awkward):
    merged_count = awkward.result(ingest.load_and_merge_csv).num_rows
    audit = (
        awkward.result(ingest.csv_malformed_audit)
        .to_pandas()
        .groupby("table_name")
        .sum()
    )
    identity_count, transaction_count = (audit.kept + audit.bad_number).sort_index()
    shapes = read_table(spark, f"{awkward.folder(ingest.load_and_merge_csv)}/shapes")
    expected = [
        ("transaction", transaction_count, 394),
        ("identity", identity_count, 41),
        ("merged", merged_count, 434),
    ]
    assert_rows(shapes, expected)
