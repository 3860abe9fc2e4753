"""Tests for model training jobs: holdout performance, score invariants and written outputs."""

from contextlib import closing

import numpy as np
import pandas as pd
import pytest

from paysieve.models.candidates import TREE_GRID
from paysieve.models.fraud_model import FraudModel
from paysieve.plans import scorecard, streams, training, tuning, tuning_sql
from paysieve.sources.outputs import read_table
from paysieve.sources.versions import current_version, has_finished_version
from tests.support import (
    ConcurrentJobRunner,
    assert_rows,
    expected_clean_table,
    expected_merged_table,
    pairwise_auc,
    run_job,
    run_sql,
    scale_dir,
)

MIN_HOLDOUT_SCORES = {
    tuning.select_boosted_classifier: 0.78,
    tuning.select_best_classifier: 0.82,
    training.fit_decision_tree: 0.55,
    training.fit_logistic: 0.84,
    training.fit_boosted_trees: 0.78,
    training.reduced_tree_review: 0.55,
}
TUNING_JOBS = {
    tuning.tune_boosted_trees: (8, 0.8),
    tuning.tune_decision_tree: (2, 0.62),
    tuning.tune_logistic: (12, 0.85),
    tuning.tune_across_families: (14, 0.85),
}
OTHER_JOBS = [
    training.score_unlabelled,
    training.model_save_load,
    training.logistic_coefficients,
    training.boosting_loss_by_round,
    training.decision_tree_rules,
    streams.stream_score_payments,
    training.backtest_over_time,
    training.feature_importance,
    training.reusable_model_stages,
    tuning.training_roc_curve,
    tuning.tune_by_raw_score,
]
EDGE_CASE_JOBS = [
    training.fit_decision_tree,
    training.logistic_coefficients,
    training.decision_tree_rules,
]


@pytest.fixture(scope="module")
def supplied(spark, tmp_path_factory):
    jobs = [scorecard.csv_to_scorecard, *MIN_HOLDOUT_SCORES, *TUNING_JOBS, *OTHER_JOBS]
    with closing(
        ConcurrentJobRunner(
            spark, scale_dir("sf0.01"), jobs, tmp_path_factory.mktemp("out")
        )
    ) as runner:
        yield runner


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir, tmp_path_factory):
    with closing(
        ConcurrentJobRunner(
            spark, awkward_dir, EDGE_CASE_JOBS, tmp_path_factory.mktemp("out")
        )
    ) as runner:
        yield runner


@pytest.fixture(params=["supplied", "awkward"])
def either(request):
    return request.getfixturevalue(request.param)


def sigmoid(values):
    return 1 / (1 + np.exp(-values))


def build_design_matrix(features, train_features):
    """Standardise the features and prepend an intercept; columns constant in ``train_features`` become 0."""
    stddev = train_features.std().where(train_features.nunique() > 1, np.inf)
    return np.column_stack(
        [np.ones(len(features)), (features - train_features.mean()) / stddev]
    )


def fit_ridge_newton(design, labels, penalty=0.01):
    weights = np.zeros(design.shape[1])
    penalties = np.r_[0, np.full(design.shape[1] - 1, penalty)]
    for _ in range(25):
        probabilities = sigmoid(design @ weights)
        gradient = (
            design.T @ (probabilities - labels) / len(labels) + penalties * weights
        )
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design / len(
            labels
        ) + np.diag(penalties)
        weights -= np.linalg.solve(hessian, gradient)
    return weights


@pytest.mark.parametrize("job", MIN_HOLDOUT_SCORES)
def test_scores_all_clean_rows_and_meets_min_holdout_auc(supplied, job):
    scored = supplied.result(job).to_pandas()
    assert sorted(scored.transactionid) == sorted(
        expected_clean_table(supplied.data_dir).transactionid
    )
    assert len(scored.drop_duplicates()) == scored.transactionid.nunique()
    assert (scored.prediction == (scored.probability > 0.5)).all()
    holdout = scored[scored.side == "holdout"]
    assert len(holdout) / len(scored) == pytest.approx(0.3, abs=0.04)
    assert pairwise_auc(holdout.probability, holdout.isfraud) >= MIN_HOLDOUT_SCORES[job]


def test_tree_probability_equals_leaf_training_fraud_rate(either):
    scored = either.result(training.fit_decision_tree).to_pandas()
    fraud_rates = scored[scored.side == "train"].groupby("probability").isfraud.mean()
    assert len(scored) == len(expected_clean_table(either.data_dir))
    assert len(fraud_rates) <= 32
    np.testing.assert_allclose(fraud_rates.index, fraud_rates)


@pytest.mark.parametrize(
    ("job", "factor"), [(training.fit_logistic, 1), (training.fit_boosted_trees, 2)]
)
def test_probability_is_sigmoid_of_scaled_margin(supplied, job, factor):
    scored = supplied.result(job).to_pandas()
    np.testing.assert_allclose(
        scored.probability, sigmoid(factor * scored.margin), atol=1e-12
    )


@pytest.mark.parametrize("job", TUNING_JOBS)
def test_search_selects_first_candidate_with_best_mean_auc_and_tracks_metrics(
    spark, supplied, job
):
    grid_size, min_auc = TUNING_JOBS[job]
    folds = supplied.result(job).to_pandas()
    train_count = (
        supplied.result(training.fit_logistic).to_pandas().side == "train"
    ).sum()
    assert sorted(zip(folds.candidate_no, folds.fold)) == [
        (candidate_no, fold) for candidate_no in range(grid_size) for fold in range(4)
    ]
    assert (folds.groupby("candidate_no").fold_rows.sum() == train_count).all()
    mean_aucs = folds.groupby("candidate_no").mean_auc.first()
    np.testing.assert_allclose(mean_aucs, folds.groupby("candidate_no").fold_auc.mean())
    assert set(folds[folds.is_best].candidate_no) == {mean_aucs.idxmax()}
    assert mean_aucs.max() >= min_auc
    tracking_df = read_table(spark, f"{supplied.folder(job)}/tracking")
    assert_rows(tracking_df.select("candidate_no", "mean_metric"), mean_aucs.items())


def test_strong_l1_penalty_gives_chance_level_auc(supplied):
    folds = supplied.result(tuning.tune_logistic).to_pandas()
    assert set(folds[folds.candidate_no >= 8].fold_auc) == {0.5}


@pytest.mark.parametrize(
    "job", [tuning.select_best_classifier, tuning.select_boosted_classifier]
)
def test_model_selection_reports_match_scores(spark, supplied, job):
    scored = supplied.result(job).to_pandas()
    output_dir = supplied.folder(job)
    holdout = scored[scored.side == "holdout"]
    assert set(scored.winner) == {
        read_table(spark, f"{output_dir}/best_and_worst").first().best_candidate
    }
    accuracy = read_table(spark, f"{output_dir}/holdout_metrics").first().accuracy
    assert accuracy == pytest.approx((holdout.prediction == holdout.isfraud).mean())
    for actual, predicted, count in read_table(
        spark, f"{output_dir}/holdout_confusion"
    ).collect():
        assert (
            count
            == ((holdout.isfraud == actual) & (holdout.prediction == predicted)).sum()
        )
    threshold_count = scored[scored.side == "train"].probability.nunique()
    assert (
        read_table(spark, f"{output_dir}/training_roc_curve").count()
        == threshold_count + 1
    )


def test_reduced_tree_writes_misclassified_rows_with_all_columns(spark, supplied):
    scored = supplied.result(training.reduced_tree_review).to_pandas()
    misclassified_df = read_table(
        spark, f"{supplied.folder(training.reduced_tree_review)}/misclassified"
    )
    assert (scored.misclassified == (scored.prediction != scored.isfraud)).all()
    assert misclassified_df.columns == [
        *expected_clean_table(supplied.data_dir).columns,
        "probability",
        "prediction",
    ]
    expected = scored[scored.misclassified & (scored.side == "holdout")].transactionid
    assert_rows(misclassified_df.select("transactionid"), zip(expected))


def test_reduced_tree_excludes_provider_features_and_reports_holdout_metrics(
    spark, supplied
):
    scored = supplied.result(training.reduced_tree_review).to_pandas()
    output_dir = supplied.folder(training.reduced_tree_review)
    holdout = scored[scored.side == "holdout"]
    non_provider_features = {
        name
        for name in expected_clean_table(supplied.data_dir).columns[2:]
        if not name.startswith("v")
    }
    assert (
        set(FraudModel.load(spark, f"{output_dir}/model").encoder.features.terms)
        == non_provider_features
    )
    metrics = read_table(spark, f"{output_dir}/holdout_metrics").first()
    assert metrics.roc_auc == pytest.approx(
        pairwise_auc(holdout.probability, holdout.isfraud)
    )
    assert metrics.accuracy == pytest.approx(1 - holdout.misclassified.mean())


def test_reloaded_models_reproduce_scores(supplied):
    scored = supplied.result(training.model_save_load).to_pandas()
    np.testing.assert_allclose(
        scored.probability, scored.reloaded_probability, rtol=0, atol=1e-12
    )
    for family, min_auc in {"logistic": 0.85, "tree": 0.7, "boosted": 0.85}.items():
        rows = scored[scored.model_family == family]
        assert pairwise_auc(rows.probability, rows.isfraud) >= min_auc


def test_odds_ratios_match_reference_solver(either):
    clean = expected_clean_table(either.data_dir)
    numeric_features = clean.select_dtypes("number").drop(
        columns=["transactionid", "isfraud"]
    )
    weights = fit_ridge_newton(
        build_design_matrix(numeric_features, numeric_features),
        clean.isfraud.to_numpy(),
    )
    odds_ratios = (
        either.result(training.logistic_coefficients)
        .to_pandas()
        .set_index("term")
        .odds_ratio
    )
    assert len(odds_ratios) == len(weights)
    np.testing.assert_allclose(
        odds_ratios[["intercept", *numeric_features.columns]],
        np.exp(weights),
        rtol=1e-10,
    )


def test_unlabelled_scores_correlate_with_converged_model(supplied):
    clean = expected_clean_table(supplied.data_dir)
    features = clean.drop(columns=["transactionid", "isfraud"])
    unlabelled = (
        expected_merged_table(supplied.data_dir, "test")
        .to_pandas()
        .sort_values("transactionid")
    )
    scorable = unlabelled[features.columns].notna().all(axis=1).to_numpy()
    x_train = pd.get_dummies(features, dtype=float)
    x_test = pd.get_dummies(
        unlabelled[features.columns][scorable], dtype=float
    ).reindex(columns=x_train.columns, fill_value=0)
    reference_scores = sigmoid(
        build_design_matrix(x_test, x_train)
        @ fit_ridge_newton(build_design_matrix(x_train, x_train), clean.isfraud.values)
    )

    scored = (
        supplied.result(training.score_unlabelled)
        .to_pandas()
        .sort_values("transactionid")
    )
    assert list(zip(scored.transactionid, scored.scorable)) == list(
        zip(unlabelled.transactionid, scorable)
    )
    assert (scored.probability.notna() == scored.scorable).all()
    assert np.corrcoef(scored.probability[scorable], reference_scores)[0, 1] >= 0.9


def test_streaming_scores_match_batch_scores(supplied):
    streamed = (
        supplied.result(streams.stream_score_payments)
        .to_pandas()
        .set_index("transactionid")
    )
    batch = (
        supplied.result(training.score_unlabelled)
        .to_pandas()
        .drop_duplicates()
        .set_index("transactionid")
    )
    input_ids = run_sql(
        supplied.data_dir, "SELECT DISTINCT transactionid FROM test_transaction"
    )
    assert sorted(streamed.index) == sorted(input_ids["transactionid"].to_pylist())
    assert set(streamed.drop(batch.index).status) == {"no_identity"}
    assert list(streamed.status[batch.index]) == list(
        np.where(batch.scorable, "scored", "incomplete")
    )
    np.testing.assert_allclose(
        streamed.probability[batch.index], batch.probability, atol=1e-9
    )


def test_boosting_loss_decreases_and_ends_at_full_model_loss(supplied):
    loss_history = (
        supplied.result(training.boosting_loss_by_round)
        .to_pandas()
        .sort_values("round_no")
    )
    scored = supplied.result(training.fit_boosted_trees).to_pandas()
    losses = (
        -np.log(scored.probability.where(scored.isfraud == 1, 1 - scored.probability))
        .groupby(scored.side)
        .mean()
    )
    assert list(loss_history.round_no) == list(range(1, 21))
    assert set(loss_history.kept_rows) == {len(scored)}
    assert loss_history.train_loss.is_monotonic_decreasing
    assert loss_history.train_loss.iloc[-1] == pytest.approx(losses["train"])
    assert loss_history.holdout_loss.iloc[-1] == pytest.approx(losses["holdout"])


def test_tree_rules_reproduce_node_counts(either):
    nodes = {
        node["node_no"]: node
        for node in either.result(training.decision_tree_rules).to_pylist()
    }

    def impurity(rows):
        return rows.isfraud.sum() * (1 - rows.isfraud.mean())

    def visit(node_no, rows):
        node = nodes.pop(node_no)
        assert (node["row_count"], node["fraud_count"]) == (
            len(rows),
            rows.isfraud.sum(),
        )
        if node["column_name"] is not None:
            values = rows[node["column_name"]]
            split_mask = (
                values == node["level_value"]
                if node["threshold"] is None
                else values > node["threshold"]
            )
            assert impurity(rows[split_mask]) + impurity(rows[~split_mask]) < impurity(
                rows
            )
            visit(2 * node_no, rows[~split_mask])
            visit(2 * node_no + 1, rows[split_mask])

    visit(1, expected_clean_table(either.data_dir))
    assert not nodes


def test_scorecard_uses_shared_holdout_and_resumes_without_source_files(
    spark, supplied
):
    result = supplied.result(scorecard.csv_to_scorecard)
    metrics = result.to_pandas().set_index("model_name")
    output_dir = supplied.folder(scorecard.csv_to_scorecard)
    assert sorted(metrics.index) == sorted(scorecard.MODEL_NAMES)
    assert (
        (metrics.tp + metrics.fn).nunique() == (metrics.fp + metrics.tn).nunique() == 1
    )
    assert (metrics.roc_auc[list(scorecard.MODEL_GRIDS)] > 0.8).all()
    assert (
        read_table(spark, f"{output_dir}/misclassified").count()
        == (metrics.fp + metrics.fn).sum()
    )
    assert read_table(spark, f"{output_dir}/tracking").count() == 14 + 8
    reduced_model = FraudModel.load(
        spark, f"{output_dir}/models/{scorecard.REDUCED_MODEL}"
    )
    assert not [
        name for name in reduced_model.encoder.features.terms if name.startswith("v")
    ]

    saved_versions = [
        current_version(spark, f"{output_dir}/models/{name}")
        for name in scorecard.MODEL_NAMES
    ]
    resumed = scorecard.analyse_csv_folders(
        spark, f"{output_dir}/absent", f"{output_dir}/absent", output_dir
    )
    assert_rows(resumed, (row.values() for row in result.to_pylist()))
    assert saved_versions == [
        current_version(spark, f"{output_dir}/models/{name}")
        for name in scorecard.MODEL_NAMES
    ]


def test_raw_and_probability_auc_are_consistent_with_leaf_counts(spark, supplied):
    leaves = supplied.result(tuning.tune_by_raw_score).to_pandas()
    folds = (
        supplied.result(tuning.tune_decision_tree)
        .to_pandas()
        .set_index(["candidate_no", "fold"])
    )
    assert (
        leaves.groupby(["candidate_no", "fold"]).fold_rows.sum().to_dict()
        == folds.fold_rows.to_dict()
    )
    for key, group in leaves.groupby(["candidate_no", "fold"]):
        counts = np.r_[group.fold_fraud, group.fold_rows - group.fold_fraud]
        labels = np.repeat(np.repeat([1, 0], len(group)), counts)
        for aucs, scores in (
            (group.raw_auc, group.fit_fraud),
            (group.probability_auc, group.fit_fraud / group.fit_rows),
        ):
            np.testing.assert_allclose(
                aucs, pairwise_auc(np.repeat(np.tile(scores, 2), counts), labels)
            )
        assert set(group.best_by_probability) == {folds.is_best[key]}
    tracking_df = read_table(
        spark, f"{supplied.folder(tuning.tune_by_raw_score)}/tracking"
    )
    means = leaves.groupby("candidate_no").first()
    expected = [
        (name, *mean)
        for name in ("raw", "probability")
        for mean in means[f"mean_{name}_auc"].items()
    ]
    assert_rows(
        tracking_df.selectExpr("split(run_id, '/')[1]", "candidate_no", "mean_metric"),
        expected,
    )


def test_training_roc_curve_matches_selected_classifier(supplied):
    curve = (
        supplied.result(tuning.training_roc_curve).to_pandas().sort_values("point_no")
    )
    scored = (
        supplied.result(tuning.select_best_classifier)
        .to_pandas()
        .query("side == 'train'")
    )
    cumulative_counts = (
        scored.groupby("probability").isfraud.agg(["sum", "size"])[::-1].cumsum()
    )
    assert list(curve.point_no) == list(range(len(cumulative_counts) + 1)) and set(
        curve.winner
    ) == set(scored.winner)
    assert list(zip(curve.tp, curve.tp + curve.fp)) == [
        (0, 0),
        *zip(cumulative_counts["sum"], cumulative_counts["size"]),
    ]
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
        pairwise_auc(scored.probability, scored.isfraud)
    )


def test_top_ten_features_by_importance_meet_min_auc(supplied):
    ranking = supplied.result(training.feature_importance).to_pandas()
    clean = expected_clean_table(supplied.data_dir)
    assert sorted(ranking.column_name) == sorted(clean.columns[2:])
    assert (
        ranking.importance.sum() == pytest.approx(1)
        and not ranking.importance[ranking.splits == 0].any()
    )
    assert (
        ranking.importance_rank
        == ranking.importance.rank(method="min", ascending=False)
    ).all()
    top_features = pd.get_dummies(
        clean[ranking.nlargest(10, "importance").column_name], dtype=float
    )
    design = build_design_matrix(top_features, top_features)
    assert (
        pairwise_auc(
            design @ fit_ridge_newton(design, clean.isfraud.to_numpy()), clean.isfraud
        )
        >= 0.89
    )


def test_backtest_trains_only_on_earlier_periods(supplied):
    merged = expected_merged_table(supplied.data_dir)
    periods = merged["transactiondt"].to_numpy() // (30 * 86_400)
    backtest = (
        supplied.result(training.backtest_over_time).to_pandas().set_index("period_no")
    )
    assert sorted(backtest.index) == sorted(set(periods))[1:]
    for period, row in backtest.iterrows():
        history, current = merged.filter(periods < period), merged.filter(
            periods == period
        )
        dense_columns = [
            name
            for name in history.column_names
            if history[name].null_count * 1000 <= 55 * len(history)
        ]
        train_df, test_df = (
            table.select(dense_columns).to_pandas().dropna()
            for table in (history, current)
        )
        assert list(row[:5]) == [
            len(dense_columns),
            len(train_df),
            len(current),
            len(test_df),
            test_df.isfraud.sum(),
        ]
        x_train = pd.get_dummies(train_df[dense_columns[2:]], dtype=float)
        x_test = pd.get_dummies(test_df[dense_columns[2:]], dtype=float).reindex(
            columns=x_train.columns, fill_value=0
        )
        margins = build_design_matrix(x_test, x_train) @ fit_ridge_newton(
            build_design_matrix(x_train, x_train), train_df.isfraud.to_numpy()
        )
        assert row.roc_auc == pytest.approx(
            pairwise_auc(margins, test_df.isfraud), abs=0.02
        )


def test_reloaded_pipeline_reproduces_feature_vectors_and_scores(supplied):
    features = expected_clean_table(supplied.data_dir).drop(
        columns=["transactionid", "isfraud"]
    )
    unlabelled = (
        expected_merged_table(supplied.data_dir, "test")
        .to_pandas()
        .sort_values("transactionid")
    )
    slots = [unlabelled[features.select_dtypes("number").columns]]
    for name, values in features.select_dtypes(exclude="number").items():
        levels = sorted(
            values.value_counts().items(), key=lambda item: (-item[1], item[0])
        )
        slots += [unlabelled[name] == level for level, _ in levels]
    actual = (
        supplied.result(training.reusable_model_stages)
        .to_pandas()
        .sort_values("transactionid")
    )
    batch = (
        supplied.result(training.score_unlabelled)
        .to_pandas()
        .sort_values("transactionid")
    )
    np.testing.assert_allclose(actual.probability, batch.probability, atol=1e-9)
    for row, scorable, vector in zip(
        actual.itertuples(), batch.scorable, np.column_stack(slots), strict=True
    ):
        if scorable:
            assert (list(row.slots), list(row.slot_values)) == (
                list(np.flatnonzero(vector)),
                list(vector[vector != 0]),
            )
        else:
            assert row.slots is None and row.slot_values is None


def test_logged_and_named_searches_share_tracking_table(spark, awkward_dir, tmp_path):
    searches = {"first": TREE_GRID[:1], "second": TREE_GRID[:1]}
    history = run_job(
        tuning.search_history, spark, awkward_dir, str(tmp_path), searches
    ).collect()
    logged = run_sql(awkward_dir, tuning_sql.LOGGED_HISTORY).to_pylist()
    assert_rows(
        [row for row in history if row.run_name not in searches],
        [row.values() for row in logged],
    )

    tuning.tune_decision_tree(
        spark, awkward_dir, str(tmp_path), run_name="second", rank_by="margin"
    )
    tuning.tune_decision_tree(spark, awkward_dir, str(tmp_path))
    tracking_df = read_table(spark, f"{tmp_path}/tracking").drop("stddev_metric")
    changed_runs_filter = "run_id = 'second' OR run_id LIKE 'tune_decision_tree-%'"
    assert_rows(
        tracking_df.where(changed_runs_filter).select("max_depth"), [(3,), (5,)] * 2
    )
    assert_rows(
        tracking_df.where(f"NOT ({changed_runs_filter})"),
        [row for row in history if row.run_name != "second"],
    )


def test_empty_input_produces_no_scores_or_best_candidate(spark, empty_dir, tmp_path):
    for job in (
        training.backtest_over_time,
        training.feature_importance,
        tuning.tune_by_raw_score,
    ):
        assert run_job(job, spark, empty_dir).isEmpty()
    assert run_job(
        training.reusable_model_stages, spark, empty_dir, str(tmp_path)
    ).isEmpty()
    assert not has_finished_version(spark, f"{tmp_path}/chain")
    assert training.fit_boosted_trees(spark, empty_dir).isEmpty()
    folds = tuning.tune_decision_tree(spark, empty_dir).select(
        "fold_rows", "mean_auc", "is_best"
    )
    assert_rows(folds, [(0, None, False)] * 8)
