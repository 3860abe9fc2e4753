"""Tests for vocabularies, feature encoding, dataset splits and approximate statistics."""

import random
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml.feature import RFormula
from pyspark.sql import functions as F

from paysieve.models.training import design_matrix
from paysieve.operators import splits
from paysieve.operators.encoding import FeatureEncoder
from paysieve.operators.selection import select_features
from paysieve.operators.sketches import compute_quantile_cuts
from paysieve.operators.vocabulary import Vocabulary
from paysieve.plans import encoding, profiling
from paysieve.sources.outputs import read_table
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import (
    assert_rows,
    expected_clean_table,
    create_df,
    expected_merged_table,
    run_job,
    scale_dir,
)


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request, awkward_dir):
    return scale_dir("sf0.01") if request.param == "supplied" else awkward_dir


def test_reloaded_encoder_matches_rformula(spark, tmp_path):
    payments = [
        (key, key % 2, key / 2, shop, "xy"[key > 2])
        for key, shop in enumerate("bbaacccd")
    ]
    df = create_df(
        spark,
        "transactionid bigint, isfraud int, amount double, shop string, kind string",
        payments,
    )
    FeatureEncoder.fit(df, select_features(df.schema), drop_last=True).save(
        str(tmp_path)
    )
    matrix = design_matrix(df, FeatureEncoder.load(spark, str(tmp_path)))
    expected = RFormula(formula="isfraud ~ amount + shop + kind").fit(df).transform(df)
    assert sorted(matrix.collect()) == sorted(expected.select(matrix.columns).collect())


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_rare_levels_are_indexed_by_join(
    spark, many_tasks, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "paysieve.operators.vocabulary.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    monkeypatch.setattr("paysieve.operators.vocabulary.HOT_VALUES", 5)
    rng = random.Random(4)
    levels = [
        *EDGE_CASE_STRINGS,
        *rng.choices(EDGE_CASE_STRINGS, k=100),
        *["long" * 2000] * 50,
    ]
    vocabulary = Vocabulary.fit(
        create_df(spark, "name string", zip([*levels, None])), ["name"], common_levels=3
    )
    assert vocabulary.common["name"][0] is None and len(vocabulary.common["name"]) == 3

    ranked_levels = [
        level
        for level, _ in sorted(
            Counter(levels).items(), key=lambda item: (-item[1], item[0])
        )
    ]
    indexed = vocabulary.with_indexes(
        create_df(spark, "name string", zip([*ranked_levels, None, "0", "new"]))
    )
    assert_rows(
        indexed,
        [
            *zip(ranked_levels, range(len(ranked_levels))),
            *((unseen, len(ranked_levels)) for unseen in (None, "0", "new")),
        ],
    )


def test_frequent_unseen_level_does_not_skew_partitions(
    spark, many_tasks, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "16")
    monkeypatch.setattr("paysieve.operators.vocabulary.MAX_BROADCAST_BYTES", 0)
    vocabulary = Vocabulary.fit(
        spark.range(9000).selectExpr("string(id) AS browser"), ["browser"]
    )
    skewed_df = spark.range(90_000, numPartitions=2).selectExpr(
        "id", "if(id % 3 = 0, 'new', string(id % 9000)) AS browser"
    )
    indexed = (
        vocabulary.with_indexes(skewed_df)
        .select(F.spark_partition_id().alias("task"), "browser_index")
        .toArrow()
    )
    partition_sizes = Counter(indexed["task"].to_pylist())
    assert (
        len(partition_sizes) == 16 and max(partition_sizes.values()) < 2 * 90_000 / 16
    )
    assert indexed["browser_index"].to_pylist().count(9000) == 30_000


def test_split_depends_only_on_key_and_seed(spark):
    keys = spark.range(2000).toDF("transactionid")
    repartitioned = keys.repartition(5).selectExpr(
        "int(transactionid) AS transactionid"
    )
    first, second = (
        df.select("*", splits.side(), splits.fold()) for df in (keys, repartitioned)
    )
    assert_rows(first, second.collect())
    assert sum(split_df.count() for split_df in splits.split(keys)) == 2000
    assert keys.where(splits.is_training() != splits.is_training(seed=12)).count() > 600


def test_split_without_key_does_not_drop_or_duplicate_rows(spark):
    training, holdout = splits.split(spark.range(2000).repartition(3), key=None)
    assert_rows(training.union(holdout), zip(range(2000)))
    assert training.count() == pytest.approx(1400, abs=90)


def test_splits_and_folds_are_balanced_per_class(spark, tmp_path):
    data_dir = scale_dir("sf0.01")
    split_rows = (
        run_job(encoding.train_holdout_split, spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    folds = run_job(encoding.assign_folds, spark, data_dir).toArrow().to_pandas()
    assert_rows(
        read_table(spark, f"{tmp_path}/side_counts"), Counter(split_rows.side).items()
    )
    assert (
        sorted(split_rows.transactionid)
        == sorted(folds.transactionid)
        == sorted(expected_clean_table(data_dir).transactionid)
    )
    payments = split_rows.drop_duplicates().merge(folds.drop_duplicates())
    assert payments.transactionid.is_unique
    assert (payments.fold.notna() == (payments.side == "train")).all()
    for _, group in payments.groupby("isfraud"):
        assert group.fold.notna().mean() == pytest.approx(
            0.7, abs=2 / len(group) ** 0.5
        )
        fold_fractions = list(group.fold.value_counts(normalize=True))
        assert fold_fractions == pytest.approx(
            [0.25] * 4, abs=2 / group.fold.count() ** 0.5
        )


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    merged = expected_merged_table(data_dir)
    estimates = run_job(profiling.approx_cardinality, spark, data_dir).collect()
    assert sorted(row.column_name for row in estimates) == sorted(merged.column_names)
    for name, value_count, estimate in estimates:
        assert value_count == merged.num_rows - merged[name].null_count
        assert estimate == pytest.approx(
            pc.count_distinct(merged[name]).as_py(), rel=0.05, abs=2
        )
        assert (estimate == 0) == (value_count == 0)


def test_quantile_cuts_produce_equal_frequency_bins(spark, data_dir):
    numeric_features = (
        expected_clean_table(data_dir)
        .select_dtypes("number")
        .drop(columns=["transactionid", "isfraud"])
    )
    cuts = (
        run_job(profiling.approx_feature_bins, spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("cut_no")
    )
    assert set(cuts.column_name) == set(numeric_features.columns)
    target_ranks = len(numeric_features) * np.arange(1, 135) / 135
    tolerance = 0.002 * len(numeric_features) + 1
    for name, column_cuts in cuts.groupby("column_name"):
        values = np.sort(numeric_features[name])
        cut_values = column_cuts.cut_value
        assert list(column_cuts.cut_no) == list(range(1, 135))
        assert cut_values.is_monotonic_increasing and np.isin(cut_values, values).all()
        assert (
            np.searchsorted(values, cut_values, "left") <= target_ranks + tolerance
        ).all()
        assert (
            np.searchsorted(values, cut_values, "right") >= target_ranks - tolerance
        ).all()


@pytest.mark.parametrize("hot_copies", [150_000, 2**50])
def test_quantile_cuts_weight_hot_key_by_copy_count(spark, hot_copies):
    df = spark.range(150_000).selectExpr(
        "id", f"if(id = 40000, {hot_copies}L, 1 + id % 3) AS _copies"
    )
    weights = 1 + np.arange(150_000) % 3
    weights[40_000] = hot_copies
    cdf = np.cumsum(weights) / weights.sum()
    target_quantiles = np.arange(1, 135) / 135
    cuts = [
        int(row.cut_value)
        for row in compute_quantile_cuts(df, ["id"], 135).sort("cut_no").collect()
    ]
    assert (cdf[cuts] >= target_quantiles - 0.002).all()
    assert (cdf[cuts] - weights[cuts] / weights.sum() <= target_quantiles + 0.002).all()
