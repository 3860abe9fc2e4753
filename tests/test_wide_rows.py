"""Test that wide rows are read and encoded efficiently without changing their values."""

import numpy as np
import pytest

from paysieve.models.candidates import tree
from paysieve.models.training import train
from paysieve.operators import encoding
from paysieve.operators.selection import select_features
from paysieve.plans import stages
from paysieve.sources.workspace import landed
from tests.support import create_df


@pytest.mark.parametrize(
    ("drop_last", "dense_slots"), [(False, 99), (True, 99), (False, 2)]
)
def test_scoring_features_match_training_features(
    spark, monkeypatch, drop_last, dense_slots
):
    monkeypatch.setattr(encoding, "MAX_DENSE_SLOTS", dense_slots)
    schema = "amount double, visits int, shop string, country string"
    train_df = create_df(
        spark,
        schema,
        [
            (0.0, 1, "a", "x"),
            (2.5, 0, "b", "x"),
            (-1.0, 7, "b", "x"),
            (3.0, 2, "c", "x"),
        ],
    )
    test_df = train_df.union(
        create_df(
            spark, schema, [(None, 1, "new", None), (float("nan"), None, None, "y")]
        )
    )
    encoder = encoding.FeatureEncoder.fit(
        train_df, select_features(train_df.schema), drop_last
    )
    actual = encoder.with_scoring_features(test_df)
    expected = encoder.with_features(test_df)
    assert actual.columns == expected.columns
    np.testing.assert_array_equal(
        *([row.features.toArray() for row in df.collect()] for df in (actual, expected))
    )


def test_scoring_does_not_build_vector_per_string_column(spark):
    string_cols = [
        f"string(id % {cardinality}) AS text_{cardinality}"
        for cardinality in range(2, 12)
    ]
    df = landed(
        spark.range(40).selectExpr(
            "id AS transactionid", "int(id % 2) AS isfraud", *string_cols
        )
    )
    scored_df = (
        train(df, select_features(df.schema), tree(1, 4))
        .score(df)
        .select("isfraud", "probability")
    )
    assert set(scored_df.collect()) == {(0, 0.0), (1, 1.0)}
    assert scored_df._jdf.queryExecution().optimizedPlan().toString().count(
        "UDF("
    ) < len(string_cols)


def test_training_reduces_reader_batch_size_and_restores_session_config(
    spark, awkward_dir, monkeypatch
):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = []
    original_size = spark.conf.get(conf_key)
    monkeypatch.setattr(
        stages, "landed", lambda df: batch_sizes.append(spark.conf.get(conf_key))
    )
    stages.materialise_clean_payments(spark, awkward_dir)
    assert (
        int(batch_sizes[0]) < int(original_size)
        and spark.conf.get(conf_key) == original_size
    )
