"""Test that pipeline stages avoid redundant computation on wide rows."""

from paysieve.models import stages
from paysieve.models.candidates import logistic
from paysieve.models.training import held_for_fitting
from paysieve.operators.completeness import profile_completeness
from paysieve.sources.workspace import landed
from tests.support import assert_rows, create_df


def get_optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_weighted_rows_are_assembled_once_and_not_grouped_by_feature_vector(
    spark, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        stages,
        "held_for_fitting",
        lambda df: plans.append(get_optimized_plan(df)) or held_for_fitting(df),
    )
    schema = "transactionid long, isfraud int, amount double, _copies long"
    weighted_df = landed(
        create_df(spark, schema, [(n, n % 2, n / 3, 1 + n % 3) for n in range(9)])
    )
    stages.build_fraud_pipeline(logistic(0.01, 0, 2)).fit(weighted_df)
    assert plans[0].count("UDF(") == 1 and "Aggregate" not in plans[0]


def test_wide_table_is_profiled_by_null_pattern(spark):
    df = spark.range(70).selectExpr(
        "2L AS _copies", *(f"if(id < {n}, id, NULL) AS c{n}" for n in range(70))
    )
    profile_df = profile_completeness(df)
    assert_rows(profile_df, [(n + 1, f"c{n}", 140, 2 * n) for n in range(70)])
    assert get_optimized_plan(profile_df).count("sum(") < 10
