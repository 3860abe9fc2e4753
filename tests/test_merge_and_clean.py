"""Tests for the identity join with hot keys, its query plans, and the cleaning rules."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paysieve.functions.copies import expand_copies
from paysieve.operators.cleaning import (
    ColumnSelection,
    select_dense_columns,
    drop_incomplete_rows,
    dropped_rows_by_column,
    retention_by_stage,
    sweep_completeness_thresholds,
)
from paysieve.operators.completeness import (
    complete_columns,
    profile_completeness,
    non_null_ratio,
)
from paysieve.operators.fraud_counts import class_balance
from paysieve.operators.merge import Payments
from paysieve.plans import cleaning, encoding, profiling, reports, training
from paysieve.sources.outputs import read_table
from tests.awkward_tables import write_tables
from tests.support import (
    assert_rows,
    expected_clean_table,
    get_executed_plan,
    create_df,
    recorded_plans,
    scale_dir,
)


def test_hot_key_duplicates_are_counted_without_join_explosion(spark):
    keys = spark.range(900_000).selectExpr("if(id < 300000, 0, id) AS transactionid")
    transactions = keys.selectExpr("*", "int(transactionid = 0) AS isfraud")
    payments = Payments(transactions, keys.selectExpr("*", "'x' AS device"))
    assert_rows(
        class_balance(payments.counted()).drop("share"), [(1, 300_000**2), (0, 600_000)]
    )


def test_expand_copies_distributes_rows_across_partitions(spark):
    expanded = expand_copies(
        create_df(spark, "name string, _copies bigint", [("hot", 1001), ("rare", 1)]),
        10,
    )
    assert_rows(expanded.groupBy("name").count(), [("hot", 1001), ("rare", 1)])
    assert (
        expanded.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 200
    )


def test_report_reads_three_columns_and_shuffles_each_table_once(spark):
    plan = get_executed_plan(reports.fraud_by_product(spark, scale_dir("sf0.001")))
    assert (
        "ReadSchema: struct<transactionid:bigint,isfraud:int,productcd:string>" in plan
    )
    assert "ReadSchema: struct<transactionid:bigint>" in plan
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Broadcast" not in plan


def test_rejects_tables_with_overlapping_non_key_columns(spark):
    df = create_df(spark, "transactionid bigint, amount double", [])
    with pytest.raises(ValueError, match="amount"):
        Payments(df, df)


def test_non_null_ratios_are_rounded_half_up_before_comparison(spark):
    non_null_counts = (145, 944, 945, 994, 995)
    profile = profile_completeness(
        spark.range(1000).selectExpr(
            *(f"if(id < {n}, 1, NULL) AS `has.{n}`" for n in non_null_counts)
        )
    )
    assert_rows(
        profile.select(non_null_ratio()), [(0.15,), (0.94,), (0.95,), (0.99,), (1.0,)]
    )
    assert select_dense_columns(profile).columns == ("has.945", "has.994", "has.995")
    assert select_dense_columns(profile, digits=None).columns == ("has.994", "has.995")
    assert_rows(complete_columns(profile), [("has.995", 5)])


def test_nan_counts_as_non_null_but_row_is_dropped(spark):
    df = create_df(
        spark,
        "x double, text string",
        [(1.0, "NaN"), (2.0, ""), (float("nan"), "a"), (None, "a")],
    )
    assert_rows(
        profile_completeness(df).select("column_name", "not_null_count"),
        [("x", 3), ("text", 4)],
    )
    assert_rows(drop_incomplete_rows(df), [(1.0, "NaN"), (2.0, "")])


def test_filters_nulls_in_many_cast_columns_before_join(spark):
    raw_df = create_df(
        spark,
        ", ".join(f"c{n} string" for n in range(80)),
        [["1"] * 80, ["2"] * 79 + [None]],
    ).repartition(2)
    typed_df = raw_df.selectExpr(
        "bigint(c0) AS transactionid", *(f"double(c{n}) AS c{n}" for n in range(1, 80))
    )
    payments = Payments(typed_df, spark.range(3).toDF("transactionid")).without_gaps()
    assert [row.transactionid for row in payments.rows().collect()] == [1]


def test_saved_column_selection_applies_to_unlabelled_rows(
    spark, awkward_dir, tmp_path
):
    cleaning.prune_sparse_columns(spark, awkward_dir, str(tmp_path))
    unlabelled = cleaning.join_identity(spark, awkward_dir).drop("isfraud")
    pruned = ColumnSelection.load(spark, f"{tmp_path}/column_choice").apply(
        unlabelled, optional=["isfraud"]
    )
    assert pruned.columns == list(
        expected_clean_table(awkward_dir).columns.drop("isfraud")
    )


def test_selects_categorical_columns_from_clean_table(spark, awkward_dir):
    expected = (
        expected_clean_table(awkward_dir)
        .set_index("transactionid")
        .select_dtypes(exclude="number")
    )
    assert_rows(cleaning.select_categorical(spark, awkward_dir), expected.itertuples())


def test_class_balance_avoids_sort_aggregate(spark):
    assert "SortAggregate" not in get_executed_plan(
        reports.class_balance(spark, scale_dir("sf0.001"))
    )


@pytest.mark.parametrize("job", [encoding.build_design_matrix, training.fit_logistic])
def test_ml_jobs_scan_each_source_twice(spark, awkward_dir, configure, job):
    configure("spark.sql.maxMetadataStringLength", "1000")
    with recorded_plans(spark) as plans:
        job(spark, awkward_dir).collect()
    for table in ("train_transaction", "train_identity"):
        assert sum(f"{table}.parquet" in plan for plan in plans) == 2


def test_saved_column_selection_overrides_profiling(spark, awkward_dir, tmp_path):
    ColumnSelection(("transactionid", "isfraud", "c2", "c3")).save(spark, str(tmp_path))
    matrix = encoding.build_design_matrix(
        spark, awkward_dir, column_choice=str(tmp_path)
    )
    assert_rows(matrix.select("width").distinct(), [(2,)])


def test_unmatched_identities_do_not_affect_decision_tree(spark, tmp_path):
    data_dir = scale_dir("sf0.1")
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("train_transaction", "train_identity")
    }
    unmatched_identities = (
        tables["train_identity"]
        .take([0] * 65)
        .set_column(0, "transactionid", pa.array([-1] * 65))
    )
    write_tables(tmp_path, tables)
    augmented_dir = write_tables(
        tmp_path, {"train_identity": unmatched_identities}, "part-1"
    )
    expected, actual = (
        training.fit_decision_tree(spark, input_dir).toArrow()
        for input_dir in (data_dir, augmented_dir)
    )
    assert expected.sort_by("transactionid").equals(actual.sort_by("transactionid"))


def test_high_cardinality_is_reported_at_32_levels_and_dropped_at_33(spark, tmp_path):
    keys = {"transactionid": range(66)}
    levels = {
        f"has{count}": [str(key % count) for key in range(66)] for count in (31, 32, 33)
    }
    tables = {
        "train_transaction": pa.table(keys | {"isfraud": [0] * 66}),
        "train_identity": pa.table(keys | levels),
    }
    data_dir = write_tables(tmp_path / "in", tables)
    assert_rows(
        profiling.high_cardinality_columns(spark, data_dir),
        [("has32", 32), ("has33", 33)],
    )
    cleaning.drop_high_cardinality(spark, data_dir, str(tmp_path))
    output_df = read_table(spark, f"{tmp_path}/clean")
    assert (output_df.count(), output_df.columns) == (
        66,
        ["transactionid", "isfraud", "has31", "has32"],
    )


def test_cleaning_loss_matches_hand_computed_values(spark):
    rows = zip(range(10), [1] * 3 + [0] * 7, [None, float("nan"), *[1.0] * 8])
    transactions = create_df(
        spark, "transactionid int, isfraud int, amount double", rows
    )
    devices = [(key, None if key in (0, 2, 3) else "phone") for key in range(10)]
    payments = Payments(
        transactions, create_df(spark, "transactionid int, device string", devices)
    )
    expected_retained = [(70, 4, 6, 0), (71, 3, 8, 1), (90, 3, 8, 1), (91, 2, 10, 3)]
    assert_rows(
        sweep_completeness_thresholds(payments, [70, 71, 90, 91]), expected_retained
    )
    expected_dropped = [
        ("transactionid", 0, 0, 0),
        ("isfraud", 0, 0, 0),
        ("amount", 2, 1, 1),
        ("device", 3, 2, 1),
    ]
    assert_rows(dropped_rows_by_column(payments), expected_dropped)
    retention = (
        retention_by_stage(payments, "isfraud").filter("stage = 'clean'").drop("stage")
    )
    assert_rows(retention, [(1, 0, 0, None, 0.0), (0, 6, 0, 0.0, 6 / 7)])
