"""Report fraud counts and rates by product, card, category and pipeline stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.layout import CARD, CARD_COMPANY, CORE_COLUMNS, PRODUCT
from paysieve.operators import fraud_counts
from paysieve.operators.cleaning import select_dense_columns, retention_by_stage
from paysieve.operators.completeness import profile_completeness
from paysieve.plans.stages import get_categorical_counts, merged_payments


def _count_fraud_by(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return fraud_counts.groups_with_fraud(
        merged_payments(spark, data_dir).with_columns([column]).counted(), column
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of fraudulent and legitimate payments in the merged table."""
    return fraud_counts.class_balance(
        merged_payments(spark, data_dir).with_columns([]).counted()
    )


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fraudulent merged payments with card and device details for investigation."""
    columns = [*CORE_COLUMNS, CARD, CARD_COMPANY, "devicetype", "deviceinfo"]
    return fraud_counts.filter_fraud_rows(
        merged_payments(spark, data_dir).with_columns(columns).rows()
    )


def fraud_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent and total merged payments per product category, excluding categories with no fraud."""
    return _count_fraud_by(spark, data_dir, PRODUCT)


def fraud_by_card_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent and total merged payments per non-null card company, excluding companies with no fraud."""
    return _count_fraud_by(spark, data_dir, CARD_COMPANY)


def fraud_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent and total merged payments per card, excluding cards with no fraud."""
    return _count_fraud_by(spark, data_dir, CARD)


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and share of total fraud for each level of each categorical column."""
    return fraud_counts.fraud_rates(
        *get_categorical_counts(merged_payments(spark, data_dir))
    )


def fraud_retention_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment retention and fraud rate per product, before and after the identity join and cleaning."""
    payments = merged_payments(spark, data_dir)
    return retention_by_stage(
        payments.with_columns(
            select_dense_columns(profile_completeness(payments)).columns
        ),
        by=PRODUCT,
    )
