"""Summary statistics, checked against exact arithmetic."""

import statistics

import pytest

from paysieve.operators.describe import describe_numbers, describe_text
from tests.support import assert_rows, create_df


def test_stddev_is_numerically_stable_for_large_weighted_values(spark):
    offsets = {"small": 0, "ids": 5_010_000_000, "negative": -(2**32) - 2**21 - 500}
    rows = [
        (*(offset + 3.25 * step for offset in offsets.values()), 1 + step % 3)
        for step in range(300)
    ]
    df = create_df(
        spark, "small double, ids double, negative double, _copies bigint", rows
    )
    stats_by_column = {
        row.column_name: row for row in describe_numbers(df, list(offsets)).collect()
    }
    for column_index, name in enumerate(offsets):
        values = [row[column_index] for row in rows for _ in range(row[-1])]
        expected = (
            len(values),
            statistics.mean(values),
            statistics.stdev(values),
            min(values),
            max(values),
        )
        assert stats_by_column[name][1:] == pytest.approx(expected, rel=1e-11)


def test_describe_text_averages_only_finite_numeric_strings(spark):
    df = create_df(
        spark, "code string", zip(["a", "002", " 4e0 ", "1e999", "NaN", "3d", "", None])
    )
    assert_rows(describe_text(df, ["code"]), [("code", 7, 3.0, 2**0.5, "", "a")])
