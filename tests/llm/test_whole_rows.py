"""A hot key covering a third of a table is spread across partitions without changing join results."""

import pytest
from pyspark.sql import functions as F

from paysieve.llm.whole_rows import (
    TEXT_KEY,
    skew_join,
    key_by_text,
    deduplicate_by_text_key,
)
from tests.support import assert_rows, get_executed_plan, create_df


@pytest.fixture
def crowded(spark, configure, many_tasks):
    """Build skewed data: id 0 repeats one text 1,000 times, id 1 has 1,000 distinct texts, and 1,000 ids occur once."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids_df = spark.range(3000, numPartitions=16)
    return key_by_text(
        ids_df.selectExpr(
            "if(id % 3 < 2, id % 3, id) AS doc_id",
            "string(if(id % 3 = 0, 0, id)) AS text",
        )
    )


@pytest.mark.parametrize(
    ("on", "how"), [(TEXT_KEY, "left"), (["doc_id"], "left"), (["doc_id"], "left_anti")]
)
def test_skew_join_matches_regular_join(crowded, on, how):
    right_df = (
        crowded.where("doc_id % 2 = 0")
        .select(*on)
        .distinct()
        .withColumn("finding", F.col("doc_id") + 1)
    )
    assert_rows(
        skew_join(crowded, right_df, on, how),
        crowded.join(right_df, list(on), how).collect(),
    )


def test_skew_join_spreads_unmatched_hot_key_across_partitions(crowded):
    joined_df = skew_join(
        crowded,
        crowded.where("doc_id > 0").select(*TEXT_KEY, F.lit(1)),
        TEXT_KEY,
        "left",
    )
    partition_assignments = joined_df.select(
        "doc_id", F.spark_partition_id().alias("task")
    ).toPandas()
    assert len(partition_assignments) == 3000
    assert partition_assignments.query("doc_id == 0").task.value_counts().max() <= 500


def test_duplicates_are_dropped_before_the_only_shuffle(crowded):
    deduplicated_df = deduplicate_by_text_key(crowded)
    _, pre_shuffle_plan = get_executed_plan(deduplicated_df).split(
        "Exchange hashpartitioning"
    )
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert deduplicated_df.count() == 2001


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    rows = [
        (1, "x", {"k": "b"}),
        (1, "x", {"k": "a"}),
        (1, "y", None),
        (2, None, None),
        (2, "", None),
        (None, "z", {}),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id int, text string, tags map<string, string>"
    )
    deduplicated_df = (
        deduplicate_by_text_key(key_by_text(docs))
        .select("document.*")
        .select("doc_id", "text", "tags.k")
    )
    assert_rows(deduplicated_df, [(1, "x", "a"), (1, "y", None), (2, "", None)])


def test_empty_tables(spark):
    empty_df = key_by_text(create_df(spark, "doc_id long, text string", []))
    assert_rows(
        skew_join(
            deduplicate_by_text_key(empty_df),
            empty_df.select(*TEXT_KEY),
            TEXT_KEY,
            "left",
        ),
        [],
    )
