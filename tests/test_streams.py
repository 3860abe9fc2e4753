"""Test that streaming jobs produce the same tables regardless of input batching or restarts."""

import os
import time
from collections.abc import Iterable
from pathlib import Path

import pytest

from paysieve.models.fraud_model import FraudModel
from paysieve.plans import streams, streams_sql
from paysieve.sources import outputs
from paysieve.sources.csv_files import stream_with_schema
from paysieve.sources.inputs import read_input, stream_input
from paysieve.sources.outputs import read_table
from paysieve.sources.versions import current_version
from paysieve.streaming import pairing
from paysieve.streaming.alerts import emit_alerts, summarise_alerts
from paysieve.streaming.key_ranges import KeyRanges
from paysieve.streaming.sinks import append_stream
from paysieve.streaming.verdicts import score_payments
from tests.awkward_tables import build_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    expected_merged_table,
)

REFERENCE_SQL_BY_STREAM = {
    streams.stream_csv_ingest: streams_sql.TOTALS_BY_FILE,
    streams.stream_join_identity: streams_sql.DISTINCT_MERGED_PAYMENTS,
    streams.stream_daily_fraud_by_product: streams_sql.DAILY_FRAUD,
    streams.stream_completeness_profile: streams_sql.TRANSACTION_COMPLETENESS,
    streams.stream_daily_confusion: streams_sql.DAILY_CONFUSION,
    streams.stream_card_alerts: streams_sql.ALERTS_BY_CARD,
}


def write_input_batch(input_dir: Path, batch_id: int) -> str:
    """Write half of each table as batch 0 or 1. Duplicates, join matches and a CSV file's lines span both batches.

    Files in the second batch are backdated by a year to simulate moved or backfilled input.
    """
    tables = {
        name: table.take(list(range(batch_id, table.num_rows, 2)))
        for name, table in build_edge_case_tables().items()
    }
    write_tables(input_dir, tables, f"part-{batch_id}")
    backdate_files(input_dir.glob("*/part-1.parquet"))
    return str(input_dir)


def backdate_files(files: Iterable[Path]) -> None:
    one_year_ago = time.time() - 365 * 86_400
    for file in files:
        os.utime(file, (one_year_ago, one_year_ago))


def simulate_crash_before_first_commit(output_dir: Path) -> None:
    """Delete the first batch's commit files to force a replay, as if the query crashed between write and commit."""
    commits = [
        *output_dir.glob("*_progress/commits/0"),
        *output_dir.glob("*_progress/commits/.0.crc"),
    ]
    assert commits
    for commit in commits:
        commit.unlink()


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_STREAM)
def test_stream_matches_reference_sql_after_replay_and_late_data(spark, tmp_path, job):
    job(spark, write_input_batch(tmp_path / "in", 0), str(tmp_path / "out"))
    simulate_crash_before_first_commit(tmp_path / "out")
    data_dir = write_input_batch(tmp_path / "in", 1)
    assert_matches_sql(
        job(spark, data_dir, str(tmp_path / "out")).toArrow(),
        data_dir,
        REFERENCE_SQL_BY_STREAM[job],
    )


def test_active_alert_queries_process_new_files(spark, tmp_path):
    data_dir = write_input_batch(tmp_path / "in", 0)
    alerts = f"{tmp_path}/alerts"
    summary = f"{tmp_path}/summary"
    queries = [
        emit_alerts(
            stream_input(spark, data_dir, "model_scores"),
            alerts,
            every="100 milliseconds",
        ),
        summarise_alerts(spark, alerts, summary, every="100 milliseconds"),
    ]
    try:
        queries[0].processAllAvailable()
        # Stage the second file and hard-link it in so that a running query never reads a partially written file.
        write_input_batch(tmp_path / "staged", 1)
        second_file = "model_scores.parquet/part-1.parquet"
        (tmp_path / "in" / second_file).hardlink_to(tmp_path / "staged" / second_file)
        for query in queries:
            # Wait twice: the first call can return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_matches_sql(
        read_table(spark, summary).toArrow(), data_dir, streams_sql.ALERTS_BY_CARD
    )


def test_merged_table_has_every_column(spark, awkward_dir, tmp_path):
    streams.stream_join_identity(spark, awkward_dir, str(tmp_path))
    assert (
        read_table(spark, f"{tmp_path}/merged").columns
        == expected_merged_table(awkward_dir).column_names
    )


def test_scoring_resumes_with_same_model_without_duplicate_predictions(spark, tmp_path):
    tables = build_edge_case_tables()
    output_dir = tmp_path / "out"
    transactions = tables.pop("test_transaction")
    data_dir = write_tables(
        tmp_path / "in", {**tables, "test_transaction": transactions.slice(0, 40)}
    )
    streams.stream_score_payments(spark, data_dir, str(output_dir))
    model_version = current_version(spark, f"{output_dir}/model")

    simulate_crash_before_first_commit(output_dir)
    write_tables(
        tmp_path / "in", {"test_transaction": transactions.slice(40)}, "part-1"
    )
    backdate_files(tmp_path.glob("in/*/part-1.parquet"))
    streamed_rows = streams.stream_score_payments(
        spark, data_dir, str(output_dir)
    ).collect()
    assert current_version(spark, f"{output_dir}/model") == model_version
    assert {row.status for row in streamed_rows} == {
        "scored",
        "incomplete",
        "no_identity",
    }
    assert sorted(row.transactionid for row in streamed_rows) == sorted(
        set(transactions["transactionid"].to_pylist())
    )
    batch_inputs = [
        read_input(spark, data_dir, name)
        for name in ("test_transaction", "test_identity")
    ]
    assert_rows(
        score_payments(FraudModel.load(spark, f"{output_dir}/model"), *batch_inputs),
        streamed_rows,
    )


def test_backdated_csv_file_is_ingested(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for file_no in (1, 2):
        (tmp_path / f"inbox/{file_no}.csv").write_text(f"a\n{file_no}\n")
        backdate_files(tmp_path.glob("inbox/2.csv"))
        records_df = stream_with_schema(
            spark, f"{tmp_path}/inbox", create_df(spark, "a int", []).schema
        )
        append_stream(records_df, f"{tmp_path}/records").awaitTermination()
    assert_rows(spark.read.parquet(f"{tmp_path}/records").select("a"), [(1,), (2,)])


@pytest.mark.parametrize(
    "job", [streams.stream_join_identity, streams.stream_card_alerts]
)
def test_missing_checkpoint_metadata_raises(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    for metadata_file in tmp_path.glob("*_progress/metadata"):
        metadata_file.unlink()
    with pytest.raises(RuntimeError, match="not the progress"):
        job(spark, awkward_dir, str(tmp_path))


def test_model_is_fitted_when_training_data_arrives(spark, tmp_path):
    tables = build_edge_case_tables()
    output_dir = str(tmp_path / "out")
    late = {
        "train_identity": tables["train_identity"],
        "test_transaction": tables["test_transaction"].slice(5),
    }
    initial = {
        "train_identity": tables["train_identity"].slice(0, 0),
        "test_transaction": tables["test_transaction"][:5],
    }
    initial_rows = streams.stream_score_payments(
        spark, write_tables(tmp_path / "in", tables | initial), output_dir
    ).collect()
    assert not FraudModel.is_fitted_in(spark, f"{output_dir}/model")
    all_rows = streams.stream_score_payments(
        spark, write_tables(tmp_path / "in", late, "part-1"), output_dir
    ).collect()
    new_scores = [
        row.probability
        for row in set(all_rows) - set(initial_rows)
        if row.status == "scored"
    ]
    assert len(set(new_scores)) > 10 and min(new_scores) > 0


def test_merge_reads_only_affected_key_ranges_and_evicts_matched_rows(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.shuffle.partitions", "1")
    schema = "transactionid bigint, transaction struct<amount: int>, identity struct<device: int>"
    merged_dir = f"{tmp_path}/merged"
    pending_dir = f"{tmp_path}/waiting"
    files_read = []
    outputs.create_table(
        spark,
        merged_dir,
        create_df(spark, "transactionid bigint, amount int, device int", []).schema,
    )
    outputs.create_table(spark, pending_dir, create_df(spark, schema, []).schema)

    def read_table_spy(*args):
        df = read_table(*args)
        files_read.extend(df.inputFiles())
        return df

    monkeypatch.setattr(pairing, "read_table", read_table_spy)
    seen_payment_keys, seen_identity_keys = set(), set()
    for batch_id in range(50):
        payment_keys, identity_keys = {
            3 * batch_id,
            3 * batch_id + 1,
            3 * batch_id + 2,
        }, {3 * batch_id, batch_id // 2}
        rows = [(key, (key,), None) for key in payment_keys] + [
            (key, None, (-key,)) for key in identity_keys
        ]
        files_read.clear()
        pairing.merge_arrivals(
            create_df(spark, schema, rows),
            batch_id,
            merged_dir,
            pending_dir,
            KeyRanges("transactionid", 30),
        )
        affected_partitions = {
            f"key_range={key // 30}" for key in payment_keys | identity_keys
        }
        assert {file.split("/")[-2] for file in files_read} <= affected_partitions
        assert len(files_read) <= len(affected_partitions) * (
            outputs.MAX_RANGE_VERSIONS + 1
        )
        seen_payment_keys, seen_identity_keys = (
            seen_payment_keys | payment_keys,
            seen_identity_keys | identity_keys,
        )
    assert_rows(
        read_table(spark, merged_dir),
        [(key, key, -key) for key in seen_payment_keys & seen_identity_keys],
    )
    assert_rows(
        read_table(spark, pending_dir).select("transactionid"),
        zip(seen_payment_keys ^ seen_identity_keys),
    )


def test_key_range_filter_skips_rows_between_affected_ranges(spark):
    ranges = KeyRanges("id", 10)
    keys = [3, 5, 41, 990, 999]
    affected_ranges = ranges.touched_by(
        create_df(spark, "id bigint", zip([*keys, None]))
    )
    assert_rows(
        spark.range(2000).filter(ranges.near(affected_ranges)),
        zip([3, 4, 5, 41, *range(990, 1000)]),
    )
