"""Streaming sinks with exactly-once semantics across restarts and failures."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paysieve.sources import filesystem
from paysieve.sources.outputs import create_table, upsert_table

# Keep state that grows with payments or cards on disk. Changelog checkpointing uploads only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block. Existing session settings take precedence."""
    missing_config = {
        name: value
        for name, value in _STATE_STORE_CONFIG.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_config.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_config:
            spark.conf.unset(name)


def get_checkpoint_location(table: str) -> str:
    """Return the checkpoint location (offsets and state) for the query that writes ``table``."""
    return f"{table}_progress"


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, table: str, every: str | None
) -> StreamingQuery:
    """Start the query with trigger interval ``every``, such as "1 minute", or with ``availableNow`` if it is unset.

    The query ID is stored with the table, and any other query is rejected: its batch IDs would restart at 0, so its
    batches would be mistaken for replays and dropped.
    """
    checkpoint_dir = get_checkpoint_location(table)
    query_id_path = f"{table}/_stream.json"
    stored_query_id = _read_query_id(spark, query_id_path)
    if stored_query_id and stored_query_id != _read_query_id(
        spark, f"{checkpoint_dir}/metadata"
    ):
        raise RuntimeError(
            f"{checkpoint_dir} is not the progress of the stream that wrote {table}. Use a new folder."
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    if not stored_query_id:
        filesystem.write_json(spark, query_id_path, {"id": query.id})
    return query


def _read_query_id(spark: SparkSession, path: str) -> str | None:
    return (
        filesystem.read_json(spark, path)["id"]
        if filesystem.exists(spark, path)
        else None
    )


def append_stream(
    df: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Append the stream to a plain Parquet directory."""
    return _start_query(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", table),
        table,
        every,
    )


def upsert_stream(
    agg_df: DataFrame, table: str, keys: Sequence[str], every: str | None = None
) -> StreamingQuery:
    """Upsert the aggregates updated by each micro-batch. Rows hold cumulative totals, so replays are idempotent."""
    create_table(agg_df.sparkSession, table, agg_df.schema)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: upsert_table(batch_df, table, keys)
    )
    return _start_query(agg_df.sparkSession, writer, table, every)


def process_batches(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. It must write to ``table`` idempotently."""
    return _start_query(
        df.sparkSession, df.writeStream.foreachBatch(process_batch), table, every
    )
