"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing ``documents``, ``labels`` and ``benchmark``. Each stage writes Parquet that the
next stage reads, so losing an executor recomputes at most part of one stage. All stages except the last preserve their
input columns. Rows with a null ``doc_id`` are dropped, null text is treated as empty, and empty input gives empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import decontamination, jobs, simhash, substrings
from paysieve.session import build_session
from paysieve.sources.inputs import read_input
from paysieve.sources.outputs import read_table, write_table
from paysieve.sources.versions import has_finished_version
from paysieve.sources.workspace import resolve_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality classifier score below 0.7. Keep all documents if there are no labels."""
    return jobs.fit_quality_classifier(docs, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, recompute ``n_chars``, and drop documents that lose every word."""
    deduped_df = substrings.deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_input(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign their chunks to sequences of 1,024 tokens."""
    return jobs.packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Reuse the same ``output_dir`` to resume after the last completed stage."""
    base_dir = resolve_output_dir(spark, "corpus_pipeline", output_dir)
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{base_dir}/{name}"
        docs = (
            read_table(spark, path)
            if has_finished_version(spark, path)
            else write_table(stage(spark, docs, sf_dir), path)
        )
    return docs


def write_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Build token ID sequences from a completed run's packing plan and write them to the ``sequences`` table."""
    docs, plan = (read_table(spark, f"{output_dir}/{name}") for name, _ in STAGES[-2:])
    return write_table(jobs.training_sequences(plan, docs), f"{output_dir}/sequences")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    session = build_session()
    run(session, arguments.tables, arguments.output)
    write_sequences(session, arguments.output).show()
