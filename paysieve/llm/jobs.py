"""Jobs that run each corpus operator on the full ``documents`` table of a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import (
    backoff,
    decontamination,
    licenses,
    packing,
    quality_rules,
    simhash,
    substrings,
    token_files,
)
from paysieve.llm.batches import select_id_and_text
from paysieve.llm.quality_classifier import THRESHOLD, QualityClassifier
from paysieve.llm.token_counts import WholeTokens, count_tokens
from paysieve.llm.tokenizing import TokenEncoder, tokenizer_file
from paysieve.sources.inputs import read_input
from paysieve.sources.workspace import resolve_output_dir

CONTEXT_TOKENS = 4096

# Tokenizer file and end-of-document token id for each job.
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
EXPORT_TOKENIZER = "word_bpe_49k.json"
EXPORT_END_ID = 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` passage, to keep evaluation data from leaking into training."""
    return decontamination.flag_contaminated(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents, to rank text by likelihood."""
    return backoff.backoff_scores(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words that appear in an earlier document, and hash the remaining words."""
    deduplicated = substrings.strip_duplicate_spans(
        select_id_and_text(_read_documents(spark, data_dir))
    )
    # The pattern skips single spaces, which avoids nearly all replacements.
    digest = F.sha2(F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " ")), 256)
    return deduplicated.select(
        "document.doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on ``labels.quality``, and flag the holdout rows."""
    docs = _read_documents(spark, data_dir)
    score = fit_quality_classifier(docs, data_dir).score()
    scored = select_id_and_text(docs).select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply unsupervised quality rules to each document, based on length, repetition and per-language perplexity."""
    return quality_rules.apply_quality_rules(_read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document, and flag documents that exceed the model's context length."""
    whole_tokens = WholeTokens.prove(tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(_read_documents(spark, data_dir), whole_tokens)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_whole")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in packed training sequences of 1,024 tokens."""
    return packing_plan(_read_documents(spark, data_dir), tokenizer_dir)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by its declared license family, to determine what can be used for training."""
    return licenses.scan_licenses(
        _read_documents(spark, data_dir), licenses.LicenseClassifier.fit(spark)
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to binary token files, then read them back and return each document's offset and checksum."""
    export_dir = resolve_output_dir(spark, "export_token_ids", output_dir)
    encoder = TokenEncoder.from_file(
        tokenizer_file(EXPORT_TOKENIZER, tokenizer_dir), EXPORT_END_ID
    )
    token_files.write_token_files(_read_documents(spark, data_dir), encoder, export_dir)
    exported = token_files.read_token_files(spark, export_dir)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labels in ``data_dir``, excluding the 25% holdout set."""
    return QualityClassifier.fit(
        docs, read_input(docs.sparkSession, data_dir, "labels").filter(~_is_holdout())
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign document pieces to sequences, keeping a checksum of each piece instead of its token ids."""
    pieces = _tokenize_pieces(docs, tokenizer_dir)
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    )


def training_sequences(
    plan: DataFrame, docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble a ``packing_plan`` into one row of token ids per sequence, padded with the end-of-document id.

    The job fails if a planned piece is missing from ``docs``, for example because the text or tokenizer has changed.
    """
    keys = ["doc_id", "start", "ids_crc32"]
    joined = plan.join(
        _tokenize_pieces(docs, tokenizer_dir).select(*keys, "ids").dropDuplicates(keys),
        keys,
        "left",
    )
    missing_error = F.raise_error(
        F.format_string("Document %d no longer holds its planned piece.", "doc_id")
    )
    return packing.assemble_sequences(
        joined.withColumn("ids", F.coalesce("ids", missing_error)), PACKING_END_ID
    )


def _tokenize_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    encoder = TokenEncoder.from_file(
        tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    return packing.tokenize_and_split(docs, encoder).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
