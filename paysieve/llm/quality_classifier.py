"""A logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Features are the unigrams and bigrams of both words and word shapes, hashed into a single feature space. A word shape
encodes the character classes at the start and end of a word, and whether it repeats the previous word. Shapes
generalize to words that are not in the training data.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm.arrays import combine_hashes, lengths_to_offsets, rows_of
from paysieve.llm.batches import (
    Columns,
    select_id_and_text,
    drop_null_doc_ids,
    map_partitions,
    ship_package_to_executors,
    text_batches,
    text_slices,
)
from paysieve.llm.words import Spans, split_words
from paysieve.sources.outputs import read_table, write_table
from paysieve.sources.workspace import checkpoint_dataframe

THRESHOLD = 0.7

# Minimum rows per training partition. Capping the partition count bounds the state collected on the driver.
MIN_ROWS_PER_TRAINER = 1_000
MAX_TRAINERS = 12


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_rows`` labeled documents are used, sampled by a hash of their ids."""

    max_rows: int = 50_000
    feature_bits: int = 18
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums ``z`` and the sums of squared gradients ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A text quality classifier with one weight per hashed feature. The first weight is the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        training: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on the 0/1 column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

        Each epoch trains the partitions independently and averages their states. Rows are partitioned and sorted by
        hash, so the model does not depend on input partitioning or retries. Documents are deduplicated by id, keeping
        the text that sorts last. Null labels are ignored and conflicting labels are averaged. With no labels, every
        score is 0.5.
        """
        valid_labels = labels.filter(F.col(label).isin(0, 1)).select(
            "doc_id", F.col(label).alias("label")
        )
        valid_labels = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
        texts = select_id_and_text(docs)
        id_hash = F.xxhash64("doc_id")
        sample = _sample_by_hash(
            valid_labels.join(texts.select("doc_id").distinct(), "doc_id"),
            id_hash,
            training.max_rows,
        )
        n_trainers = max(1, min(MAX_TRAINERS, sample.count() // MIN_ROWS_PER_TRAINER))
        examples = checkpoint_dataframe(
            texts.join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .repartitionById(n_trainers, F.pmod(id_hash, F.lit(n_trainers)).cast("int"))
            .sortWithinPartitions(id_hash, "text")
        )
        state = np.zeros((2, 2**training.feature_bits), np.float32)
        for _ in range(training.epochs):
            states = map_partitions(
                examples, partial(_train, training, state), "state binary"
            ).collect()
            state = np.mean(
                [np.frombuffer(row.state, np.float32) for row in states] or [state],
                axis=0,
            ).reshape(2, -1)
        return cls(training.weights(*state))

    def score(self, column: str = "text") -> Column:
        """Return the probability of label 1, the sigmoid of a sparse dot product. It depends only on the text."""
        ship_package_to_executors(SparkSession.active())
        weights = self.weights

        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [_score_texts(weights, texts[part]) for part in text_slices(texts)]
                )
            )

        return F.arrow_udf(quality_score, "double")(F.col(column).cast("string"))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to documents scoring at least ``threshold``. The score filter is skipped if all weights are zero."""
        return (
            drop_null_doc_ids(docs).filter(self.score() >= threshold)
            if self.weights.any()
            else drop_null_doc_ids(docs)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the weights as a table."""
        write_table(
            spark.createDataFrame(pa.table({"weights": [self.weights]})), folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityClassifier:
        """Read a saved classifier."""
        return cls(read_table(spark, folder).toArrow()["weights"][0].values.to_numpy())


def _sample_by_hash(rows: DataFrame, order: Column, count: int) -> DataFrame:
    """Return the ``count`` rows with the lowest hashes. A prefilter sends about twice that many to the top-k task."""
    rows = checkpoint_dataframe(rows)
    fraction = (2 * count + 100) / max(rows.count(), 1)
    return checkpoint_dataframe(
        rows.filter(order / 2.0**64 + 0.5 <= fraction).orderBy(order).limit(count)
    )


def _character_classes() -> np.ndarray:
    """Map lowercase letters, uppercase letters and digits to one byte per class. Non-ASCII bytes count as lowercase."""
    classes = np.arange(256)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[128:] = ord("a")
    return classes


_CHARACTER_CLASSES = _character_classes()


def _hash_word_shapes(words: Spans, is_repeat: np.ndarray) -> np.ndarray:
    positions = (words.starts, np.maximum(words.ends - 2, words.starts), words.ends - 1)
    return combine_hashes(
        sum(
            _CHARACTER_CLASSES.take(words.data[pos]) << 8 * i
            for i, pos in enumerate(positions)
        ),
        is_repeat,
    )


def _extract_features(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format (rows, features, values), sorted by row.

    Each value is the square root of the feature's relative frequency in its text, so all texts have the same norm.
    Feature 0 is the intercept and is always 1.
    """
    words = split_words(texts)
    n_words, rows = np.diff(words.offsets), rows_of(words.offsets)

    def lag(hashes: np.ndarray) -> np.ndarray:
        shifted = np.roll(hashes, 1)
        shifted[words.offsets[:-1][n_words > 0]] = 0
        return shifted

    shapes = _hash_word_shapes(words, words.hashes == lag(words.hashes))
    ngrams = [
        words.hashes,
        combine_hashes(lag(words.hashes), words.hashes),
        shapes,
        combine_hashes(lag(shapes), shapes),
    ]
    flat_indices = [
        rows << bits | np.maximum(hashes & (2**bits - 1), 1) for hashes in ngrams
    ]
    flat_indices, counts = np.unique(
        np.concatenate([np.arange(len(texts)) << bits, *flat_indices]),
        return_counts=True,
    )
    rows, features = flat_indices >> bits, flat_indices & (2**bits - 1)
    values = np.sqrt(counts / np.maximum(len(ngrams) * n_words, 1)[rows])
    values[features == 0] = 1
    return rows, features, values


def _score_texts(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    rows, features, values = _extract_features(texts, len(weights).bit_length() - 1)
    return (1 + np.tanh(np.bincount(rows, weights[features] * values) / 2)) / 2


def _train(
    training: TrainingConfig, state: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    z, n = state = state.astype(float)
    for batch in text_batches(batches):
        rows, features, values = _extract_features(batch["text"], training.feature_bits)
        for label, (start, end) in zip(
            batch["label"].to_pylist(), pairwise(lengths_to_offsets(np.bincount(rows)))
        ):
            active_features = features[start:end]
            x = values[start:end]
            old_n = n[active_features]
            weights = training.weights(z[active_features], old_n)
            gradient = ((1 + math.tanh((weights * x).sum() / 2)) / 2 - label) * x
            n[active_features] = new_n = old_n + gradient**2
            z[active_features] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / training.alpha * weights
            )
    yield [[state.astype(np.float32).tobytes()]]
