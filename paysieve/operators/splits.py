"""Deterministic pseudo-random assignment of rows to training and holdout splits and to cross-validation folds.

Assignment is based on a hash of the row's key. It needs no shuffle, keeps all duplicates of a payment together, and
is unaffected by input order, partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.layout import KEY
from paysieve.sources.workspace import checkpoint_dataframe

SEED = 11
TRAIN_FRACTION = 0.7
FOLDS = 4

SPLIT = "side"
TRAIN = "train"
HOLDOUT = "holdout"
FOLD = "fold"


def _uniform_hash(key: str, seed: int, salt: str) -> Column:
    """Hash the key uniformly into [0, 1). The key is cast to a string so that its integer width has no effect."""
    key_hash = F.xxhash64(F.lit(seed), F.lit(salt), F.col(key).cast("string"))
    return F.shiftrightunsigned(key_hash, 11) / 2.0**53


def is_training(
    key: str = KEY, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that is true for approximately ``train_fraction`` of the keys."""
    return _uniform_hash(key, seed, SPLIT) < train_fraction


def side(
    key: str = KEY, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Return each row's split: ``train`` or ``holdout``."""
    return (
        F.when(is_training(key, train_fraction, seed), TRAIN)
        .otherwise(HOLDOUT)
        .alias(SPLIT)
    )


def split(
    df: DataFrame,
    key: str | None = KEY,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and holdout sets.

    Without a key, rows are assigned individually by ``randomSplit``. That depends on partitioning, so the input is
    checkpointed first to guarantee that the two sets never overlap.
    """
    if key is None:
        train_df, holdout_df = checkpoint_dataframe(df).randomSplit(
            [train_fraction, 1.0 - train_fraction], seed
        )
        return train_df, holdout_df
    train_condition = is_training(key, train_fraction, seed)
    return df.filter(train_condition), df.filter(~train_condition)


def fold(key: str = KEY, num_folds: int = FOLDS, seed: int = SEED) -> Column:
    """Assign a fold from 0 to ``num_folds - 1`` uniformly, independently of the train/holdout split."""
    return F.floor(_uniform_hash(key, seed, FOLD) * num_folds).cast("int").alias(FOLD)
