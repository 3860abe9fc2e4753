"""Encode numeric and categorical columns as feature vectors for classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import literal_array, quoted
from paysieve.functions.copies import count_rows
from paysieve.functions.long_form import (
    COLUMN_NAME,
    COLUMN_NO,
    VALUE,
    melt,
    join_column_names,
)
from paysieve.functions.vectors import one_hot_index, vector_size
from paysieve.operators.levels import LEVEL
from paysieve.operators.selection import Features
from paysieve.operators.vocabulary import LEVEL_INDEX, Vocabulary, index_column
from paysieve.sources import filesystem
from paysieve.sources.versions import current_version, new_version

FEATURES = "features"

# Up to this vector size, dense vectors are faster to build and read than sparse vectors.
MAX_DENSE_SLOTS = 1024

_ONE_HOT_ENTRY_TYPE = f"struct<{COLUMN_NAME} string, {LEVEL} string, {LEVEL_INDEX} int, width int, hot_slot int>"


def vector_column(name: str) -> str:
    """Return the name of the one-hot vector column for a categorical column."""
    return f"{name}_vector"


def nominal_metadata(num_categories: int) -> dict:
    """Build column metadata with the category count, so Spark ML does not have to scan the data to infer it."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_categories}}


def _one_hot_array(index_col: str, width: int) -> Column:
    """Build a one-hot array of length ``width`` by slicing a constant array with a 1 in the middle.

    The result is all zeros if the index is ``width`` or greater.
    """
    template = literal_array([*[0.0] * width, 1.0, *[0.0] * width], "double")
    return F.slice(
        template, F.expr(f"{width + 1} - least({quoted(index_col)}, {width})"), width
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes the selected feature columns using their fitted vocabularies.

    A categorical column with k levels gets k vector slots, and null or unseen values are encoded as all zeros. With
    ``drop_last`` it gets k-1 slots, and its least frequent level is also encoded as all zeros.
    """

    features: Features
    vocabulary: Vocabulary
    drop_last: bool = False

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Features, drop_last: bool = False
    ) -> FeatureEncoder:
        """Fit the vocabularies on ``rows``. Only the categorical columns are required."""
        return cls(features, Vocabulary.fit(rows, features.categorical), drop_last)

    @property
    def widths(self) -> dict[str, int]:
        """The one-hot vector size of each categorical column."""
        return {
            name: max(size - int(self.drop_last), 0)
            for name, size in self.vocabulary.sizes.items()
        }

    @property
    def first_slots(self) -> dict[str, int]:
        """The start offset of each categorical column in the feature vector."""
        return dict(
            zip(
                self.widths,
                accumulate(self.widths.values(), initial=len(self.features.numeric)),
            )
        )

    def with_one_hot(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_index`` and ``<column>_vector`` for every categorical column, keeping the original."""
        encoded_df = self.vocabulary.with_indexes(rows)
        # Map values without a slot to an extra last category, which Spark's OneHotEncoder drops.
        input_cols = {
            name: f"_category_{i}"
            for i, (name, width) in enumerate(self.widths.items())
            if width
        }
        if input_cols:
            category_exprs = [
                F.expr(
                    f"least({quoted(index_column(name))}, {self.widths[name]})"
                ).alias(input_col, metadata=nominal_metadata(self.widths[name] + 1))
                for name, input_col in input_cols.items()
            ]
            encoded_df = encoded_df.select("*", *category_exprs)
            encoder = OneHotEncoder(
                inputCols=list(input_cols.values()),
                outputCols=list(map(vector_column, input_cols)),
            )
            encoded_df = (
                encoder.fit(encoded_df).transform(encoded_df).drop(*input_cols.values())
            )
        empty_vector_cols = [
            vector_column(name) for name in self.widths if name not in input_cols
        ]
        return encoded_df.withColumns(
            {
                name: array_to_vector(literal_array([], "double"))
                for name in empty_vector_cols
            }
        )

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Add ``features``: the numeric columns followed by the one-hot vectors. Null numeric values become NaN."""
        vector_cols = [
            vector_column(name) for name, width in self.widths.items() if width
        ]
        input_cols = [
            name if name.isidentifier() else quoted(name)
            for name in (*self.features.numeric, *vector_cols)
        ]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES, handleInvalid="keep"
        ).transform(self.with_one_hot(rows))
        return assembled_df.drop(
            *map(index_column, self.widths), *map(vector_column, self.widths)
        )

    def with_scoring_features(self, rows: DataFrame) -> DataFrame:
        """Add the same ``features`` values as ``with_features``, for vectors that are read once and never stored.

        Vectors up to ``MAX_DENSE_SLOTS`` in size are dense and built from a single array, which avoids an intermediate
        vector per categorical column.
        """
        if (
            not 0
            < len(self.features.numeric) + sum(self.widths.values())
            <= MAX_DENSE_SLOTS
        ):
            return self.with_features(rows)
        numeric_sql = ", ".join(
            f"coalesce(double({quoted(name)}), double('NaN'))"
            for name in self.features.numeric
        )
        arrays = [F.expr(f"array({numeric_sql})")] if numeric_sql else []
        arrays += [
            _one_hot_array(index_column(name), width)
            for name, width in self.widths.items()
            if width
        ]
        assembled_df = self.vocabulary.with_indexes(rows).select(
            "*", array_to_vector(F.concat(*arrays)).alias(FEATURES)
        )
        return assembled_df.drop(*map(index_column, self.widths))

    def one_hot_cells(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the one-hot encoding in long format, with one row per input row and categorical column.

        ``width`` is the vector size and ``hot_slot`` is the index of its 1, or null for an all-zero vector.
        """
        entries = [
            F.struct(
                F.lit(name),
                F.col(quoted(name)),
                F.col(quoted(index_column(name))),
                vector_size(F.col(quoted(vector_column(name)))),
                one_hot_index(F.col(quoted(vector_column(name)))),
            ).cast(_ONE_HOT_ENTRY_TYPE)
            for name in self.features.categorical
        ]
        return self.with_one_hot(rows).select(
            key, F.inline(F.array(*entries).cast(f"array<{_ONE_HOT_ENTRY_TYPE}>"))
        )

    def level_slots(self) -> DataFrame:
        """Return ``slot``, ``column_name``, ``level_value`` and ``row_count`` for every level with a vector slot."""
        position = F.array_position(
            literal_array(self.widths, "string"), F.col(COLUMN_NAME)
        ).cast("int")
        offset = F.element_at(literal_array(self.first_slots.values(), "int"), position)
        width = F.element_at(literal_array(self.widths.values(), "int"), position)
        return self.vocabulary.table.filter(F.col(LEVEL_INDEX) < width).select(
            (offset + F.col(LEVEL_INDEX)).alias("slot"), COLUMN_NAME, LEVEL, "row_count"
        )

    def slot_usage(self, train_df: DataFrame) -> DataFrame:
        """Return each vector slot's column, level and non-zero row count in the data the encoder was fitted on."""
        long_df = melt(train_df, self.features.numeric, "double")
        nonzero_df = long_df.groupBy(COLUMN_NO).agg(
            count_rows(long_df, F.col(VALUE) != 0).alias("nonzero_rows")
        )
        numeric_slots_df = (
            join_column_names(nonzero_df, self.features.numeric)
            .fillna(0)
            .select(
                (F.col(COLUMN_NO) - 1).alias("slot"),
                COLUMN_NAME,
                F.lit(None).cast("string").alias(LEVEL),
                "nonzero_rows",
            )
        )
        return numeric_slots_df.unionByName(
            self.level_slots().withColumnRenamed("row_count", "nonzero_rows")
        )

    def save(self, folder: str) -> None:
        """Save this encoder as the current version in ``folder``."""
        spark = self.vocabulary.table.sparkSession
        with new_version(spark, folder) as path:
            self.vocabulary.write(f"{path}/vocabulary")
            settings = {"numeric": self.features.numeric, "drop_last": self.drop_last}
            filesystem.write_json(spark, f"{path}/encoder.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoder:
        """Load the encoder most recently saved to ``folder``."""
        path = current_version(spark, folder)
        vocabulary = Vocabulary.read(spark, f"{path}/vocabulary")
        settings = filesystem.read_json(spark, f"{path}/encoder.json")
        return cls(
            Features(tuple(settings["numeric"]), tuple(vocabulary.sizes)),
            vocabulary,
            settings["drop_last"],
        )
