"""Detect license notices with a paragraph classifier, and confirm each against its license family's templates.

The classifier is a multinomial logistic regression on a paragraph's unigrams and bigrams. It is trained with Spark ML
on augmented copies of the templates, and the ``unknown`` class is calibrated on held-out copies. Inference uses only
built-in Spark SQL functions: the model is embedded in the query as literals, and paragraphs are never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import literal_array
from paysieve.llm.batches import select_id_and_text
from paysieve.llm.license_notices import STOP_WORDS, NOTICES, UNKNOWN
from paysieve.sources.inputs import create_small_dataframe
from paysieve.sources.workspace import checkpoint_dataframe

# A newline ends a paragraph unless it follows a lowercase letter or a comma, which indicates a mid-sentence wrap.
PARAGRAPH_BREAK = r"\n(?<![a-z,]\r?\n)"
# A prediction is confirmed if the paragraph contains at least this fraction of the n-grams of a template in its family.
MIN_TEMPLATE_OVERLAP = 0.6

# Number of augmented copies per notice. Every fourth copy is held out for calibration.
AUGMENTED_COPIES = 48
TEMPERATURES = (0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
UNKNOWN_SHIFTS = tuple(step / 4 for step in range(-8, 9))

# Boilerplate that often accompanies a notice and does not affect its family.
_COPYRIGHT_LINE = "Copyright (c) the authors. All rights reserved. "


@dataclass(frozen=True)
class LicenseClassifier:
    """Weights per n-gram and family, and the n-grams of each family's templates. The first family is ``unknown``."""

    families: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Sequence[Sequence[Sequence[str]]]
    temperature: float = 1.0
    unknown_shift: float = 0.0

    @classmethod
    def fit(
        cls, spark: SparkSession, notices: Mapping[str, Sequence[str]] = NOTICES
    ) -> LicenseClassifier:
        """Train on each family's notices. ``unknown`` is also trained on short fragments of all other notices."""
        families = [UNKNOWN, *(family for family in notices if family != UNKNOWN)]
        rows = [
            {"label": i, "text": text}
            for i, family in enumerate(families)
            for text in notices.get(family, ())
        ]
        notices_df = create_small_dataframe(spark, rows, "label int, text string")
        ngram_rows = (
            notices_df.select("label", _content_words("text").alias("words"))
            .select("label", _ngrams("words"))
            .collect()
        )
        templates = [
            [ngrams for label, ngrams in ngram_rows if label == i and i]
            for i in range(len(families))
        ]

        augmented = checkpoint_dataframe(_augment_notices(notices_df))
        training = augmented.filter(~F.col("held_out"))
        vectorizer = CountVectorizer(inputCol="ngrams", outputCol="features").fit(
            training
        )
        regression = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        )
        model = regression.fit(vectorizer.transform(training))
        weights = dict(
            zip(
                vectorizer.vocabulary,
                model.coefficientMatrix.toArray().T.round(3).tolist(),
            )
        )
        classifier = cls(
            families,
            model.interceptVector.toArray().round(3).tolist(),
            weights,
            templates,
        )
        return classifier._calibrated(augmented.filter("held_out"))

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Replace ``paragraph`` with the predicted ``family``, its ``probability`` and ``template_share``.

        Ties resolve to the family listed first, so ``unknown`` takes precedence.
        """
        passthrough_columns = [
            name for name in paragraphs.columns if name != "paragraph"
        ]
        features = paragraphs.withColumn(
            "words", _content_words("paragraph")
        ).withColumn("ngrams", _ngrams("words"))
        predictions = (
            self._with_margins(features)
            .withColumn(
                "logits", _logits(F.lit(self.temperature), F.lit(self.unknown_shift))
            )
            .withColumn("top", F.array_max("logits"))
            .withColumn(
                "choice", F.array_position("logits", F.col("top")).cast("int") - 1
            )
        )
        template_overlaps = F.transform(
            literal_array(self.templates, "array<array<string>>")[F.col("choice")],
            lambda template: F.try_divide(
                F.size(F.array_intersect(template, "ngrams")), F.size(template)
            ),
        )
        return predictions.select(
            *passthrough_columns,
            literal_array(self.families, "string")[F.col("choice")].alias("family"),
            (1 / _softmax_denominator()).alias("probability"),
            F.coalesce(F.array_max(template_overlaps), F.lit(0.0)).alias(
                "template_share"
            ),
        )

    def _with_margins(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``margins``, the sparse dot product for each family.

        Spark map lookups are linear scans, so the weights are bucketed by CRC32 into an array of small maps.
        """
        buckets = [{} for _ in self.weights]
        for ngram, weights in self.weights.items():
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = weights
        weight_lookup = literal_array(buckets, "map<string, array<double>>")
        ngram_weights = F.transform(
            "ngrams",
            lambda ngram: weight_lookup[(F.crc32(ngram) % len(buckets)).cast("int")][
                ngram
            ],
        )
        margins = F.aggregate(
            F.array_compact(ngram_weights),
            literal_array(self.intercepts, "double"),
            lambda acc, weights: F.zip_with(
                acc, weights, lambda total, weight: total + weight
            ),
        )
        return paragraphs.withColumn("margins", margins)

    def _calibrated(self, held_out: DataFrame) -> LicenseClassifier:
        """Grid-search the temperature and ``unknown`` logit shift that minimize log loss on held-out paragraphs."""
        grid = [
            {"temperature": scale, "shift": shift}
            for scale in TEMPERATURES
            for shift in UNKNOWN_SHIFTS
        ]
        loss = (
            F.log(_softmax_denominator())
            + F.col("top")
            - F.col("logits")[F.col("label")]
        )
        best_params = (
            self._with_margins(held_out)
            .select(
                "label",
                "margins",
                F.inline(
                    literal_array(grid, "struct<temperature double, shift double>")
                ),
            )
            .withColumn("logits", _logits(F.col("temperature"), F.col("shift")))
            .withColumn("top", F.array_max("logits"))
            .groupBy("temperature", "shift")
            .agg(F.avg(loss).alias("loss"))
            .orderBy("loss", "temperature", "shift")
            .first()
        )
        return replace(
            self, temperature=best_params.temperature, unknown_shift=best_params.shift
        )


def find_notices(
    docs: DataFrame,
    classifier: LicenseClassifier,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Find the paragraphs classified as license notices. Duplicate input rows produce duplicate results.

    Returns ``doc_id``, ``paragraph_no`` (zero-based), ``family``, ``probability``, ``template_share`` and whether a
    template ``confirmed`` the prediction. Paragraphs with no in-vocabulary words are treated as ``unknown``.
    """
    vocabulary_sql = ", ".join(
        f"'{ngram}'" for ngram in classifier.weights if " " not in ngram
    )
    paragraphs = (
        select_id_and_text(docs)
        .select(
            "doc_id",
            F.posexplode(F.split("text", paragraph_break)).alias(
                "paragraph_no", "paragraph"
            ),
        )
        .withColumn("words", _tokenize("paragraph"))
        .filter(f"exists(words, word -> word IN ({vocabulary_sql}))")
        .drop("words")
    )
    prediction = F.struct("family", "probability", "template_share")
    # Filter inside a generator: predicate pushdown would duplicate every classifier expression in a row filter.
    license_prediction = F.inline(
        F.filter(F.array(prediction), lambda pred: pred["family"] != UNKNOWN)
    )
    notices = classifier.classify(paragraphs).select(
        "doc_id", "paragraph_no", license_prediction
    )
    return notices.withColumn(
        "confirmed", F.col("template_share") >= MIN_TEMPLATE_OVERLAP
    )


def scan_licenses(
    docs: DataFrame,
    classifier: LicenseClassifier,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``probability``, confirmed ``families`` and ``n_unconfirmed`` for each row.

    ``license`` is the family of the most probable confirmed notice, with ties resolved to the name that sorts last.
    Without a confirmed notice it is ``unknown``, with a null probability. ``n_unconfirmed`` counts predictions that
    match no template. Notices are aggregated across rows with the same ``doc_id``.
    """
    confirmed = F.col("confirmed")
    doc_licenses = (
        find_notices(docs, classifier, paragraph_break)
        .groupBy("doc_id")
        .agg(
            F.max(F.when(confirmed, F.struct("probability", "family"))).alias("best"),
            F.sort_array(F.collect_set(F.when(confirmed, F.col("family")))).alias(
                "families"
            ),
            F.count_if(~confirmed).alias("n_unconfirmed"),
        )
    )
    return (
        select_id_and_text(docs)
        .join(doc_licenses, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("best.family", F.lit(UNKNOWN)).alias("license"),
            "best.probability",
            F.coalesce("families", F.array()).alias("families"),
            F.coalesce("n_unconfirmed", F.lit(0)).alias("n_unconfirmed"),
        )
    )


def _tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, covering the Unicode blocks up to Greek Extended."""
    return F.split(F.lower(text), "[^a-z0-9À-῿]+")


def _content_words(text: Column | str) -> Column:
    return F.filter(_tokenize(text), lambda word: ~word.isin("", *STOP_WORDS))


def _ngrams(words_column: str) -> Column:
    bigrams = F.zip_with(
        words_column,
        F.slice(words_column, 2, F.size(words_column)),
        lambda word, next_word: F.concat(word, F.lit(" "), next_word),
    )
    return F.array_union(words_column, F.array_compact(bigrams)).alias("ngrams")


def _logits(temperature: Column, unknown_shift: Column) -> Column:
    return F.transform(
        "margins",
        lambda margin, i: margin / temperature
        + F.when(i == 0, unknown_shift).otherwise(0),
    )


def _softmax_denominator() -> Column:
    return F.aggregate(
        "logits", F.lit(0.0), lambda acc, logit: acc + F.exp(logit - F.col("top"))
    )


def _augment_notices(notices: DataFrame) -> DataFrame:
    """Generate copies with word dropout and an occasional copyright prefix, plus short fragments labeled unknown."""

    def sample_one_in(n: int, *salts: Column) -> Column:
        return F.pmod(F.xxhash64("text", "copy", F.lit(n), *salts), F.lit(n)) == 0

    is_fragment = F.col("copy") % 5 == 4
    prefix = F.when((F.col("label") > 0) & sample_one_in(4), _COPYRIGHT_LINE).otherwise(
        ""
    )
    noisy_words = F.filter(
        _content_words(F.concat(prefix, "text")), lambda _, i: ~sample_one_in(16, i)
    )
    fragment = F.slice(
        F.filter(_content_words("text"), lambda _, i: sample_one_in(3, i)), 1, 2
    )
    return (
        notices.select(
            "label",
            "text",
            F.explode(F.sequence(F.lit(0), F.lit(AUGMENTED_COPIES - 1))).alias("copy"),
        )
        .select(
            F.when(is_fragment, 0).otherwise(F.col("label")).alias("label"),
            (F.col("copy") % 4 == 3).alias("held_out"),
            F.when(is_fragment, fragment).otherwise(noisy_words).alias("words"),
        )
        .select("label", "held_out", _ngrams("words"))
    )
