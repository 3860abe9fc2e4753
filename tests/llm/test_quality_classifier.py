"""Test the quality classifier for correct FTRL updates, held-out accuracy, label leakage and determinism."""

import math
import random
import zlib

import numpy as np
import pytest

from paysieve.llm import jobs, quality_classifier
from paysieve.llm.quality_classifier import QualityClassifier, TrainingConfig
from paysieve.sources.inputs import read_input
from tests.awkward_tables import write_tables
from tests.llm.corpora import create_documents_df, build_edge_case_rows, generate_words
from tests.support import assert_rows, create_df, run_sql, scale_dir

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_texts(count):
    """Generate rows with clean text for odd ids and deliberately corrupted text for even ids."""
    rng = random.Random(1)
    return [
        (n, (" " if n % 2 else "@@ ").join(generate_words(rng, 40)))
        for n in range(count)
    ]


def test_held_out_accuracy_is_high_for_each_class(spark):
    data_dir = scale_dir("sf0.01")
    scores = jobs.quality_scores(spark, data_dir).toArrow().to_pandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    assert len(scores) == 1000 and (scores.predicted == (scores.score >= 0.7)).all()
    held_out = scores[scores.held_out].merge(
        run_sql(data_dir, "FROM labels").to_pandas()
    )
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean() > 0.9
    ).all()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = generate_labelled_texts(40)
    flipped_labels = [
        (n, (n + (zlib.crc32(str(n).encode()) % 4 == 2)) % 2) for n, _ in rows
    ]
    weights = []
    for name, labels in (
        ("true", [(n, n % 2) for n, _ in rows]),
        ("flipped", flipped_labels),
    ):
        data_dir = write_tables(
            tmp_path / name,
            {"labels": create_df(spark, LABELS_SCHEMA, labels).toArrow()},
        )
        weights.append(
            jobs.fit_quality_classifier(
                create_documents_df(spark, rows), data_dir
            ).weights
        )
    np.testing.assert_array_equal(*weights)


def test_weight_updates_match_ftrl_reference(spark):
    config, z, n = (
        TrainingConfig(epochs=3, alpha=0.5, beta=1.0, l1=0.1, l2=0.2),
        0.0,
        0.0,
    )

    def get_weight():
        return (
            0.0
            if abs(z) <= 0.1
            else -(z - math.copysign(0.1, z)) / ((1.0 + math.sqrt(n)) / 0.5 + 0.2)
        )

    for _ in range(3):
        gradient = 1 / (1 + math.exp(-get_weight())) - 1
        z, n = (
            z
            + gradient
            - (math.sqrt(n + gradient**2) - math.sqrt(n)) / 0.5 * get_weight(),
            n + gradient**2,
        )
    model = QualityClassifier.fit(
        create_documents_df(spark, [(1, None)]),
        create_df(spark, LABELS_SCHEMA, [(1, 1)]),
        training=config,
    )
    assert (
        model.weights[0] == pytest.approx(get_weight(), rel=1e-5)
        and not model.weights[1:].any()
    )


def test_parallel_training_is_invariant_to_partitioning_and_edge_case_rows(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(quality_classifier, "MIN_ROWS_PER_TRAINER", 20)
    rows = generate_labelled_texts(120)
    config = TrainingConfig(max_rows=60, epochs=2)
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [*((n, n % 2) for n in range(80)), (1, 1), (90, None), (None, 0), (999, 0)],
    )
    docs_df = create_documents_df(spark, rows + build_edge_case_rows())
    model = QualityClassifier.fit(docs_df, labels_df, training=config)
    refit_model = QualityClassifier.fit(
        create_documents_df(spark, rows[::-1] + rows[:9]).coalesce(1),
        labels_df,
        training=config,
    )
    refit_model.save(spark, str(tmp_path))
    np.testing.assert_array_equal(
        model.weights, QualityClassifier.load(spark, str(tmp_path)).weights
    )

    scores = dict(docs_df.select("doc_id", model.score()).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[1000] == scores[1001] == scores[1002]
    )
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.where("doc_id BETWEEN 80 AND 119").select("doc_id"),
        zip(range(81, 120, 2)),
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs_df = create_documents_df(spark, generate_labelled_texts(4))
    model = QualityClassifier.fit(
        docs_df, read_input(spark, scale_dir("sf0.001"), "labels").limit(0)
    )
    assert_rows(model.keep_good(docs_df).select(model.score()), [(0.5,)] * 4)


def test_duplicate_ids_do_not_inflate_training_sample(spark):
    rows = generate_labelled_texts(10)
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(10)])
    skewed_rows = [*rows, (3, None), *((3, f"another text {n}") for n in range(200))]
    config = TrainingConfig(max_rows=10, epochs=1)
    models = (
        QualityClassifier.fit(
            create_documents_df(spark, corpus), labels_df, training=config
        )
        for corpus in (rows, skewed_rows)
    )
    np.testing.assert_array_equal(*(model.weights for model in models))
