"""Test the pipeline end to end, and every job on inputs with no rows or no words."""

import random
from contextlib import closing

import pytest

import corpus_pipeline
from paysieve.llm import jobs
from paysieve.sources.outputs import read_table
from tests.awkward_tables import write_tables
from tests.llm.corpora import create_documents_df, build_edge_case_rows, generate_words
from tests.support import ConcurrentJobRunner, assert_rows, create_df

RESULT_COLUMNS = {
    jobs.document_licenses: "doc_id long, license string, probability double",
    jobs.benchmark_contamination: "doc_id long, contaminated boolean, n_items long",
    jobs.language_model_scores: "doc_id long, n_words long, n_matched long, n_unknown long, log_score double",
    jobs.repeated_passages: "doc_id long, n_words long, n_removed long, kept_sha256 string",
    jobs.quality_scores: "doc_id long, held_out boolean, score double, predicted int",
    jobs.quality_verdicts: "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean",
    jobs.token_counts: "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
    jobs.packed_sequences: "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
    "offset long",
    jobs.export_token_ids: "doc_id long, start long, n_tokens long, ids_crc32 long",
    jobs.near_duplicates: "doc_id long, fingerprint string, component_id long",
    corpus_pipeline.run: "doc_id long, start long, length long",
}


def write_corpus(spark, data_dir, rows, labels=(), items=()):
    tables = {
        "documents": create_documents_df(spark, rows).selectExpr(
            "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_df(spark, "doc_id long, quality int", labels),
        "benchmark": create_df(spark, "item_id long, text string", items),
    }
    return write_tables(data_dir, {name: df.toArrow() for name, df in tables.items()})


@pytest.fixture(
    scope="module",
    params=[[], [(5, None), (None, "no id")]],
    ids=["no rows", "no words"],
)
def barren(request, spark, tmp_path_factory):
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("in"), request.param)
    with closing(
        ConcurrentJobRunner(
            spark, data_dir, RESULT_COLUMNS, tmp_path_factory.mktemp("out")
        )
    ) as runner:
        yield runner, [doc_id for doc_id, _ in request.param if doc_id]


@pytest.mark.parametrize("job", RESULT_COLUMNS)
def test_jobs_return_expected_schema_for_empty_corpus(spark, barren, job):
    runner, doc_ids = barren
    result = runner.result(job)
    expected_schema = create_df(spark, RESULT_COLUMNS[job], []).toArrow().schema
    leading_schema = result.select(range(len(expected_schema))).schema
    assert (leading_schema.names, leading_schema.types) == (
        expected_schema.names,
        expected_schema.types,
    )
    assert result["doc_id"].to_pylist() == doc_ids


def test_pipeline_applies_each_stage_and_reuses_completed_outputs(spark, tmp_path):
    rng = random.Random(1)

    def make_text(length, separator=" "):
        return separator.join(generate_words(rng, length))

    # The low-quality documents and the benchmark item are synthetic test data.
    original = make_text(3000)
    passage = make_text(60)
    item = make_text(20)
    ending = make_text(200)
    clean_rows = [(n, make_text(80)) for n in range(40)]
    low_quality_rows = [(n, make_text(80, "@@ ")) for n in range(40, 60)]
    injected_rows = [
        (60, original),
        (61, original),
        (62, f"{original} w1"),
        (63, f"{make_text(200)} {passage}"),
    ]
    injected_rows += [
        (64, f"{passage}\n{ending}"),
        (65, f"{make_text(90)} {item} {make_text(90)}"),
    ]
    labels = [(n, int(n < 40)) for n in range(5, 55)]
    data_dir = write_corpus(
        spark,
        tmp_path / "in",
        clean_rows + low_quality_rows + injected_rows + build_edge_case_rows(),
        labels,
        [(1, item)],
    )
    pieces = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_by_stage = []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = read_table(spark, f"{tmp_path}/out/{stage_name}")
        assert stage_df.dtypes == docs_df.dtypes
        dropped_df = (
            docs_df.select("doc_id")
            .subtract(stage_df.select("doc_id"))
            .filter("doc_id BETWEEN 0 AND 99")
        )
        docs_df = stage_df
        dropped_by_stage = [
            *dropped_by_stage,
            sorted(doc_id for doc_id, in dropped_df.collect()),
        ]
    assert dropped_by_stage == [list(range(40, 60)), [61, 62], [], [65]]
    assert_rows(
        docs_df.filter("doc_id = 64").select("text", "n_chars"), [(ending, len(ending))]
    )
    assert_rows(
        docs_df.filter("doc_id BETWEEN 0 AND 39").select("doc_id", "text"), clean_rows
    )
    assert_rows(docs_df.select("doc_id"), {(piece.doc_id,) for piece in pieces})
    sequences_df = corpus_pipeline.write_sequences(spark, str(tmp_path / "out"))
    offsets_df = sequences_df.selectExpr(
        "sequence_id", "inline(arrays_zip(doc_ids, offsets))"
    )
    assert_rows(
        offsets_df,
        [(piece.sequence_id, piece.doc_id, piece.offset) for piece in pieces],
    )
    assert_rows(
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path / "none", []), str(tmp_path / "out")
        ),
        pieces,
    )
