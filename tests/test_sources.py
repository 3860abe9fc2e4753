"""Test CSV sources, checkpoints and output tables, including interrupted writes."""

from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from paysieve.layout import IDENTITY_SCHEMA, TRANSACTION_SCHEMA
from paysieve.operators.tracking import record_runs
from paysieve.plans import cleaning, encoding, encoding_sql, ingest, ingest_sql
from paysieve.plans.stages import read_csv_source
from paysieve.sources import outputs
from paysieve.sources.csv_checkpoint import read_csv_checkpoint, write_csv_checkpoint
from paysieve.sources.csv_files import read_with_schema, read_with_inferred_schema
from paysieve.sources.inputs import read_input
from paysieve.sources.line_archive import write_files_incrementally
from paysieve.sources.versions import has_finished_version, new_version
from paysieve.sources.workspace import get_checkpoint_dir
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.support import assert_matches_sql, assert_rows, create_df, scale_dir

TEXT_STRATEGY = st.none() | st.text(
    st.sampled_from('",\\ \t#aN\0')
    | st.characters(codec="utf-8", exclude_characters="\r\n")
)


@pytest.mark.parametrize(
    ("name", "schema"),
    [("transaction", TRANSACTION_SCHEMA), ("identity", IDENTITY_SCHEMA)],
)
def test_declared_schemas_match_input_tables(spark, name, schema):
    assert read_input(spark, scale_dir("sf0.001"), f"train_{name}").schema == schema


def test_malformed_records_are_dropped_regardless_of_selected_columns(spark, tmp_path):
    # These malformed records are synthetic.
    (tmp_path / "a.csv").write_text(
        "a,b,c\n1,1.5,x\n2,2.5\n3,3.5,y,extra\n\n4,,z\n5,oops,w\n"
    )
    inferred = read_with_inferred_schema(spark, str(tmp_path))
    assert inferred.rows.dtypes == [("a", "int"), ("b", "string"), ("c", "string")]
    assert inferred.row_count == inferred.rows.count() == 3
    typed_df = read_with_schema(
        spark, str(tmp_path), create_df(spark, "a int, b double, c string", []).schema
    )
    assert_rows(typed_df.select("a"), [(1,), (4,)])


def test_csv_headers_are_case_insensitive(spark, tmp_path):
    (tmp_path / "a.csv").write_text("TransactionID,isFraud,ProductCD,V1\n1,0,007,2.5\n")
    df = read_csv_source(spark, str(tmp_path), TRANSACTION_SCHEMA).rows
    assert df.first().asDict() == {
        "transactionid": 1,
        "isfraud": 0,
        "productcd": "007",
        "v1": 2.5,
    }


def test_large_file_is_split_into_parts_idempotently(spark, tmp_path):
    lines = [
        (7, line_no, "head" if line_no == 1 else f"row {line_no}")
        for line_no in range(7, 0, -1)
    ]
    # Simulate the temporary task output left behind by a crashed write.
    stale_task_dir = tmp_path / "_temporary/0/task_1_0001_m_000000/file_id=7/part=0"
    stale_task_dir.mkdir(parents=True)
    (stale_task_dir / "part-0.txt").write_text("head\nrow 2\nrow 3\n")
    for _ in range(2):
        write_files_incrementally(
            create_df(spark, "file_id bigint, line_no bigint, line_text string", lines),
            str(tmp_path),
            3,
        )
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("file_id=7/*/part-*"))
    ]
    assert parts == [
        ["head", "row 2", "row 3"],
        ["head", "row 4", "row 5", "row 6"],
        ["head", "row 7"],
    ]


def test_late_arriving_lines_are_appended_as_new_parts(spark, tmp_path):
    archived = []
    for line_numbers in ([3], [1, 5], [2, 4, 6]):
        archived += [
            (7, line_no, "head" if line_no == 1 else f"row {line_no}")
            for line_no in line_numbers
        ]
        write_files_incrementally(
            create_df(
                spark, "file_id bigint, line_no bigint, line_text string", archived
            ),
            str(tmp_path),
        )
    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("file_id=7/*/part-*"))
    ]
    assert parts == [["head", "row 3", "row 5"], ["head", "row 2", "row 4", "row 6"]]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(TEXT_STRATEGY, st.none() | st.floats(), TEXT_STRATEGY), min_size=30
    )
)
@example(rows=[(text, None, text) for text in (*EDGE_CASE_STRINGS, None)])
def test_csv_checkpoint_round_trip_is_lossless(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv"))
    df = create_df(spark, "first string, x double, last string", rows)
    write_csv_checkpoint(df, path)
    restored_df = read_csv_checkpoint(spark, path)
    assert restored_df.schema == df.schema
    assert sorted(repr(tuple(row)) for row in restored_df.collect()) == sorted(
        map(repr, rows)
    )


def test_failed_write_preserves_previous_checkpoint(spark, tmp_path):
    write_csv_checkpoint(
        create_df(spark, "id int, text string", [(1, "kept")]), str(tmp_path)
    )
    with pytest.raises(PySparkException, match="line break"):
        write_csv_checkpoint(
            create_df(spark, "id int, text string", [(2, "two\nlines")]), str(tmp_path)
        )
    assert_rows(read_csv_checkpoint(spark, str(tmp_path)), [(1, "kept")])


def test_resume_from_completed_checkpoint_does_not_require_source(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(InterruptedError), new_version(
        spark, f"{tmp_path}/clean"
    ) as path:
        spark.range(3).write.csv(path, header=True)
        raise InterruptedError
    assert not has_finished_version(spark, f"{tmp_path}/clean")

    cleaning.clean_and_checkpoint(spark, awkward_dir, str(tmp_path))
    resumed_df = encoding.resume_from_checkpoint(
        spark, f"{tmp_path}/absent", str(tmp_path)
    )
    assert_matches_sql(
        resumed_df.toArrow(), awkward_dir, encoding_sql.LEVEL_INDEXES_BY_ROW
    )
    assert {"id_31", "id_31_index", "id_31_vector"} < set(
        outputs.read_table(spark, f"{tmp_path}/encoded").columns
    )


def test_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        ingest.ingest_identity_csv(spark, awkward_dir, str(tmp_path))
    records_df = outputs.read_table(spark, f"{tmp_path}/records")
    assert_matches_sql(records_df.toArrow(), awkward_dir, ingest_sql.VALID_IDENTITIES)


def test_record_runs_upserts_by_run_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_UPSERT_VERSIONS", 2)
    expected = []
    for rows in ([(1, 0), (1, 1), (None, 0)], [(1, 5), (2, 0)], [(None, 7)], [(2, 8)]):
        record_runs(
            create_df(spark, "run_id int, candidate_no int", rows), str(tmp_path)
        )
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_rows(outputs.read_table(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "schema", ["run_id string, candidate_no int", "run_id int, other int", "run_id int"]
)
def test_schema_mismatch_is_rejected_and_table_stays_readable(spark, tmp_path, schema):
    record_runs(
        create_df(spark, "run_id int, candidate_no int", [(1, 0)]), str(tmp_path)
    )
    with pytest.raises(ValueError, match="cannot take"):
        record_runs(create_df(spark, schema, [(None, 1)]), str(tmp_path))
    assert_rows(outputs.read_table(spark, str(tmp_path)), [(1, 0)])


def test_replayed_batch_is_not_appended_twice(spark, tmp_path):
    for batch_id in (0, 1, 1):
        outputs.append_batch(
            create_df(spark, "batch int", [(batch_id,)]), str(tmp_path), batch_id
        )
    assert_rows(outputs.read_table(spark, str(tmp_path)), [(0,), (1,)])
    with pytest.raises(ValueError, match="lost its progress"):
        outputs.append_batch(create_df(spark, "batch int", [(0,)]), str(tmp_path), 0)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
