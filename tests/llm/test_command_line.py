"""Test running a corpus job through the command-line entry point."""

from paysieve.llm.__main__ import main
from paysieve.llm.token_files import read_token_files
from paysieve.sources.outputs import read_table
from tests.llm.corpora import load_document_rows
from tests.support import assert_rows, scale_dir


def test_job_writes_result_and_token_files_to_output_dir(spark, tmp_path):
    main(["export_token_ids", scale_dir("sf0.001"), str(tmp_path)])
    for df in (
        read_table(spark, f"{tmp_path}/result"),
        read_token_files(spark, str(tmp_path)),
    ):
        assert_rows(df.select("doc_id"), [row[:1] for row in load_document_rows()])
