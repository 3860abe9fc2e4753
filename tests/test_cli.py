"""Tests for the command-line interface."""

from paysieve.cli import jobs, main
from paysieve.plans import reports_sql
from paysieve.sources.outputs import read_table
from tests.support import assert_matches_sql


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_writes_the_result(spark, awkward_dir, tmp_path, capsys):
    main(["run", "class_balance", awkward_dir, "--output-dir", str(tmp_path)])
    assert "share" in capsys.readouterr().out
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/result").toArrow(),
        awkward_dir,
        reports_sql.CLASS_BALANCE,
    )
