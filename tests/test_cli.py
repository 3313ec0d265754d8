"""Tests for the command-line interface."""

import pytest
from pyspark.errors import AnalysisException

from noticemill.cli import main
from noticemill.jobs import JOBS
from tests.support import snapshot_files


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(JOBS)


@pytest.mark.parametrize("command", ["rank", "tokenize"])
def test_existing_output_path_is_not_overwritten(spark, tmp_path, command):
    (tmp_path / "in.csv").write_text("qiye_id,qiye_status,pub_date,score\n")
    before = snapshot_files(tmp_path)
    with pytest.raises(AnalysisException, match="already exists"):
        main([command, str(tmp_path / "in.csv"), str(tmp_path)])
    assert snapshot_files(tmp_path) == before


def test_daily_job_supports_parallel_export(spark, as_if_huge, odd_dir, tmp_path):
    path_args = ["--data", odd_dir, "--out", str(tmp_path)]
    main(["daily", "--run-date", "2021-04-30", *path_args, "--many-files"])
    manifest = spark.read.parquet(str(tmp_path / "export_manifest")).first()
    assert manifest.file_count == len(list(tmp_path.glob("exports/20210430/*.csv"))) > 1


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["event_result"], "needs --run-date"),
        (["token_counts", "--out", "x"], "does not take --out"),
    ],
)
def test_run_rejects_missing_or_unsupported_options(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "unused"])
    assert complaint in capsys.readouterr().err
