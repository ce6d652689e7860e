"""Test the command-line interface."""

import pytest

from taglens import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_writes_result_under_job_name(spark, odd_dir, tmp_path):
    cli.main(
        ["vocabulary_ids", odd_dir, "--out", str(tmp_path), "--set", "vocab_size=4"]
    )
    assert spark.read.parquet(str(tmp_path / "vocabulary_ids")).count() == 4


def test_passes_output_dir_to_job_that_writes_its_own_outputs(
    odd_dir, tmp_path, capsys
):
    cli.main(["tag_vocabulary", odd_dir, "--out", str(tmp_path)])
    assert (tmp_path / "vocabulary" / "_SUCCESS").exists()
    assert "sky" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.find_jobs())


def test_rejects_unknown_setting_before_spark_starts(odd_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["vocabulary_ids", odd_dir, "--set", "size=4"])
    assert "unexpected keyword argument 'size'" in capsys.readouterr().err
