"""Tests for the command-line interface."""

import pytest

from tests.support import rows
from tradeloom.cli import build_parser, find_jobs, main
from tradeloom.sources.files import read_csv


def test_every_job_has_help(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in find_jobs())
    for name in find_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--input-dir" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(spark, awkward, tmp_path):
    output = str(tmp_path / "mid.csv")
    options = ["--input-dir", awkward, "--tier", "Mid", "--output", output]
    assert main(["tickers_in_tier", *options]) == 0
    assert rows(read_csv(spark, output)) == [("CCC",)]


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(["sample_trades", "--input-dir", "x", "--size", "3"]).size == 3
    assert (
        parse(["iqr_outliers", "--input-dir", "x", "--threshold", "2.5"]).threshold
        == 2.5
    )
    args = parse(
        ["answer_free_text_questions", "--input-dir", "x", "--model", "builtins:str"]
    )
    assert args.model is str


@pytest.mark.usefixtures("spark")
def test_missing_input_is_reported_on_stderr(tmp_path, capsys):
    assert main(["top_tickers", "--input-dir", str(tmp_path)]) == 1
    assert f"input trades is missing from {tmp_path}" in capsys.readouterr().err
