"""Test that the CLI exposes every job and its parameters."""

import pytest

from skyledger import cli
from skyledger.plans.catalog import JOBS
from tests.support.tables import to_sorted_tuples


@pytest.mark.parametrize("job", JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0
    assert JOBS[job].__doc__.split()[0] in capsys.readouterr().out


def test_report_applies_parameter_and_saves_output(spark, odd_dir, tmp_path):
    cli.main(
        [
            "top_occupied_flights",
            odd_dir,
            "--count",
            "2",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "top")).select("place")
    ) == [(1,), (2,)]


def test_streaming_job_prints_changes(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "stream_prefix_filter",
            odd_dir,
            "--output",
            str(tmp_path),
            "--prefix",
            "名",
            "--print-changes",
        ]
    )
    stdout = capsys.readouterr().out
    assert "delivered, version 0" in stdout and "名前" in stdout
