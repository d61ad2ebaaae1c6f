"""Tests that the CLI parses options and forwards them to jobs."""

from datetime import UTC, datetime, timedelta

import pytest

from sitewarden import cli
from sitewarden.functions.predictors import HotSpotDetector
from sitewarden.sources import outputs
from sitewarden.sources.inputs import MODEL_UPDATES, Inputs
from sitewarden.sources.store import Store
from tests.brute_force import cameras, federation
from tests.support import assert_dataframe_rows

DIR_ARGS = ["--input-dir", "in", "--output-dir", "out"]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.mark.parametrize(
    ("job", "option", "text", "value"),
    [
        ("site-status", "tolerance", "0.25", timedelta(milliseconds=250)),
        ("gate-models", "since", "2026-03-02", datetime(2026, 3, 2, tzinfo=UTC)),
        ("alarm-telemetry", "hold", "3", 3),
        (
            "run-inference",
            "load_predictor",
            "sitewarden.functions.predictors:HotSpotDetector",
            HotSpotDetector,
        ),
    ],
)
def test_parses_typed_options_and_omits_unset_job_options(job, option, text, value):
    options = vars(
        cli.build_parser().parse_args(
            [job, *DIR_ARGS, "--" + option.replace("_", "-"), text]
        )
    )
    assert options == {
        "master": None,
        "job": job,
        "input_dir": "in",
        "output_dir": "out",
        option: value,
    }


def test_runs_batch_job(spark, awkward, out):
    cli.main(["check-frames", "--input-dir", awkward.folder, "--output-dir", out])
    assert_dataframe_rows(
        Store(spark, out).read(outputs.FRAME_CHECKS), cameras.frames_scan(awkward)
    )


def test_streaming_job_processes_available_input(spark, awkward, out, tmp_path):
    Inputs(spark, awkward.folder).read(MODEL_UPDATES).write.parquet(
        str(tmp_path / "feed")
    )
    cli.main(
        [
            "stream-fresh-updates",
            "--feed-dir",
            str(tmp_path / "feed"),
            "--output-dir",
            out,
        ]
    )
    assert_dataframe_rows(
        Store(spark, out).read(outputs.FRESH_UPDATES), federation.drop_stale(awkward)
    )


def test_invalid_option_exits_with_error_message_instead_of_traceback(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["average-weights", *DIR_ARGS, "--aggregator", "median"])
    assert "unknown weight aggregator 'median'" in capsys.readouterr().err
