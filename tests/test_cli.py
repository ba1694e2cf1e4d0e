"""The CLI parses typed options and passes them to the jobs."""

from __future__ import annotations

import pytest

from gridtide import cli
from gridtide.catalog import all_jobs
from gridtide.sources.feeds import FREQUENCY
from tests.support import collect_values, reading, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(capsys.readouterr().out.split()) >= set(all_jobs())


def test_passes_date_and_feature_config_options_to_job(spark, tmp_path, capsys):
    source = write_tables(
        tmp_path, {FREQUENCY: [reading("01:00", 49.5), reading("03:00", 50.5)]}
    )
    options = [
        "--first-date",
        "2022-10-04",
        "--zone",
        "UTC",
        "--output",
        f"{source}/out",
        "--save",
        f"{source}/copy",
    ]
    cli.main(["frequency_compaction", source, *options])
    assert collect_values(spark.read.parquet(f"{source}/copy"), "va") == [50.5]
    assert "50.5" in capsys.readouterr().out


def test_training_and_evaluation_share_only_the_model_folder(
    small_data, tmp_path, capsys
):
    model_args = ["--model-folder", str(tmp_path)]
    cli.main(
        [
            "train_job",
            small_data,
            *model_args,
            "--n-trees",
            "1",
            "--grid",
            '{"max_depth": [2]}',
        ]
    )
    cli.main(["evaluate_job", small_data, *model_args])
    assert "|zero" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "missing"),
    [
        (["train_job", "in", "--model-folder", "out"], "--n-trees"),
        (["train_job", "in", "--n-trees", "500"], "--model-folder"),
        (["evaluate_job", "in"], "--model-folder"),
        (["score_test_split", "in"], "--model-folder"),
    ],
)
def test_model_options_are_required(arguments, missing, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert f"required: {missing}" in capsys.readouterr().err
