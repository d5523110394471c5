"""Tests for the CLI, run with the shared test SparkSession."""

import csv
import shutil

import pytest

from rationcast.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_pipeline_stages_read_and_write_configured_paths(run, awkward_dir, tmp_path):
    project_args = ("--project", tmp_path / "project")
    run("prepare", "--data", awkward_dir, *project_args, "--history", "past_only")
    run("export", tmp_path / "project/training_table", tmp_path / "training.csv")
    model_args = ("--model", tmp_path / "model")
    table_args = ("--training-table", tmp_path / "training.csv")
    assert "mae_kits" in run("train", *project_args, *table_args, *model_args)
    assert "NO JUNE" in run("predict", *project_args, *model_args)
    assert "plan_bad_predictions" in run(
        "validate", "--data", awkward_dir, *project_args
    )
    assert "2026-06-01" in run("dashboard", *project_args)
    view_output = run(
        "view", *project_args, "--districts", "NO JUNE", "--month", "2026-06-01"
    )
    assert "Historical P90" in view_output and view_output.count(" top|") == 1
    assert "route_km" in run("ship", "--data", awkward_dir, *project_args)

    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/weather_bulletins.parquet", tmp_path / "inbox")
    run(
        "stream",
        "rescoring",
        "--weather-bulletins",
        tmp_path / "inbox",
        *project_args,
        *model_args,
    )
    predictions_dir = tmp_path / "project/streams/rescoring/model-1-input-1/predictions"
    assert (predictions_dir / "_versions/v000002").is_dir()

    run("prepare", "--data", awkward_dir, *project_args)
    with pytest.raises(
        SystemExit, match="has current_row history features, but past_only"
    ):
        run("predict", *project_args, *model_args)


def test_circle_predictions_are_written_next_to_custom_plan_path(
    run, awkward_dir, tmp_path
):
    path_args = (
        "--project",
        tmp_path / "project",
        "--district-plan",
        tmp_path / "out/plan",
    )
    run("plan-estimates", "--data", awkward_dir, *path_args)
    assert sorted(path.name for path in tmp_path.glob("out/*")) == [
        "circle_predictions",
        "plan",
    ]


def test_query_results_can_be_written_as_csv(run, awkward_dir, tmp_path):
    run("query", "next_period", "--data", awkward_dir, "--csv", tmp_path)
    (csv_path,) = tmp_path.glob("*.csv")
    (row,) = csv.DictReader(csv_path.read_text().splitlines())
    assert row["timeperiod"] == "2026_06"


def test_missing_model_exits_with_clear_error(run, tmp_path):
    with pytest.raises(SystemExit, match="Nothing is published at .*model"):
        run("predict", "--project", tmp_path)
