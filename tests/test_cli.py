"""Tests for the command-line interface."""

import pytest

from wardsignal import cli
from wardsignal.models.families import BoostedTrees


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert {
        "training_table",
        "records_to_report",
        "follow_chart",
    } <= cli.discover_jobs().keys()
    assert "ensure_model" not in cli.discover_jobs()
    assert all(name in help_text for name in cli.discover_jobs())


def test_parses_options_by_type():
    arguments = [
        "train_risk_model",
        "folder",
        "--seed",
        "3",
        "--settings",
        '{"trees": 5}',
    ]
    parsed_args = cli.build_parser().parse_args(arguments)
    assert (parsed_args.seed, parsed_args.settings) == (3, BoostedTrees(trees=5))


@pytest.mark.parametrize("arguments", [["training_table"], ["follow_chart", "folder"]])
def test_exits_on_missing_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)


def test_runs_job_with_custom_study_config(spark, hospital, tmp_path, capsys):
    hospital.stay("here")
    hospital.stay("there", loc_facility_cd="77")
    study_path = tmp_path / "study.json"
    output_path = str(tmp_path / "result")
    study_path.write_text('{"main_facility": "77"}')
    cli.main(
        [
            "cohort_anchors",
            hospital.write(),
            "--study",
            str(study_path),
            "--to-parquet",
            output_path,
        ]
    )
    assert [row.encntr_id for row in spark.read.parquet(output_path).collect()] == [
        "there"
    ]
    assert "control:there" in capsys.readouterr().out


def test_missing_table_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="source_table_audit: table clinical_event is missing"
    ):
        cli.main(["source_table_audit", str(tmp_path)])
