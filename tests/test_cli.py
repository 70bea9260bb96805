"""Tests for the command-line interface."""

from datetime import date

import pytest

from quarterbell.catalog import discover_jobs
from quarterbell.cli import build_parser, main
from quarterbell.conventions import SOURCE_API, SOURCE_EXCEL
from tests.support import collect_tuples


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name, job in discover_jobs().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    parse = build_parser().parse_args
    assert parse(["render_ics", "data", "--run-date", "2024-01-02"]).run_date == date(
        2024, 1, 2
    )
    merge_args = parse(
        [
            "merge_by_source_priority",
            "data",
            "--no-use-service",
            "--priority",
            SOURCE_EXCEL,
            SOURCE_API,
        ]
    )
    assert (merge_args.use_service, merge_args.use_workbooks, merge_args.priority) == (
        False,
        True,
        [SOURCE_EXCEL, SOURCE_API],
    )
    assert parse(["load_daily_quotes", "data", "--code", "00420"]).code == "00420"


def test_runs_job_with_options_and_saves_output(spark, folder, output_dir):
    folder.add(
        "market_days",
        *({"market_date": f"2024-1-{day}", "holiday_division": "0"} for day in (1, 9)),
    )
    options = ["--run-date", "2024-01-01", "--horizon-days", "7", "--save", output_dir]
    main(["event_calendar", str(folder), *options])
    assert collect_tuples(spark.read.parquet(output_dir), "uid") == [
        ("holiday-2024-01-01",)
    ]
