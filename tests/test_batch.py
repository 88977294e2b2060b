"""Tests for the daily batch run and the CLI."""

import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from billweave import batch
from billweave.batch import run_batch
from billweave.cli import find_jobs, main
from billweave.plans import graph_analysis, graph_loads
from billweave.sources.csv_files import read_feed_csv, write_extract
from billweave.sources.paths import exists
from tests.support import SimulatedCrash, assert_rows, crash_before_publishing

FEED_LINES = {
    "projects": [
        "Project_Name,Customer_Name,lat,lon",
        "WALL,North,1.5,2.5",
        "WALL,North,1.5,2.5",
        "ROOF,North,3.5,",
        "ROOF,South,,",
        ",South,,9.5",
    ],
    "invoices": [
        "Customer_Name,Invoice_Number,Amount,Date",
        'North,1,"$1,000.00",2024-01-05',
        "North,2,$120,2024-02-05",
        "South,2,$120,2024-02-05",
        "West,1,$7,2024-03-05",
        "South,3,TBD,2024-03-05",
    ],
    "expenses": ["Customer_Name,Amount,Date", "Prospect,$16.59,2024-01-30"],
    "time_entries": [
        "Employee_Name,Project_Name,Customer_Name,Hours",
        "Ann,ROOF,North,30",
        "Ann,ROOF,North,30",
        "Ann,ROOF,South,2",
        "Bo,WALL,North,5",
        "Bo,WALL,North,",
        "Cy,UNLISTED,North,5",
    ],
}

EXPECTED_COUNTS = {
    "task_management": 4,
    "invoices": 5,
    "expenses": 1,
    "time_entries": 5,
    "hours_per_project_per_employee": 4,
    "hours_per_project_per_employee_no_location": 4,
    "highest_billed_client": 1,
    "highest_roi_client": 1,
    "graph_rejects": 2,
    "Customer": 3,
    "Project": 2,
    "Employee": 3,
    "Invoice": 3,
    "OWNS": 3,
    "HAS_INVOICE": 4,
    "WORKED_FOR": 4,
    "WORKED_ON": 2,
}


@pytest.fixture
def input_dir(tmp_path):
    feed_dir = tmp_path / "in"
    feed_dir.mkdir()
    for feed, lines in FEED_LINES.items():
        (feed_dir / f"{feed}.csv").write_text("\r\n".join(lines))
    return feed_dir


def test_batch_writes_all_outputs_and_is_idempotent(spark, input_dir, tmp_path):
    out_dir = tmp_path / "out"
    for _ in range(2):
        result = run_batch(spark, str(input_dir), str(out_dir))
        assert_rows(result.summary, EXPECTED_COUNTS.items())

    def read_output(name):
        return spark.read.parquet(str(out_dir / name))

    assert_rows(read_output("answers/highest_billed_client"), [("North", 1120.0)])
    assert_rows(
        read_output("answers/highest_roi_client"), [("South", 120.0, 2.0, 60.0)]
    )
    assert_rows(
        read_output("graph/Customer"),
        [("North", 3.5, 0.0), ("South", 0.0, 0.0), ("West", None, None)],
    )
    assert_rows(
        read_output("graph/WORKED_ON"), [("Ann", "ROOF", 32.0), ("Bo", "WALL", None)]
    )
    assert_rows(
        read_output("cleaned/expenses"), [("Prospect", 16.59, date(2024, 1, 30))]
    )
    assert {
        row.feed: json.loads(row.row_json)
        for row in read_output("graph/graph_rejects").collect()
    } == {
        "projects": {"customer_name": "South", "lon": 9.5},
        "invoices": {
            "customer_name": "South",
            "invoice_number": 3,
            "amount": "TBD",
            "invoice_date": "2024-03-05",
        },
    }
    extract_df = spark.read.csv(
        str(out_dir / "extracts/hours_per_project_per_employee_no_location"),
        header=True,
    )
    assert extract_df.columns == [
        "Project_Name",
        "Customer_Name",
        "Employee_Name",
        "Hours",
    ]
    assert extract_df.count() == 4


def test_staged_feeds_are_deleted_before_writing_extracts(
    spark, input_dir, tmp_path, monkeypatch
):
    staged_files, remaining_files = [], []

    def spy_read_feed_csv(*args):
        df = read_feed_csv(*args)
        staged_files.extend(df.inputFiles())
        return df

    def spy_write_extract(*args):
        remaining_files.append([file for file in staged_files if exists(spark, file)])
        return write_extract(*args)

    monkeypatch.setattr(batch, "read_feed_csv", spy_read_feed_csv)
    monkeypatch.setattr(batch, "write_extract", spy_write_extract)
    assert_rows(
        run_batch(spark, str(input_dir), str(tmp_path / "out")).summary,
        EXPECTED_COUNTS.items(),
    )
    assert staged_files and remaining_files == [[], [], []]


def test_batch_and_graph_jobs_share_the_same_graph(spark, input_dir, tmp_path):
    feed_dir = str(input_dir)
    out_dir = str(tmp_path / "out")

    def assert_project_hours(hours):
        summary_df = graph_analysis.graph_customer_summary(spark, out_dir).select(
            "customer_name", "project_hours"
        )
        assert_rows(summary_df, [("North", hours), ("South", hours), ("West", 0.0)])

    run_batch(spark, feed_dir, out_dir)
    assert_project_hours(32.0)
    graph_loads.graph_merge_time_entries(spark, feed_dir, out_dir)
    with crash_before_publishing(), pytest.raises(SimulatedCrash):
        graph_loads.graph_rebuild(spark, feed_dir, out_dir)
    assert_project_hours(64.0)
    graph_loads.graph_rebuild(spark, feed_dir, out_dir)
    graph_loads.graph_append_projects(spark, feed_dir, out_dir)
    assert_project_hours(32.0)
    assert graph_loads.graph_wipe(spark, feed_dir, out_dir).isEmpty()
    assert graph_analysis.graph_customer_summary(spark, out_dir).isEmpty()


@pytest.mark.parametrize("file_name", ["missing.csv", "projects.csv"])
def test_batch_fails_fast_on_missing_feed_or_invalid_header(
    spark, input_dir, tmp_path, file_name
):
    with pytest.raises((AnalysisException, ValueError)):
        run_batch(spark, str(input_dir), str(tmp_path / "out"), {"invoices": file_name})
    assert not any(
        (tmp_path / "out" / name).exists() for name in ("extracts", "answers", "graph")
    )


def test_batch_command_accepts_file_overrides_and_prints_results(
    spark, input_dir, tmp_path, capsys
):
    (input_dir / "Billing - May.csv").write_text(
        f"{FEED_LINES['invoices'][0]}\nSouth,1,$77,2024-05-05\n"
    )
    main(
        [
            "batch",
            str(input_dir),
            str(tmp_path / "out"),
            "--file",
            "invoices=Billing - May.csv",
        ]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|South|77.0|\n" in stdout
    assert "|South|77.0|2.0|38.5|\n" in stdout


def test_run_command_writes_result(spark, input_dir, tmp_path, capsys):
    main(["run", "highest_billed_client", str(input_dir), str(tmp_path / "out")])
    assert "North" in capsys.readouterr().out
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/highest_billed_client_result")),
        [("North", 1120.0)],
    )


def test_run_command_passes_options_to_job(spark, input_dir, capsys):
    main(["run", "highest_billed_client", str(input_dir), "--set", "count=2"])
    stdout = capsys.readouterr().out
    assert "North" in stdout and "South" in stdout and "West" not in stdout


def test_list_command_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == find_jobs().keys()


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^- `(\w+)`: ", readme, re.MULTILINE)) == find_jobs().keys()


def test_describe_command_shows_job_options(capsys):
    main(["describe", "client_churn_risk"])
    assert "--set cutoff=2024-07-01" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_job", "in"],
        ["run", "client_churn_risk", "in", "--set", "cutoff=soon"],
        ["run", "client_churn_risk", "in", "--set", "count=3"],
        ["batch", "in", "out", "--file", "bills=x.csv"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
