"""Daily batch pipeline that builds cleaned tables, extracts, reports and the property graph from four CSV feeds."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billweave.cleaning.feeds import CLEANED_FOLDER, clean, clean_by_project
from billweave.graph.build import GRAPH_FEEDS, rebuild_graph, rejected_rows
from billweave.operators.joins import count_rows, union_all
from billweave.reports.clients import top_clients_by_billing, top_clients_by_roi
from billweave.reports.hours import project_hours, drop_location
from billweave.session import run_concurrently, sparing_disk
from billweave.sources.csv_files import read_feed_csv, write_extract
from billweave.sources.feeds import MALFORMED_FOLDER
from billweave.sources.paths import join_path
from billweave.sources.schemas import FEEDS, PROJECT_KEY
from billweave.sources.scratch import frees_scratch, materialize, scratch_scope
from billweave.sources.tables import write_table, write_tables

PROJECTS_EXTRACT_NAME = "task_management"
HOURS_EXTRACT_NAME = "hours_per_project_per_employee"
HOURS_NO_LOCATION_EXTRACT_NAME = "hours_per_project_per_employee_no_location"
HIGHEST_BILLED_REPORT_NAME = "highest_billed_client"
HIGHEST_ROI_REPORT_NAME = "highest_roi_client"


@dataclass(frozen=True)
class BatchRun:
    """The outputs of a batch run by name, and a ``summary`` with the ``row_count`` per ``output_name``."""

    outputs: dict[str, DataFrame]
    summary: DataFrame


@scratch_scope()
def run_batch(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    file_names: Mapping[str, str] | None = None,
) -> BatchRun:
    """Read the feeds from ``input_dir``, rebuild the graph in ``out_dir``, and overwrite these subfolders::

        cleaned/           one Parquet table per feed
        malformed_lines/   the unparseable lines of each feed
        extracts/          the three CSV extracts
        answers/           the highest-billed and highest-ROI client reports
        graph/             one table per label and edge type, and the rejected rows
        summary/           the row count of every output

    Each feed is read from the file or folder ``<feed>.csv``, unless overridden in ``file_names``. A
    missing feed or an invalid header fails the run before any table, extract or report is modified.
    No output depends on a previous run, so an interrupted run can safely be rerun.
    """
    file_names = {name: f"{name}.csv" for name in FEEDS} | dict(file_names or {})
    with sparing_disk(spark):
        rejected = _clean_feeds(spark, input_dir, out_dir, file_names)
        cleaned = {
            name: spark.read.parquet(join_path(out_dir, CLEANED_FOLDER, name))
            for name in FEEDS
        }
        tasks = {
            "hours": partial(
                materialize, project_hours(cleaned["projects"], cleaned["time_entries"])
            ),
            "answers": partial(_write_reports, cleaned, join_path(out_dir, "answers")),
            "graph": partial(
                rebuild_graph,
                *[cleaned[name] for name in GRAPH_FEEDS],
                rejected,
                out_dir,
            ),
        }
        hours, reports, graph = run_concurrently(spark, tasks).values()
        # The extracts are by far the largest outputs, so write them once shuffle files no longer use disk space.
        extract_sources, extracts = _write_extracts(
            cleaned["projects"], hours, join_path(out_dir, "extracts")
        )
    # The cleaned projects are listed under the name of their extract.
    tables = (
        {name: df for name, df in cleaned.items() if name != "projects"}
        | reports
        | graph
    )
    return BatchRun(
        extracts | tables,
        write_table(count_rows(extract_sources | tables), out_dir, "summary"),
    )


@frees_scratch
def _clean_feeds(
    spark: SparkSession, input_dir: str, out_dir: str, file_names: Mapping[str, str]
) -> DataFrame:
    """Write the cleaned feeds and return the raw rows that the graph rejects. Other raw rows are not retained."""
    malformed_dir = join_path(out_dir, MALFORMED_FOLDER)
    read_tasks = {
        name: partial(
            read_feed_csv,
            spark,
            join_path(input_dir, file_name),
            FEEDS[name],
            join_path(malformed_dir, name),
        )
        for name, file_name in file_names.items()
    }
    raw = run_concurrently(spark, read_tasks)
    cleaned = {name: clean(df) for name, df in raw.items() if name != "time_entries"}
    # This sort order compresses much better, both in the output table and in downstream shuffles.
    entries = union_all(clean_by_project(raw["time_entries"])).sortWithinPartitions(
        *PROJECT_KEY, "employee_name"
    )
    write_tables(
        cleaned | {"time_entries": entries}, join_path(out_dir, CLEANED_FOLDER)
    )
    return materialize(rejected_rows(raw))


def _write_extracts(
    projects: DataFrame, hours: DataFrame, folder: str
) -> tuple[dict[str, DataFrame], ...]:
    """Write the CSV extracts. Return their Parquet-backed sources (fast to count) and the CSVs as read back."""
    extracts = {
        PROJECTS_EXTRACT_NAME: projects,
        HOURS_EXTRACT_NAME: hours,
        HOURS_NO_LOCATION_EXTRACT_NAME: drop_location(hours),
    }
    write_tasks = {
        name: partial(write_extract, df, folder, name) for name, df in extracts.items()
    }
    return extracts, run_concurrently(hours.sparkSession, write_tasks)


def _write_reports(
    cleaned: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    reports = {
        HIGHEST_BILLED_REPORT_NAME: top_clients_by_billing(cleaned["invoices"]),
        HIGHEST_ROI_REPORT_NAME: top_clients_by_roi(
            cleaned["invoices"], cleaned["time_entries"]
        ),
    }
    return write_tables(reports, folder)
