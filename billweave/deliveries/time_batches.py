"""Incrementally load WORKED_ON hours, processing each time entry file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, percentile_approx

from billweave.deliveries.records import (
    QUARANTINED_LINES_SCHEMA,
    arrival_order,
    parse_feed_records,
    header_error,
    quarantined_lines,
    filter_valid_records,
)
from billweave.functions.numbers import strict_sum
from billweave.graph.build import REQUIRED_KEYS, known_projects
from billweave.operators.joins import join_skewed
from billweave.sources.commits import CommitLog, TableSpec
from billweave.sources.schemas import PROJECT_KEY, TIME_ENTRIES
from billweave.sources.scratch import discard, materialize

WORKED_ON = TableSpec(
    "WORKED_ON",
    "employee_name string, project_name string, hours double, batch_count bigint",
    key=("employee_name", "project_name"),
    totals={"hours": strict_sum, "batch_count": F.sum},
)
# Tracks every processed file. The outcome is 'applied', 'sent_again', or a header error code.
FILES = TableSpec("files", "file_id bigint, file_name string, outcome string")
QUARANTINED_LINES = TableSpec("quarantined_lines", QUARANTINED_LINES_SCHEMA)


class TimeBatchLoader:
    """Adds each time entry file's hours to the WORKED_ON table.

    Reprocessing a file would double-count its hours, so the hours and the processed-files table are
    published in one commit. If several valid files share a name, only the first is applied.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = CommitLog(spark, root)

    def worked_on(self) -> DataFrame:
        """Return total hours (null if any input was null) and the source file count per employee and project."""
        return self.log.read(WORKED_ON)

    def load(self, files: DataFrame, projects: DataFrame) -> None:
        """Load the files that have not been processed yet. Runs must follow file arrival order."""
        files = files.filter(col("feed") == TIME_ENTRIES.name)
        commit = self.log.begin()
        outcomes = commit.write(FILES.name, self._outcomes(files))
        files_to_apply = files.join(
            outcomes.filter("outcome = 'applied'"), "file_id", "left_semi"
        )
        records = materialize(
            parse_feed_records(
                files_to_apply, TIME_ENTRIES, REQUIRED_KEYS[TIME_ENTRIES.name]
            )
        )
        hours = join_skewed(
            _aggregate_new_hours(filter_valid_records(records)),
            known_projects(projects),
            "project_name",
            "left_semi",
        )
        commit.write_all(
            {
                WORKED_ON.name: self.log.upsert(commit, WORKED_ON, hours),
                QUARANTINED_LINES.name: quarantined_lines(records),
            }
        )
        commit.publish()
        discard(records)

    def catch_up(self, files: DataFrame, projects: DataFrame, num_runs: int) -> None:
        """Process a backlog in ``num_runs`` runs of similar size, so that a failure loses at most one run's work."""
        files = files.filter(col("feed") == TIME_ENTRIES.name)
        projects = materialize(projects.select(*PROJECT_KEY).distinct())
        if num_runs > 1:
            arrival_seconds = expr(
                "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
            )
            cutoffs = files.agg(
                percentile_approx(
                    arrival_seconds, [run / num_runs for run in range(1, num_runs)]
                )
            ).first()[0]
            for cutoff in sorted(set(cutoffs or [])):
                self.load(files.filter(arrival_seconds <= cutoff), projects)
        self.load(files, projects)
        discard(projects)

    def _outcomes(self, files: DataFrame) -> DataFrame:
        """Return the outcome of each new file, to append to the processed-files table."""
        processed_files = self.log.read(FILES)
        new_files = files.select(
            "file_id", "file_name", "received_at", header_error().alias("problem")
        ).join(processed_files, "file_id", "left_anti")
        first_arrivals = (
            new_files.filter(col("problem").isNull())
            .groupBy("file_name")
            .agg(F.min(arrival_order())["file_id"].alias("file_id"))
            .join(
                processed_files.filter("outcome = 'applied'"), "file_name", "left_anti"
            )
            .select("file_id", lit("applied").alias("outcome"))
        )
        outcome = coalesce("problem", "outcome", lit("sent_again"))
        return new_files.join(first_arrivals, "file_id", "left").select(
            "file_id", "file_name", outcome.alias("outcome")
        )


def _aggregate_new_hours(entries: DataFrame) -> DataFrame:
    """Sum hours per employee and project, deduplicating entries within each file but not across files."""
    return (
        entries.select("file_id", *TIME_ENTRIES.columns)
        .distinct()
        .groupBy("file_id", *WORKED_ON.key)
        .agg(strict_sum("hours").alias("hours"))
        .groupBy(*WORKED_ON.key)
        .agg(strict_sum("hours").alias("hours"), count("*").alias("batch_count"))
    )
