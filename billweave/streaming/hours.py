"""Streaming jobs that maintain the hours extract and the graph's staffing edges.

Adaptive execution is disabled in stateful streaming queries. Each batch is therefore materialized and
joined to the projects in the job's own session, where skewed project keys are split across tasks as usual.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from billweave.cleaning.feeds import clean
from billweave.functions.numbers import strict_sum
from billweave.graph import build, model
from billweave.operators.joins import join_skewed, union_all
from billweave.reports.hours import project_hours
from billweave.sources.commits import Commit, TableSpec
from billweave.sources.scratch import discard, materialize
from billweave.streaming.job import UpsertJob, deduplicate_stream


class HoursExtractJob(UpsertJob):
    """Appends each distinct time entry to the extract, once per matching project row."""

    EXTRACT = TableSpec(
        "hours_extract",
        "project_name string, customer_name string, lat double, lon double, employee_name string, hours double",
    )

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        raw_projects: DataFrame,
        interval: str | None = None,
    ):
        super().__init__(spark, out_dir, interval)
        self._projects = materialize(clean(raw_projects))

    def start(self, raw_entries: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw time entries."""
        return self._launch_upserts(deduplicate_stream(raw_entries), "append")

    def result(self) -> DataFrame:
        return self.log.read(self.EXTRACT)

    def _write(self, commit: Commit, batch: DataFrame) -> None:
        entries = materialize(batch, self.spark)
        commit.write(self.EXTRACT.name, project_hours(self._projects, entries))
        discard(entries)


class StaffingEdgesJob(UpsertJob):
    """Maintains the Employee and Customer nodes, the WORKED_FOR edges and the hours on WORKED_ON edges."""

    EMPLOYEES = TableSpec(
        model.EMPLOYEE, "employee_name string", key=("employee_name",)
    )
    CUSTOMERS = TableSpec(
        model.CUSTOMER, "customer_name string", key=("customer_name",)
    )
    WORKED_FOR = TableSpec(
        model.WORKED_FOR,
        "employee_name string, customer_name string",
        key=("employee_name", "customer_name"),
    )
    WORKED_ON = TableSpec(
        model.WORKED_ON,
        "employee_name string, project_name string, hours double",
        key=("employee_name", "project_name"),
        totals={"hours": strict_sum},
    )
    REJECTS = TableSpec(
        build.REJECTS, "feed string, missing_key string, row_json string"
    )

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        raw_projects: DataFrame,
        interval: str | None = None,
    ):
        super().__init__(spark, out_dir, interval)
        self._projects = materialize(build.known_projects(raw_projects))

    def start(self, raw_entries: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw time entries."""
        return self._launch_upserts(deduplicate_stream(raw_entries), "append")

    def result(self) -> DataFrame:
        return union_all(
            self.log.read(table)
            .withColumnRenamed(table.key[1], "target_name")
            .select(lit(table.name).alias("edge_type"), "*")
            for table in (self.WORKED_FOR, self.WORKED_ON)
        )

    def _write(self, commit: Commit, batch: DataFrame) -> None:
        entries = materialize(batch, self.spark)
        assignments = materialize(build.assignment_facts(entries))
        hours = build.aggregate_project_hours(assignments)
        updates = [
            (self.EMPLOYEES, build.distinct_keys(assignments, model.EMPLOYEE)),
            (self.CUSTOMERS, build.distinct_keys(assignments, model.CUSTOMER)),
            (
                self.WORKED_FOR,
                build.distinct_keys(assignments, model.EMPLOYEE, model.CUSTOMER),
            ),
            (
                self.WORKED_ON,
                join_skewed(hours, self._projects, "project_name", "left_semi"),
            ),
        ]
        commit.write_all(
            {
                **{
                    table.name: self.log.upsert(commit, table, df)
                    for table, df in updates
                },
                self.REJECTS.name: build.to_quarantine_rows(
                    build.rejected_rows({"time_entries": entries})
                ),
            }
        )
        discard(entries, assignments)
