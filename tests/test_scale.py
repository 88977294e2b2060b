"""Test that the core jobs scale on a cluster: scan pruning, skew handling and safe task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from billweave.cleaning.feeds import clean
from billweave.graph import build, merge, views
from billweave.graph.store import GraphStore, read_stored_graph
from billweave.plans import cleaning, quality, reports
from billweave.reports.hours import project_hours
from billweave.session import session_settings
from billweave.sources.feeds import read_feed
from billweave.sources.scratch import materialize_counted
from tests.support import assert_rows, run_and_get_plan, write_inputs


@pytest.fixture
def small_tasks(spark, as_if_large):
    """Lower the AQE partition size thresholds so that a hot key in test data is detected as skewed."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def hot_feeds(spark):
    """Return cleaned projects, invoices and time entries, with a third of the input on one client and project."""
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 2000)) AS customer_name",
        "customer_name AS project_name",
        "string(id) AS employee_name",
        "id",
    )
    return (
        clean(df.selectExpr("project_name", "customer_name", "1D AS lat", "2D AS lon")),
        clean(
            df.selectExpr(
                "customer_name",
                "id AS invoice_number",
                "'$5' AS amount",
                "DATE '2024' invoice_date",
            )
        ),
        clean(
            df.selectExpr(
                "employee_name", "project_name", "customer_name", "8D AS hours"
            )
        ),
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_highest_roi_client_avoids_global_sort(spark, small_dir):
    plan = run_and_get_plan(reports.highest_roi_client(spark, small_dir))
    assert (
        "TakeOrderedAndProject" in plan
        and "partial_sum" in plan
        and "rangepartitioning" not in plan
    )


def test_scans_prune_columns_and_push_down_filters(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        unmatched_plan = run_and_get_plan(
            quality.unmatched_time_entries(spark, small_dir)
        )
        rejected_plan = run_and_get_plan(
            build.rejected_rows(
                {"time_entries": read_feed(spark, small_dir, "time_entries")}
            )
        )
    assert (
        "ReadSchema: struct<project_name:string>" in unmatched_plan
        and not re.search("ReadSchema.*lat", unmatched_plan)
    )
    assert (
        "PushedFilters: [Or(IsNull(employee_name),IsNull(customer_name))]"
        in rejected_plan
    )


def test_report_on_cleaned_tables_shuffles_only_aggregates(
    spark, awkward_dir, tmp_path
):
    cleaning.clean_invoices(spark, awkward_dir, str(tmp_path))
    totals = reports.billed_per_client(spark, str(tmp_path))
    assert run_and_get_plan(totals).count("Exchange") == 1
    assert_rows(totals, reports.billed_per_client(spark, awkward_dir))


def test_raw_feed_takes_precedence_over_possibly_stale_cleaned_table(
    spark, awkward_dir, tmp_path
):
    cleaning.clean_invoices(spark, awkward_dir, str(tmp_path))
    assert_rows(
        reports.billed_per_client(
            spark, write_inputs(tmp_path, invoices=[("A", 1, "$5")])
        ),
        [("A", 5.0)],
    )


def test_project_hours_uses_skew_join_for_hot_project(hot_feeds, small_tasks):
    projects, _, entries = hot_feeds
    assert "skew=true" in run_and_get_plan(project_hours(projects, entries))


def test_edge_listing_uses_skew_join_for_hot_customer(hot_feeds, small_tasks):
    assert "skew=true" in run_and_get_plan(
        views.edge_listing(build.compute_graph(*hot_feeds))
    )


def test_task_retries_do_not_double_count_rows(spark):
    materialized_df, even_count = materialize_counted(
        fail_first_task_attempt(spark.range(0, 1000, numPartitions=4)),
        col("id") % 2 == 0,
    )
    assert (materialized_df.count(), even_count) == (1000, 500)


def test_task_retries_do_not_change_merged_ids_or_hours(spark, small_dir, tmp_path):
    entries = read_feed(spark, small_dir, "time_entries")
    stored_graph = read_stored_graph(spark, small_dir)
    baseline_graph, retried_graph = (
        merge.merge_time_entries(
            GraphStore(spark, str(tmp_path / name), stored_graph), df
        ).graph
        for name, df in [
            ("calm", entries),
            ("troubled", fail_first_task_attempt(entries.repartition(3))),
        ]
    )
    assert_rows(retried_graph.nodes, baseline_graph.nodes)
    assert_rows(retried_graph.edges, baseline_graph.edges)
