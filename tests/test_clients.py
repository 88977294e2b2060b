"""Tests for the client reports and the project hours join, using hand-computed expected results."""

from billweave.reports.clients import (
    client_roi,
    top_clients_by_billing,
    top_clients_by_roi,
)
from billweave.reports.hours import project_hours, drop_location
from tests.support import NAN, assert_rows, create_df

BILLING_SCHEMA = "Customer_Name string, Amount double"
HOURS_SCHEMA = "Customer_Name string, Hours double"


def test_top_clients_by_billing_parses_currency_strings(spark):
    rows = [
        ("North", "$1,000"),
        ("South", "$1,200"),
        ("North", "$250.50"),
        ("West", "TBD"),
    ]
    assert_rows(
        top_clients_by_billing(
            create_df(spark, "Customer_Name string, Amount string", rows)
        ),
        [("North", 1250.5)],
    )


def test_ranks_nan_first_null_last_and_breaks_ties_by_name(spark):
    invoices_df = create_df(
        spark,
        BILLING_SCHEMA,
        [
            ("none", None),
            ("b", 5.0),
            ("a", 5.0),
            (None, 5.0),
            ("nan", NAN),
            ("c", -1.0),
        ],
    )
    ranked_names = [
        row.customer_name
        for row in top_clients_by_billing(invoices_df, count=10).collect()
    ]
    assert ranked_names == ["nan", None, "a", "b", "c", "none"]


def test_top_clients_by_roi_ranks_by_ratio_not_total(spark):
    invoices_df = create_df(
        spark, BILLING_SCHEMA, [("North", 600.0), ("North", 300.0), ("South", 120.0)]
    )
    entries_df = create_df(
        spark, HOURS_SCHEMA, [("North", 20.0), ("North", 10.0), ("South", 2.0)]
    )
    assert_rows(
        top_clients_by_roi(invoices_df, entries_df), [("South", 120.0, 2.0, 60.0)]
    )


def test_roi_requires_both_feeds_and_nonzero_hours(spark):
    invoices_df = create_df(
        spark,
        BILLING_SCHEMA,
        [("idle", 9.0), ("billed only", 9.0), (None, 9.0), ("text", 9.0)],
    )
    entry_rows = [
        ("idle", "2"),
        ("idle", "-2"),
        ("worked only", "1"),
        (None, "1"),
        ("text", "4.5"),
        ("text", "n/a"),
    ]
    entries_df = create_df(spark, "Customer_Name string, Hours string", entry_rows)
    assert_rows(
        client_roi(invoices_df, entries_df),
        [("idle", 9.0, 0.0, None), ("text", 9.0, 4.5, 2.0)],
    )


def test_project_join_fans_out_per_location_even_when_location_is_dropped(spark):
    projects_df = create_df(
        spark,
        "projects",
        [("ROOF", "A", 1.0, 2.0), ("ROOF", "A", 3.0, 4.0), (None, "A", 5.0, 6.0)],
    )
    entries_df = create_df(
        spark,
        "time_entries",
        [("Ann", "ROOF", "A", 8.0), ("Bo", "ROOF", "B", 1.0), ("Cy", None, "A")],
    )
    assert_rows(
        drop_location(project_hours(projects_df, entries_df)),
        [("ROOF", "A", "Ann", 8.0)] * 2,
    )
