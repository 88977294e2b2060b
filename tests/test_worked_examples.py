"""Edge-case tests for reports, using small inputs with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from billweave.plans import cleaning, quality, reports
from tests.support import NAN, assert_rows, write_inputs

DAY = date(2023, 1, 1)


def after(days: int) -> date:
    return DAY + timedelta(days)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_inputs(tmp_path, **tables))


def test_first_year_ends_on_day_364_and_acquisition_ends_before_first_invoice(run):
    invoices = [
        ("A", 1, "$1", DAY),
        ("A", 2, "$10", after(364)),
        ("A", 3, "$100", after(365)),
    ]
    invoices += [("A", 4, "$1000", date(1970, 1, 1))]
    expenses = [
        ("A", "$2", after(-9)),
        ("A", "$20", after(-1)),
        ("A", "$200", DAY),
        ("Prospect", "$5", DAY),
    ]
    result_df = run(
        reports.client_acquisition_cost, invoices=invoices, expenses=expenses
    )
    assert_rows(
        result_df, [("A", DAY, 22.0, 9, 11.0), ("Prospect", None, 5.0, None, 0.0)]
    )


def test_double_billing_flags_repeated_amount_on_day_7_but_not_day_8(run):
    invoices = [
        ("A", 1, "$5", DAY),
        ("A", 2, "5.00", after(7)),
        ("A", 3, "$5", after(15)),
        ("B", 4, "$5", DAY),
    ]
    assert_rows(
        run(quality.suspected_double_billing, invoices=invoices),
        [("A", 2, 5.0, after(7), 1, 7)],
    )


def test_previous_rank_is_null_after_skipped_quarter(run):
    april = date(2023, 4, 1)
    october = date(2023, 10, 1)
    invoices = [
        ("B", 1, "$5", DAY),
        ("A", 1, "$5", date(2023, 3, 31)),
        ("B", 2, "$1", april),
        ("B", 3, "$2", october),
    ]
    assert_rows(
        run(reports.top_clients_per_quarter, invoices=invoices),
        [
            (DAY, 1, "A", 5.0, None),
            (DAY, 2, "B", 5.0, None),
            (april, 1, "B", 1.0, 2),
            (october, 1, "B", 2.0, None),
        ],
    )


def test_median_averages_middle_two_values_for_even_count(run):
    # Absolute deviations from 35 are 25, 15, 5, 5, 15 and 965, and their median is 15. B has too few invoices.
    amounts = {"A": [10, 20, 30, 40, 50, 1000], "B": [10, 20, 30, 1000]}
    invoices = [
        (name, n, f"${amount}", DAY)
        for name, values in amounts.items()
        for n, amount in enumerate(values)
    ]
    result_df = run(quality.invoice_amount_outliers, invoices=invoices)
    assert_rows(result_df, [("A", 5, DAY, 1000.0, 35.0, 0.6745 * 965 / 15)])


def test_expense_matches_same_day_invoice(run):
    invoices = [("A", 9, "TBD", DAY), ("A", 8, "$1", DAY), ("A", None, "$1", after(5))]
    result_df = run(
        reports.expense_to_next_invoice,
        invoices=invoices,
        expenses=[("A", "$1", DAY), ("A", "$2", after(1))],
    )
    assert_rows(
        result_df, [("A", DAY, 1.0, 8, DAY, 0), ("A", after(1), 2.0, None, None, None)]
    )


def test_invoice_number_gap_detection_starts_at_1(run):
    invoices = [("A", number) for number in (0, 3, 3, 4, 6)] + [("B", 1), ("B", 2)]
    assert_rows(
        run(quality.invoice_number_gaps, invoices=invoices),
        [("A", 1, 2, 2), ("A", 5, 5, 1)],
    )


def test_cohort_retention_omits_quarters_without_invoices(run):
    invoices = [
        ("A", 1, "$1", DAY),
        ("B", 1, "$2", date(2023, 3, 31)),
        ("B", 2, "-$4", date(2023, 7, 1)),
    ]
    result_df = run(reports.client_cohort_retention, invoices=invoices)
    assert_rows(result_df, [(DAY, 0, 2, 2, 3.0, 1.0), (DAY, 2, 2, 1, -4.0, 0.5)])


def test_prior_year_value_looks_back_exactly_twelve_months(run):
    invoices = [
        ("A", 1, "$10", date(2023, 12, 31)),
        ("A", 2, "$100", date(2024, 1, 31)),
    ]
    assert_rows(
        run(
            reports.monthly_client_statement,
            invoices=invoices,
            expenses=[("A", "$1", DAY)],
        ),
        [
            ("A", DAY, 0.0, 1.0, -1.0, None),
            ("A", date(2023, 12, 1), 10.0, 0.0, 9.0, None),
            ("A", date(2024, 1, 1), 100.0, 0.0, 109.0, 0.0),
        ],
    )


def test_allocation_weights_by_positive_hours_and_falls_back_to_client_level(run):
    entries = [
        ("Ann", "ROOF", "A", 3.0),
        ("Bo", "WALL", "A", 1.0),
        ("Bo", "WALL", "A", -1.0),
        ("Bo", "DOOR", "B", 0.0),
    ]
    tables = {
        "invoices": [("A", 1, "$100", DAY)],
        "expenses": [("B", "$7", DAY)],
        "time_entries": entries,
    }
    assert_rows(
        run(reports.project_revenue_allocation, **tables),
        [
            ("A", "ROOF", 3.0, 75.0, 0.0),
            ("A", "WALL", 1.0, 25.0, 0.0),
            ("B", None, 0.0, 0.0, 7.0),
        ],
    )


def test_location_backfill_ranks_by_project_count_not_row_count(run):
    projects = [("ROOF", "A", 1.0, 9.0)] * 3 + [
        ("ROOF", "A", 2.0, 3.0),
        ("WALL", "A", 2.0, 3.0),
    ]
    projects += [
        ("DOOR", "A", 0.0, 0.0),
        ("DOOR", "A", 90.5, 1.0),
        ("DOOR", "B", NAN, 1.0),
    ]
    assert_rows(
        run(cleaning.backfill_project_locations, projects=projects),
        [
            ("ROOF", "A", 1.0, 9.0, "project"),
            ("WALL", "A", 2.0, 3.0, "project"),
            ("DOOR", "A", 2.0, 3.0, "customer"),
            ("DOOR", "B", 0.0, 0.0, "placeholder"),
        ],
    )


def test_main_client_ties_are_broken_by_name(run):
    entries = [
        ("Ann", None, "B", 2.0),
        ("Ann", None, "A", 2.0),
        ("Ann", None, "C", 0.0),
        ("Bo", None, "B", 6.0),
    ]
    result_df = run(
        reports.employee_workload, time_entries=entries, invoices=[("B", 1, "$80", DAY)]
    )
    assert_rows(result_df, [("Ann", 4.0, 2, "A", 20.0), ("Bo", 6.0, 1, "B", 60.0)])


def test_rollup_distinguishes_null_names_from_subtotals(run):
    assert_rows(
        run(
            reports.hours_rollup,
            time_entries=[("Ann", "ROOF", "A", 2.0)] * 2 + [(None, "ROOF", "A", None)],
        ),
        [
            ("employee", "A", "ROOF", "Ann", 1, 2.0),
            ("employee", "A", "ROOF", None, 1, None),
            ("project", "A", "ROOF", None, 2, 2.0),
            ("customer", "A", None, None, 2, 2.0),
            ("total", None, None, None, 2, 2.0),
        ],
    )


def test_quality_profile_counts_raw_rows_and_accepts_boundary_latitude(run):
    projects = [
        ("ROOF ", "A", 90.0, 0.0),
        ("ROOF ", "A", 90.0, -0.0),
        ("", None, 90.5, NAN),
    ]
    assert_rows(
        run(quality.feed_quality_profile, projects=projects)
        .filter("feed = 'projects'")
        .drop("feed"),
        [
            ("project_name", 3, 1, 0, 2, 3),
            ("customer_name", 3, 1, 1, 1, 0),
            ("lat", 3, 1, 0, 2, 1),
            ("lon", 3, 1, 0, 2, 1),
        ],
    )
