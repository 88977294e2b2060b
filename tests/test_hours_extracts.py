"""The hours extracts clean and join the time entries with one shuffle."""

import re
from unittest.mock import patch

import pytest

from billweave.cleaning.feeds import clean
from billweave.operators import joins
from billweave.operators.joins import SkewSplit, repartition_with_skew_split
from billweave.plans import cleaning
from billweave.reports.hours import project_hours
from billweave.sources.schemas import PROJECT_KEY
from tests.support import assert_rows, run_and_get_plan, create_df, write_inputs

PROJECTS = [
    ("ROOF", "A", 1.0, 2.0),
    ("ROOF", "A"),
    ("WALL", "A", 3.0, 4.0),
    (None, "A"),
]
ENTRIES = [("Ann", "ROOF", "A", 8.0)] * 3 + [
    ("Bo", "WALL", "A", 0.0),
    ("Bo", "WALL", "A", -0.0),
    ("Cy", None, "A"),
]
EXPECTED_HOURS = [
    ("ROOF", "A", 1.0, 2.0, "Ann", 8.0),
    ("ROOF", "A", 0.0, 0.0, "Ann", 8.0),
    ("WALL", "A", 3.0, 4.0, "Bo", 0.0),
]


def assert_single_shuffle_result(job, spark, data_dir, expected):
    with patch.object(
        cleaning, "write_extract", wraps=cleaning.write_extract
    ) as write_spy:
        assert_rows(
            job(spark, write_inputs(data_dir, projects=PROJECTS, time_entries=ENTRIES)),
            expected,
        )
    # One exchange shuffles the entries; the other two deduplicate the projects and repartition them for the join.
    assert (
        len(re.findall(r"\bExchange ", run_and_get_plan(write_spy.call_args.args[0])))
        == 3
    )


def test_entries_are_shuffled_once(spark, tmp_path, as_if_large):
    assert_single_shuffle_result(
        cleaning.hours_per_project_per_employee, spark, tmp_path, EXPECTED_HOURS
    )


def test_skew_split_isolates_hot_key_without_losing_rows(spark, as_if_large):
    entries = repartition_with_skew_split(
        create_df(spark, "time_entries", ENTRIES), PROJECT_KEY, most_rows=2
    )
    assert_rows(entries.scattered, ENTRIES[:3])
    assert_rows(
        project_hours(
            clean(create_df(spark, "projects", PROJECTS)),
            SkewSplit(*map(clean, entries)),
        ),
        EXPECTED_HOURS,
    )


def test_entries_are_shuffled_once_in_no_location_extract(spark, tmp_path, as_if_large):
    expected = [(*row[:2], *row[4:]) for row in EXPECTED_HOURS]
    assert_single_shuffle_result(
        cleaning.hours_per_project_per_employee_no_location, spark, tmp_path, expected
    )


def measure_shuffle_sizes(df, capsys):
    """Execute a DataFrame and return each shuffle's size in bytes, keyed by its row count."""
    df.collect()
    df.explain("formatted")
    stage_pattern = r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)"
    units = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}
    return {
        float(count): float(size) * units[unit]
        for size, unit, count in re.findall(stage_pattern, capsys.readouterr().out)
    }


@pytest.mark.parametrize(
    "job",
    [
        cleaning.hours_per_project_per_employee,
        cleaning.hours_per_project_per_employee_no_location,
    ],
)
def test_entry_shuffle_excludes_project_and_customer_names(
    spark, tmp_path, as_if_large, capsys, job
):
    key = ("ROOF" * 250, "A" * 1000)
    data_dir = write_inputs(
        tmp_path,
        projects=[key],
        time_entries=[("Ann", *key, float(n)) for n in range(100)],
    )
    with patch.object(
        cleaning, "write_extract", wraps=cleaning.write_extract
    ) as write_spy:
        extract = job(spark, data_dir)
    assert_rows(
        extract.drop("lat", "lon"), [(*key, "Ann", float(n)) for n in range(100)]
    )
    assert measure_shuffle_sizes(write_spy.call_args.args[0], capsys)[100] < 100 * 100


@pytest.mark.parametrize("cleaned_earlier", [False, True])
def test_similar_join_keys_do_not_collide(spark, tmp_path, cleaned_earlier):
    keys = [
        ("AB", "C"),
        ("A", "BC"),
        ("ABC", ""),
        ("", "ABC"),
        ("", ""),
        ("C", "AB"),
        ("ab", "C"),
        ("AB ", "C"),
    ]
    keys += [
        ("A1:B", "C"),
        ("A", "B1:C"),
        ("A:", "B"),
        ("A", ":B"),
        ("\u00e9", "C"),
        ("e\u0301", "C"),
    ]
    projects = [*keys, ("ABC", None), (None, "ABC"), (None, None)]
    entries = [("Ann", *key, 8.0) for key in [*projects, ("Ab", "C")]]
    data_dir = write_inputs(tmp_path, projects=projects, time_entries=entries * 2)
    out_dir = str(tmp_path / "out")
    if cleaned_earlier:
        cleaning.clean_projects(spark, data_dir, out_dir)
        cleaning.clean_time_entries(spark, data_dir, out_dir)
    extract = cleaning.hours_per_project_per_employee_no_location(
        spark, out_dir if cleaned_earlier else data_dir
    )
    assert_rows(
        extract,
        [(project or None, customer or None, "Ann", 8.0) for project, customer in keys],
    )


def test_hot_key_detection_avoids_shuffling_counts_for_all_keys(
    spark, as_if_large, capsys
):
    df = spark.range(0, 20_000, numPartitions=2).selectExpr("greatest(id, 1000) AS key")
    with patch.object(
        joins, "materialize_counted", wraps=joins.materialize_counted
    ) as materialize_spy:
        non_skewed_df, skewed_df = repartition_with_skew_split(
            df, ["key"], most_rows=1000
        )
    assert_rows(skewed_df, [(1000,)] * 1001)
    assert_rows(non_skewed_df, [(key,) for key in range(1001, 20_000)])
    assert (
        0
        < sum(
            sum(measure_shuffle_sizes(call.args[0], capsys))
            for call in materialize_spy.call_args_list
        )
        < 1000
    )
