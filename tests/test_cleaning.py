"""Tests for feed cleaning and for reading and writing CSV files."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from billweave.cleaning.feeds import MissingValueStrategy, clean, clean_csv
from billweave.functions.csv_text import typed_value
from billweave.functions.numbers import parse_amount
from billweave.plans import cleaning
from billweave.session import session_settings
from billweave.sources.csv_files import MalformedCsvError, read_feed_csv, write_extract
from billweave.sources.schemas import EXPENSES, INVOICES
from tests.awkward import BOM, NAMES
from tests.support import INF, NAN, assert_rows, create_df, write_inputs


def test_parse_amount_returns_number_or_null(spark):
    valid_cases = {
        "$1,234.50": 1234.5,
        "-$7": -7.0,
        " $8 ": 8.0,
        "\t+1e3": 1000.0,
        "NaN": NAN,
        "-Infinity": -INF,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "$", "($5.00)", "TBD", "USD 5", "€1.200,50", "$5 net"]
    )
    expected = (valid_cases | invalid_cases).items()
    df = create_df(spark, "text string", [(text,) for text, _ in expected])
    assert_rows(df.select("text", parse_amount("text")), expected)


def test_deduplicates_before_cleaning_values(spark):
    rows = [
        ("$100", None),
        ("$100", None),
        ("$100.00", None),
        ("$100", 0.0),
        ("$100", -0.0),
        ("$100", NAN),
    ]
    assert_rows(
        clean(create_df(spark, "amount string, lat double", rows)), [(100.0, 0.0)] * 4
    )


@pytest.mark.parametrize(
    ("missing", "expected"),
    [
        (
            MissingValueStrategy.PLACEHOLDER,
            [("a", 1.0, 2.0), ("b", 0.0, 3.0), ("c", 0.0, 0.0), (None, 4.0, 5.0)],
        ),
        (
            MissingValueStrategy.KEEP,
            [("a", 1.0, 2.0), ("b", None, 3.0), ("c", NAN, None), (None, 4.0, 5.0)],
        ),
        (MissingValueStrategy.DROP_ROW, [("a", 1.0, 2.0)]),
        (
            MissingValueStrategy.REQUIRE_THREE,
            [("a", 1.0, 2.0), ("b", None, 3.0), (None, 4.0, 5.0)],
        ),
    ],
)
def test_missing_value_strategies(spark, missing, expected):
    rows = [
        ("a", "", 1.0, 2.0),
        ("b", "", None, 3.0),
        ("c", "", NAN, None),
        (None, "", 4.0, 5.0),
    ]
    assert_rows(
        clean(create_df(spark, "projects", rows), missing).drop("customer_name"),
        expected,
    )


@pytest.mark.parametrize("slash", ["", "/"])
def test_clean_csv_preserves_source_column_names(spark, tmp_path, slash):
    lines = [
        "Client,Amount,lat,lon, Date",
        *['A,"$1,100",12.5,,2020-02-24'] * 2,
        "B,$200,,3.5,2020-02-25",
    ]
    (tmp_path / "Any Feed - 1.csv").write_text("\r\n".join(lines))
    cleaned_df = clean_csv(spark, f"{tmp_path}{slash}", "Any Feed - 1.csv")
    assert cleaned_df.columns == ["Client", "Amount", "lat", "lon", " Date"]
    assert_rows(
        cleaned_df,
        [
            ("A", 1100.0, 12.5, 0.0, date(2020, 2, 24)),
            ("B", 200.0, 0.0, 3.5, date(2020, 2, 25)),
        ],
    )


def test_clean_csv_column_matching_is_case_sensitive(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("amount,LAT\n$5,\n$6,1.5\n")
    assert_rows(
        clean_csv(spark, str(tmp_path), "feed.csv"), [("$5", None), ("$6", 1.5)]
    )


@pytest.mark.parametrize(
    ("job", "file_name", "lines", "expected"),
    [
        (
            cleaning.clean_invoices,
            "invoices.csv",
            [
                "Customer_Name,Invoice_Number,Amount,Date",
                '"A, Inc.",1,"$23,242.00",2020-02-24',
                "B,x,TBD,never",
            ],
            [("A, Inc.", 1, 23242.0, date(2020, 2, 24)), ("B", None, None, None)],
        ),
        (
            cleaning.clean_expenses,
            "expenses.csv",
            [f"{BOM}Customer_Name,Amount,Date", " A ,$16.59,2020-01-30"],
            [(" A ", 16.59, date(2020, 1, 30))],
        ),
        (
            cleaning.clean_time_entries,
            "time_entries.csv",
            ["Employee_Name,Project_Name,Customer_Name,Hours", 'Ann,"TWO\nLINES",A,31'],
            [("Ann", "TWO\nLINES", "A", 31.0)],
        ),
        (
            cleaning.task_management_extract,
            "projects.csv",
            ["Project_Name,Customer_Name,lat,lon", '"THE ""BIG"" ONE",A\\,7,'],
            [('THE "BIG" ONE', "A\\", 7.0, 0.0)],
        ),
    ],
)
def test_cleaning_jobs_accept_csv_feeds(
    spark, tmp_path, job, file_name, lines, expected
):
    (tmp_path / file_name).write_bytes("\r\n".join(lines + lines[1:]).encode())
    assert_rows(job(spark, str(tmp_path), str(tmp_path / "out")), expected)


def test_large_csv_is_partitioned_despite_unbalanced_quotes_and_multiline_fields(
    spark, tmp_path
):
    path = tmp_path / "expenses.csv"
    lines = '"A, Inc.",$1,2020-01-30\n5" Pipe Co,$1,2020-01-30\n"Three\n\n""lines""",$1,2020-01-30\n'
    path.write_text(EXPENSES.header + "\n" + lines * 1000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5k"}):
        expenses_df = read_feed_csv(spark, str(path), EXPENSES)
    assert len(expenses_df.inputFiles()) > 10
    names = ["A, Inc.", '5" Pipe Co', 'Three\n\n"lines"']
    assert_rows(
        expenses_df.groupBy("customer_name").count(), [(name, 1000) for name in names]
    )


# Synthetic malformed lines: an unclosed quote, an extra field, and a missing field.
MALFORMED_LINES = ['"Acme,1,$5,2024-01-01', "A,1,$1,200.50,2024-01-01", "A,1,$5"]


def test_malformed_lines_are_quarantined_individually_or_fail_job(spark, tmp_path):
    valid_lines = [f"Client,{number},$5,2024-01-01" for number in range(1000)]
    (tmp_path / "invoices.csv").write_text(
        "\n".join(
            [
                INVOICES.header,
                *valid_lines[:10],
                *MALFORMED_LINES,
                "",
                *valid_lines[10:],
            ]
        )
    )
    assert (
        cleaning.clean_invoices(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 1000
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/malformed_lines/invoices")).select(
            "line"
        ),
        zip(MALFORMED_LINES),
    )
    with pytest.raises(MalformedCsvError, match="invoices.csv"):
        clean_csv(spark, str(tmp_path), "invoices.csv")


def test_salvage_validates_and_deduplicates_by_raw_line(spark, tmp_path):
    invalid_lines = [*MALFORMED_LINES, *MALFORMED_LINES, '5" Pipe Co,2,$5,', ""]
    valid_lines = ['"A, Inc.",1,"$1,200.50",2024-01-01'] * 2 + [
        "B,,TBD,",
        '"B",,TBD,',
        INVOICES.header,
    ]
    (tmp_path / "May.csv").write_text(
        "\r\n".join([INVOICES.header, *invalid_lines, *valid_lines])
    )
    result_df = cleaning.salvage_invoice_csv(
        spark, str(tmp_path), str(tmp_path), "May.csv"
    )
    clean_rows = [("A, Inc.", 1, 1200.5, date(2024, 1, 1))]
    clean_rows += [(name, None, None, None) for name in ("B", "B", "Customer_Name")]
    assert_rows(
        result_df,
        [("clean", *row, None) for row in clean_rows]
        + [("quarantined", *[None] * 4, line) for line in invalid_lines],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "unsalvaged_lines")), zip(invalid_lines)
    )
    assert (
        read_feed_csv(spark, str(tmp_path / "salvaged_invoices"), INVOICES).count() == 4
    )


def test_double_parsing_rejects_hex_and_suffixed_literals(spark):
    cases = [
        ("2d", None),
        ("0x1p3", None),
        ("1f", None),
        ("-1.5e1", -15.0),
        (" 2 ", 2.0),
        ("Infinity", INF),
    ]
    df = create_df(spark, "text string", [case[:1] for case in cases])
    assert_rows(df.select("text", typed_value(df.text, "double")), cases)


@pytest.mark.parametrize(
    "header",
    ["Amount,Customer_Name,Date", "Customer_Name,Amount, Date", "Customer_Name,Amount"],
)
def test_invalid_header_fails_job(spark, tmp_path, header):
    (tmp_path / "expenses.csv").write_text(f"{header}\nA,$1,2020-01-30\n")
    with pytest.raises(ValueError, match="header"):
        cleaning.clean_expenses(spark, str(tmp_path))


def test_empty_file_fails_job(spark, tmp_path):
    (tmp_path / "expenses.csv").touch()
    with pytest.raises(ValueError, match="header"):
        cleaning.clean_expenses(spark, str(tmp_path))


def test_missing_file_fails_job(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        cleaning.clean_expenses(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        clean_csv(spark, str(tmp_path), "missing.csv")


def test_cleaning_does_not_read_and_overwrite_its_own_output(
    spark, small_dir, tmp_path
):
    row_count = cleaning.clean_expenses(spark, small_dir, str(tmp_path)).count()
    with pytest.raises(FileNotFoundError):
        cleaning.clean_expenses(spark, str(tmp_path), str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path / "cleaned" / "expenses")).count() == row_count
    )


def test_write_error_fails_job(spark, small_dir, tmp_path):
    (tmp_path / "not_a_folder").write_text("")
    with pytest.raises(Py4JJavaError):
        cleaning.task_management_extract(
            spark, small_dir, str(tmp_path / "not_a_folder")
        )


def test_extract_round_trips_special_characters(spark, tmp_path):
    texts = [
        *NAMES,
        '"',
        '""',
        '",',
        "\\",
        '\\"',
        "\r",
        "\n",
        "a\r",
        "\t",
        "\0a",
        f"{BOM}a",
    ]
    df = create_df(spark, "first string, last string", [(text, text) for text in texts])
    assert_rows(
        write_extract(df, str(tmp_path), "extract"),
        [(text or None, text or None) for text in texts],
    )


@pytest.mark.parametrize("name", ["a\rb", "a\nb", "a\r\nb", '"', "#1", " "])
def test_extract_can_be_read_as_feed(spark, tmp_path, name):
    rows = [(name, "$5", None), (None, None, None)]
    write_extract(
        create_df(spark, "expenses", rows).toDF(*EXPENSES.header.split(",")),
        str(tmp_path),
        "feed",
    )
    assert_rows(read_feed_csv(spark, str(tmp_path / "feed"), EXPENSES), rows)


def test_empty_extract_overwrites_output_with_header_only(spark, small_dir, tmp_path):
    out_dir = tmp_path / "out"
    cleaning.task_management_extract(spark, small_dir, str(out_dir))
    cleaning.task_management_extract(
        spark, write_inputs(tmp_path / "empty"), str(out_dir)
    )
    contents = [
        part.read_text() for part in (out_dir / "task_management").glob("*.csv")
    ]
    assert contents == ["Project_Name,Customer_Name,lat,lon\n"]
