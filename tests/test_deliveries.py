"""Tests for delivery job outputs and idempotency. The malformed files are synthetic."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import size, spark_partition_id

from billweave.cleaning.feeds import clean
from billweave.deliveries import time_batches
from billweave.deliveries.any_layout import clean_records
from billweave.deliveries.ingest import ingest
from billweave.deliveries.invoice_merge import InvoiceTable
from billweave.deliveries.records import parse_data_lines
from billweave.plans.deliveries import ingest_export_files
from billweave.plans.reports import highest_billed_client
from billweave.sources.commits import CommitLog
from billweave.sources.schemas import FEEDS
from billweave.sources.tables import read_table
from tests.support import (
    SimulatedCrash,
    assert_rows,
    create_df,
    crash_before_publishing,
    write_inputs,
)


def make_export_file(file_id, feed, file_name, day, *lines, header=None):
    text = "\r\n".join([FEEDS[feed].header if header is None else header, *lines])
    return file_id, feed, file_name, datetime(2025, 1, day), text


def test_parses_fields_with_strict_quoting(spark):
    long_value = 'a,"' * 100_000
    fields_by_line = {
        "a,b": ["a", "b"],
        ",": ["", ""],
        '"",""""': ["", '"'],
        '"a,b"," c\\"': ["a,b", " c\\"],
        '"$1",$2': ["$1", "$2"],
        'x,"' + long_value.replace('"', '""') + '"': ["x", long_value],
        **dict.fromkeys(
            ["a", "a,b,", 'a,"b', 'a,b"', 'a,"b"c', 'a, "b"', 'a"",b', 'a,b,"']
        ),
    }
    files_df = create_df(
        spark,
        "export_files",
        [make_export_file(1, "expenses", "f", 1, *fields_by_line, header="one,two")],
    )
    assert {
        row.line: row.fields for row in parse_data_lines(files_df).collect()
    } == fields_by_line


def test_files_in_single_row_group_are_parsed_in_parallel(spark, tmp_path):
    rng = random.Random(1)
    files = [
        make_export_file(
            i, "expenses", "f", 1, f"{rng.randbytes(20_000).hex()},$1,2025-01-05"
        )
        for i in range(60)
    ]
    data_dir = write_inputs(tmp_path / "with space", export_files=files)
    lines_df = parse_data_lines(read_table(spark, data_dir, "export_files"))
    partition_ids = [
        partition_id
        for partition_id, _ in lines_df.select(
            spark_partition_id(), size("fields")
        ).collect()
    ]
    assert len(partition_ids) == 60
    assert len(set(partition_ids)) > 1 or spark.sparkContext.defaultParallelism == 1


def test_ingest_writes_tables_and_quarantine_idempotently(spark, tmp_path):
    lines = [
        'A,1,"$1,000",2025-01-05',
        "",
        "A,2,$1,000,2025-01-05",
        "A,3,$5,2025-02-30",
    ]
    files = [
        make_export_file(9, "invoices", "jan.csv", 1, "Old,1,$9999,2025-01-05"),
        make_export_file(2, "invoices", "jan.csv", 2, *lines),
        make_export_file(3, "time_entries", "jan.csv", 1, "Ann,,A,7.5"),
        make_export_file(
            4,
            "expenses",
            "swapped.csv",
            1,
            "$5,A,2025-01-05",
            header="Amount,Customer_Name,Date",
        ),
        make_export_file(5, "projects", "nothing.csv", 1, header=""),
        make_export_file(6, "payroll", "other.csv", 1, header="Name"),
    ]
    for _ in range(2):
        ingest(create_df(spark, "export_files", files), str(tmp_path))

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    assert_rows(
        read_output("invoices.parquet"), [("A", 1, "$1,000", date(2025, 1, 5), 2, 2)]
    )
    assert_rows(read_output("time_entries.parquet"), [("Ann", None, "A", 7.5, 3, 2)])
    assert_rows(read_output("expenses.parquet"), [])
    assert_rows(
        read_output("quarantined_lines"),
        [(2, 4, "malformed", lines[2]), (2, 5, "bad_value", lines[3])],
    )
    reasons = [
        (9, "superseded"),
        (4, "wrong_header"),
        (5, "empty"),
        (6, "unknown_feed"),
    ]
    assert_rows(read_output("skipped_files").select("file_id", "reason"), reasons)
    assert_rows(highest_billed_client(spark, str(tmp_path)), [("A", 1000.0)])


def test_ingest_into_input_dir_preserves_source_feeds(spark, tmp_path):
    file = make_export_file(1, "invoices", "jan.csv", 1, "Delivered,1,$9,2025-01-05")
    data_dir = write_inputs(
        tmp_path, invoices=[("Original", 1, "$5")], export_files=[file]
    )
    ingest_export_files(spark, data_dir, out_dir=data_dir)
    assert_rows(highest_billed_client(spark, data_dir), [("Original", 5.0)])
    assert_rows(
        highest_billed_client(spark, f"{data_dir}/ingested"), [("Delivered", 9.0)]
    )


def test_clean_records_uses_source_column_names(spark):
    file = make_export_file(
        1,
        "projects",
        "f",
        1,
        '"$1,000",$2,$3,,NaN,',
        header="Amount,amount,Amount,lat,lon,Note",
    )
    (row,) = clean_records(create_df(spark, "export_files", [file])).collect()
    assert row.record == {
        "Amount": "1000.0",
        "amount": "$2",
        "Amount,3": "$3",
        "lat": "0.0",
        "lon": "0.0",
        "Note": "",
    }


@pytest.mark.parametrize("order", [[[0, 1, 2]], [[1], [0, 2], [1, 0]]])
def test_invoice_merge_is_order_independent_idempotent_and_crash_safe(
    spark, tmp_path, order
):
    day = date(2025, 1, 5)
    files = [
        make_export_file(
            7, "invoices", "a", 1, "A,1,$10,2025-01-05", "A,5,$50,2025-01-05"
        ),
        make_export_file(
            3,
            "invoices",
            "b",
            2,
            "A,5,$51,2025-01-05",
            "A,5,$52,2025-01-05",
            "A,x,$1,2025-01-05",
        ),
        make_export_file(
            4,
            "invoices",
            "c",
            3,
            "A,2,$99,2025-01-05",
            header="customer_name,invoice_number,amount,date",
        ),
    ]
    base_rows = [
        ("A", 1, "$1", day),
        ("A", 1, "$1.50", day),
        ("A", 2, "$2", day),
        (None, 1, "$3", day),
    ]
    table = InvoiceTable(spark, str(tmp_path))
    table.create_if_missing(clean(create_df(spark, "invoices", base_rows)))
    with crash_before_publishing(), pytest.raises(SimulatedCrash):
        table.merge(create_df(spark, "export_files", files))
    assert_rows(table.rows().select("origin"), [("kept",)] * 4)

    for file_indices in order:
        table.create_if_missing(clean(create_df(spark, "invoices", base_rows)))
        table.merge(create_df(spark, "export_files", [files[i] for i in file_indices]))
    assert_rows(
        table.rows().select(
            "customer_name", "invoice_number", "amount", "origin", "file_id"
        ),
        [
            ("A", 1, 10.0, "updated", 7),
            ("A", 5, 52.0, "inserted", 3),
            ("A", 2, 2.0, "kept", None),
        ]
        + [(None, 1, 3.0, "kept", None)],
    )
    quarantine_df = CommitLog(spark, str(tmp_path)).last_version(
        "quarantined_lines", "problem string, line string"
    )
    assert_rows(quarantine_df, [("no_invoice_number", "A,x,$1,2025-01-05")])


def test_time_batches_are_applied_exactly_once_across_crashes_and_reruns(
    spark, tmp_path
):
    projects_df = create_df(spark, "projects", [("ROOF", "A"), ("WALL", None)])
    files = [
        make_export_file(
            1, "time_entries", "week1", 1, "Ann,ROOF,A,99", header="Wrong"
        ),
        make_export_file(
            2,
            "time_entries",
            "week1",
            2,
            "Ann,ROOF,A,8",
            "Ann,ROOF,A,8.0",
            "Ann,WALL,A,1",
            ",ROOF,A,1",
        ),
        make_export_file(3, "time_entries", "week1", 3, "Ann,ROOF,A,77"),
        make_export_file(
            4, "time_entries", "week2", 4, "Ann,ROOF,A,8", "Bo,ROOF,B,n/a"
        ),
    ]
    initial_files_df = create_df(spark, "export_files", files[:2])
    all_files_df = create_df(spark, "export_files", files)
    loader = time_batches.TimeBatchLoader(spark, str(tmp_path))
    loader.load(initial_files_df, projects_df)
    with crash_before_publishing(), pytest.raises(SimulatedCrash):
        loader.load(all_files_df, projects_df)
    assert_rows(loader.worked_on(), [("Ann", "ROOF", 8.0, 1)])

    for _ in range(2):
        time_batches.TimeBatchLoader(spark, str(tmp_path)).load(
            all_files_df, projects_df
        )
    assert_rows(loader.worked_on(), [("Ann", "ROOF", 16.0, 2), ("Bo", "ROOF", None, 1)])
    outcomes = [(1, "wrong_header"), (2, "applied"), (3, "sent_again"), (4, "applied")]
    assert_rows(
        loader.log.read(time_batches.FILES).select("file_id", "outcome"), outcomes
    )
    assert_rows(
        loader.log.read(time_batches.QUARANTINED_LINES),
        [(2, 5, "no_employee_name", ",ROOF,A,1")],
    )


def test_invoice_merge_writes_only_changed_rows(spark, tmp_path):
    table = InvoiceTable(spark, str(tmp_path))
    table.create_if_missing(
        clean(
            create_df(
                spark,
                "invoices",
                [("A", n, "$1", date(2025, 1, 5)) for n in range(100)],
            )
        )
    )
    for _ in range(2):
        table.merge(
            create_df(
                spark,
                "export_files",
                [make_export_file(1, "invoices", "a", 1, "A,7,$10,2025-01-05")],
            )
        )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/data/*/invoices_changed").select(
            "invoice_number"
        ),
        [(7,)],
    )
    assert len(list(tmp_path.glob("data/*/invoices"))) == 1
    assert table.rows().groupBy().sum("amount").first()[0] == 109
