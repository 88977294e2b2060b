"""Tests for streaming jobs with late-arriving data and restarts."""

import os
import struct
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from billweave.plans import streams
from billweave.session import session_settings, get_shuffle_partitions
from billweave.sources.commits import CommitLog
from billweave.sources.schemas import EXPENSES
from billweave.streaming.billing import (
    BillingSessionsJob,
    CleanInvoicesJob,
    ClientRoiJob,
)
from billweave.streaming.buckets import filter_to_batch_buckets, with_bucket
from billweave.streaming.expenses import ExpenseTotalsJob
from billweave.streaming.hours import HoursExtractJob, StaffingEdgesJob
from billweave.streaming.inputs import read_backfill_stream, read_file_stream
from tests.support import (
    NAN,
    create_arrow_table,
    assert_rows,
    run_and_get_plan,
    create_df,
    fetch_sql_rows,
)

DAY = date(2024, 1, 1)
UPSERT_JOBS = [
    streams.stream_monthly_billing,
    streams.stream_client_roi,
    streams.stream_billing_spells,
    streams.stream_hours_extract,
    streams.stream_worked_on_hours,
    streams.stream_expense_files,
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds one input file per table, restarts the job and returns its result."""

    def run_job(job, **tables):
        inputs = []
        for table, rows in tables.items():
            input_dir = tmp_path / "arrivals" / table
            input_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(table, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
            inputs.append(
                read_file_stream(spark, str(input_dir), table, files_per_batch=1)
            )
        job.start(*inputs).awaitTermination()
        return job.result()

    return run_job


@pytest.mark.parametrize("files", [1, 2, 3])
def test_ingests_new_files_regardless_of_initial_file_count(spark, tmp_path, files):
    table_dir = tmp_path / "in" / "invoices.parquet"
    out_dir = tmp_path / "out"
    table_dir.mkdir(parents=True)
    initial_files = [range(1 + file_index, 7, files) for file_index in range(files)]
    for new_files, expected in [(initial_files, (6, 21.0)), ([(6, 10)], (7, 31.0))]:
        for invoice_numbers in new_files:
            rows = create_arrow_table(
                "invoices",
                [("A", number, f"${number}", DAY) for number in invoice_numbers],
            )
            pq.write_table(
                rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )
        assert_rows(
            streams.stream_monthly_billing(spark, str(table_dir.parent), str(out_dir)),
            [("A", DAY, *expected)],
        )
    assert (
        len(CommitLog(spark, str(out_dir / "stream_monthly_billing")).published()) >= 3
    )
    split_df = spark.read.parquet(
        str(out_dir / "stream_monthly_billing" / "pieces" / table_dir.name)
    )
    assert split_df.count() == (0 if files == 3 else 6)


def test_backfill_does_not_reread_source_file_after_splitting(
    spark, small_dir, tmp_path
):
    batch_sizes = []
    writer = read_backfill_stream(
        spark, small_dir, "invoices", str(tmp_path)
    ).writeStream.trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).start().awaitTermination()
    assert len(batch_sizes) == 3 and [(sum(batch_sizes),)] == fetch_sql_rows(
        small_dir, "SELECT count(*) FROM invoices"
    )


def test_fails_when_output_exists_without_checkpoint(spark, awkward_dir, tmp_path):
    CommitLog(spark, str(tmp_path / "stream_monthly_billing")).begin(5).publish()
    with pytest.raises(StreamingQueryException, match="behind the tables"):
        streams.stream_monthly_billing(spark, awkward_dir, str(tmp_path))


def test_deduplicates_invoices_across_restarts(spark, tmp_path, deliver):
    job = CleanInvoicesJob(spark, str(tmp_path / "out"))
    deliver(job, invoices=[("A", 1, "$100", DAY), (None, None, None, None)])
    result_df = deliver(
        job,
        invoices=[
            ("A", 1, "$100", DAY),
            ("A", 1, "$100.00", DAY),
            (None, None, None, None),
        ],
    )
    assert_rows(result_df, [("A", 1, 100.0, DAY)] * 2 + [(None, None, None, None)])


def test_ingests_late_file_with_old_modification_time(spark, tmp_path, deliver):
    job = CleanInvoicesJob(spark, str(tmp_path / "out"))
    deliver(job, invoices=[("A", 1, "$1", DAY)])
    late_file = tmp_path / "arrivals" / "invoices" / "restored.parquet"
    pq.write_table(create_arrow_table("invoices", [("A", 2, "$2", DAY)]), late_file)
    os.utime(late_file, (datetime(2020, 1, 1).timestamp(),) * 2)
    assert_rows(deliver(job, invoices=[]).select("invoice_number"), [(1,), (2,)])


def test_reduces_hot_key_duplicates_before_state_store(spark, tmp_path):
    rows = [
        ("A", 1, "$5", DAY) if i % 3 == 0 else ("A", i, None, None)
        for i in range(30_000)
    ]
    (tmp_path / "in").mkdir()
    pq.write_table(create_arrow_table("invoices", rows), tmp_path / "in" / "0.parquet")
    job = CleanInvoicesJob(spark, str(tmp_path / "out"))
    query = job.start(
        read_file_stream(spark, str(tmp_path / "in"), "invoices", files_per_batch=1)
    )
    query.awaitTermination()
    assert job.result().count() == 20_001
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_local_mode_uses_one_rocksdb_state_store_per_core(spark, small_dir, tmp_path):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        query = CleanInvoicesJob(spark, str(tmp_path)).start(
            read_backfill_stream(spark, small_dir, "invoices", str(tmp_path))
        )
        assert get_shuffle_partitions(spark) == 2000
        query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)


def test_deduplicates_signed_zeros_and_nan_bit_patterns(spark, tmp_path, deliver):
    (other_nan,) = struct.unpack(">d", bytes.fromhex("fff8000000000001"))
    job = HoursExtractJob(
        spark, str(tmp_path / "out"), create_df(spark, "projects", [("ROOF", "A")])
    )
    result_df = deliver(
        job,
        time_entries=[
            ("Ann", "ROOF", "A", hours) for hours in (0.0, -0.0, NAN, other_nan)
        ],
    )
    assert_rows(result_df.select("hours"), [(0.0,), (NAN,)])


def test_roi_includes_client_once_present_in_both_streams(spark, tmp_path, deliver):
    job = ClientRoiJob(spark, str(tmp_path / "out"))
    assert_rows(
        deliver(
            job,
            invoices=[("A", 1, "$90", DAY)],
            time_entries=[("Ann", "ROOF", "B", 2.0)],
        ),
        [],
    )
    result_df = deliver(
        job, invoices=[("B", 1, "TBD", DAY)], time_entries=[("Ann", "ROOF", "A", 3.0)]
    )
    assert_rows(result_df, [("A", 90.0, 3.0, 30.0), ("B", None, 2.0, None)])


def test_late_invoice_merges_two_billing_sessions(spark, tmp_path, deliver):
    job = BillingSessionsJob(spark, str(tmp_path / "out"))
    first, middle, last, isolated = (
        DAY + timedelta(days) for days in (0, 90, 180, 271)
    )
    assert (
        deliver(
            job,
            invoices=[
                ("A", 1, "$1", first),
                ("A", 3, "$4", last),
                ("A", 4, "TBD", isolated),
            ],
        ).count()
        == 3
    )
    result_df = deliver(job, invoices=[("A", 2, "$2", middle)])
    assert_rows(
        result_df, [("A", first, last, 3, 7.0), ("A", isolated, isolated, 1, None)]
    )


def test_pushes_batch_bucket_filter_down_to_scan(spark, tmp_path, deliver):
    job = BillingSessionsJob(spark, str(tmp_path / "out"))
    deliver(job, invoices=[(f"client {n}", 1, "$1", DAY) for n in range(500)])
    for path in (tmp_path / "out").glob("data/*/billing_spells/*.parquet"):
        buckets = pq.read_table(path)["bucket"].to_pylist()
        assert buckets == sorted(buckets)
    batch_df = with_bucket(create_df(spark, "invoices", [("client 7",)]))
    history_df = filter_to_batch_buckets(job.log.read(job.SPELLS), batch_df)
    assert f"EqualTo(bucket,{batch_df.first().bucket})" in run_and_get_plan(history_df)
    names = [row.customer_name for row in history_df.collect()]
    assert "client 7" in names and len(names) < 5
    assert deliver(job, invoices=[]).count() == 500


def test_staffing_job_writes_edges_nodes_and_rejects(spark, tmp_path, deliver):
    job = StaffingEdgesJob(
        spark, str(tmp_path / "out"), create_df(spark, "projects", [("ROOF", "A")])
    )
    deliver(
        job,
        time_entries=[
            ("Ann", "ROOF", "A", None),
            ("Bo", "ROOF", "A", 1.0),
            (None, "ROOF", "C", 1.0),
        ],
    )
    deliver(
        job,
        time_entries=[
            ("Ann", "ROOF", "A", 5.0),
            ("Bo", "ROOF", "B", 2.0),
            (None, "ROOF", "C", 1.0),
        ],
    )
    assert_rows(
        job.log.read(job.WORKED_ON), [("Ann", "ROOF", None), ("Bo", "ROOF", 3.0)]
    )
    assert_rows(job.log.read(job.EMPLOYEES), [("Ann",), ("Bo",)])
    assert_rows(job.log.read(job.CUSTOMERS), [("A",), ("B",)])
    assert_rows(job.log.read(job.REJECTS).select("missing_key"), [("employee_name",)])


def test_expense_totals_use_only_latest_file_version(spark, tmp_path, deliver):
    def make_file(file_id, name, day, *lines, header=EXPENSES.header):
        return (
            file_id,
            "expenses",
            name,
            datetime(2025, 1, day),
            "\n".join([header, *lines]),
        )

    job = ExpenseTotalsJob(spark, str(tmp_path / "out"))
    file_a = make_file(1, "a", 1, "A,1e30,2025-01-01", "B,$2,2025-01-01")
    file_b = make_file(2, "b", 1, "A,$0.25,2025-01-01", "x")
    assert_rows(
        deliver(job, export_files=[file_a, file_b]), [("A", 2, 1e30), ("B", 1, 2.0)]
    )
    assert_rows(
        deliver(job, export_files=[make_file(3, "a", 9, header="Wrong")]),
        [("A", 1, 0.25)],
    )
    assert_rows(
        deliver(job, export_files=[make_file(4, "a", 5, "C,$7,2025-01-01")]),
        [("A", 1, 0.25)],
    )
    assert_rows(job.log.read(job.QUARANTINED_LINES), [(2, 3, "malformed", "x")])
    assert_rows(job.log.read(job.SKIPPED_FILES), [(3, "expenses", "a", "wrong_header")])
