"""Sketch estimates stay within their error bounds, including on inputs too large for exact results."""

import bisect

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_distinct, trunc

from billweave.cleaning.feeds import read_clean
from billweave.plans import reports
from billweave.reports import estimates
from billweave.sources.feeds import read_feed, read_feeds
from tests.support import assert_rows


def check_distinct_counts(result: DataFrame, entries: DataFrame) -> None:
    exact_df = (
        entries.filter("customer_name IS NOT NULL")
        .rollup("customer_name")
        .agg(
            F.count("*"),
            count_distinct("employee_name"),
            count_distinct("project_name"),
            count_distinct("employee_name", "project_name"),
        )
    )
    actual, expected = (
        {name: counts for name, *counts in df.collect()} for df in (result, exact_df)
    )
    assert {name: counts[0] for name, counts in actual.items()} == {
        name: counts[0] for name, counts in expected.items()
    }
    for name, counts in expected.items():
        for estimate, count in zip(actual[name], counts):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_distinct_counts(spark, data_dir):
    entries = read_feed(spark, data_dir, "time_entries")
    check_distinct_counts(
        reports.approx_client_distinct_counts(spark, data_dir), entries
    )


def test_distinct_counts_with_high_cardinality(spark):
    entries = spark.range(1, 400_000).selectExpr(
        "string(id % 50021) AS employee_name",
        "string(id % 997) AS project_name",
        "string(int(ln(id))) AS customer_name",
    )
    check_distinct_counts(estimates.estimate_distinct_counts(entries), entries)


def test_distinct_counts_include_grand_total_for_empty_input(spark, empty_dir):
    assert_rows(
        reports.approx_client_distinct_counts(spark, empty_dir), [(None, 0, 0, 0, 0)]
    )


def check_quantiles(result: DataFrame, invoices: DataFrame) -> None:
    valid_df = invoices.filter(
        "invoice_date IS NOT NULL AND abs(amount) < double('inf')"
    )
    amounts_by_month = dict(
        valid_df.groupBy(trunc("invoice_date", "month"))
        .agg(collect_list("amount"))
        .collect()
    )
    rows = result.collect()
    assert {row.month_start: row.invoice_count for row in rows} == {
        month: len(v) for month, v in amounts_by_month.items()
    }
    for month, count, *values in rows:
        amounts = sorted(amounts_by_month[month])
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = range(
                bisect.bisect_left(amounts, value) + 1,
                bisect.bisect_right(amounts, value) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_quantiles(spark, data_dir):
    check_quantiles(
        reports.approx_invoice_quantiles(spark, data_dir),
        read_clean(spark, data_dir, "invoices"),
    )


def test_quantiles_for_high_volume_month(spark):
    invoices = spark.range(300_000).selectExpr(
        "DATE '2024-05-05' AS invoice_date", "exp(hash(id) / 1e9) AS amount"
    )
    check_quantiles(estimates.estimate_monthly_quantiles(invoices), invoices)


def check_heavy_clients(result: DataFrame, feeds: dict[str, DataFrame]) -> None:
    rows = result.collect()
    for feed, df in feeds.items():
        counts = dict(
            df.filter("customer_name IS NOT NULL")
            .groupBy("customer_name")
            .count()
            .collect()
        )
        total = sum(counts.values())
        heavy_hitters = {row.customer_name: row for row in rows if row.feed == feed}
        assert heavy_hitters.keys() >= {
            name for name, count in counts.items() if count >= 0.001 * total
        }
        for name, row in heavy_hitters.items():
            assert row.feed_rows == total
            assert (
                counts[name] >= 0.0005 * total >= abs(row.row_estimate - counts[name])
            )


def test_heavy_hitters(spark, data_dir):
    check_heavy_clients(
        reports.approx_heavy_clients(spark, data_dir), read_feeds(spark, data_dir)
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE id % 20 WHEN 0 THEN -int(sqrt(id / 20)) WHEN 1 THEN id % 1000 WHEN 2 THEN id % 2020 ELSE id END"
    feeds = {
        "feed": spark.range(0, 1_000_000, numPartitions=16).selectExpr(
            f"string({name_expr}) AS customer_name"
        )
    }
    result = estimates.find_heavy_hitters(feeds)
    assert result.count() >= 50
    check_heavy_clients(result, feeds)
