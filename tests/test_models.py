"""Test that the models beat simple baselines on held-out data, without data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, when

from billweave.cleaning.feeds import read_clean, read_clean_feeds
from billweave.graph.model import StoredGraph
from billweave.graph.store import read_stored_graph
from billweave.models import billing
from billweave.models.embeddings import EMBEDDED_LABELS, embed_nodes
from billweave.models.hours import impute_hours
from billweave.plans import models, with_shared_subqueries
from tests.support import INF, NAN, assert_rows, create_df, fetch_sql_rows


def query_with_shared_subqueries(data_dir: str, statement: str) -> list[tuple]:
    return fetch_sql_rows(data_dir, with_shared_subqueries(statement))


def area_under_roc(scores, labels) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(np.mean(np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2)


def check_clusters(
    points: np.ndarray, labels: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Check clustering quality and return the centroids. The baseline splits the presorted points into equal bins."""
    assert set(labels) == set(range(num_clusters))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(num_clusters)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(points)), labels]
    assert np.mean(squared_errors <= squared_distances.min(axis=1)) >= 0.95
    assert squared_errors.sum() <= sum(
        ((chunk - chunk.mean(axis=0)) ** 2).sum()
        for chunk in np.array_split(points, num_clusters)
    )
    return centroids


def test_client_segments(spark, data_dir):
    result = models.client_segments(spark, data_dir)
    totals_sql = """
        SELECT customer_name, sum(billed), sum(spent), sum(worked)
        FROM (SELECT customer_name, amount AS billed, 0 AS spent, 0 AS worked FROM finite_invoices
              UNION ALL SELECT customer_name, 0, amount, 0 FROM finite_expenses
              UNION ALL SELECT customer_name, 0, 0, hours FROM cleaned_entries WHERE isfinite(hours))
        WHERE customer_name IS NOT NULL AND billed + spent + worked > 0 GROUP BY ALL
    """
    assert_rows(
        result.drop("segment"), query_with_shared_subqueries(data_dir, totals_sql)
    )
    clients = result.orderBy("total_billed", "customer_name").toPandas()
    log_totals = np.log1p(
        clients[["total_billed", "total_spent", "total_hours"]].to_numpy()
    )
    check_clusters(
        (log_totals - log_totals.mean(axis=0)) / log_totals.std(axis=0),
        clients.segment.to_numpy(),
        5,
    )


def to_unit_sphere(lat: pd.Series, lon: pd.Series) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def test_service_regions(spark, data_dir):
    result = models.project_service_regions(spark, data_dir)
    assert_rows(
        result.select("lat", "lon"),
        query_with_shared_subqueries(
            data_dir, "SELECT DISTINCT lat, lon FROM located_projects"
        ),
    )
    locations = result.orderBy("lon", "lat").toPandas()
    centroids = check_clusters(
        to_unit_sphere(locations.lat, locations.lon), locations.region.to_numpy(), 12
    )
    unit_centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    assert np.allclose(
        to_unit_sphere(locations.centre_lat, locations.centre_lon),
        unit_centroids[locations.region],
    )


def test_forecast_beats_trailing_quarterly_average(spark, data_dir):
    result = models.client_billing_forecast(spark, data_dir)
    billed_sql = """
        SELECT customer_name, coalesce(sum(amount) FILTER (invoice_date < '2024-10-01'), 0),
               coalesce(sum(amount) FILTER (invoice_date >= '2024-10-01'), 0)
        FROM finite_invoices WHERE customer_name IS NOT NULL AND invoice_date BETWEEN '2023-10-01' AND '2024-12-31'
        GROUP BY ALL HAVING min(invoice_date) < '2024-10-01'
    """
    assert_rows(
        result.drop("forecast"), query_with_shared_subqueries(data_dir, billed_sql)
    )
    clients = result.toPandas()
    assert clients.forecast.between(0, INF, inclusive="left").all()
    if len(clients) >= 100:
        mae = (clients.forecast - clients.actual_billed).abs().mean()
        assert mae < (clients.trailing_billed / 4 - clients.actual_billed).abs().mean()


def test_churn_risk_meets_auc_and_brier_score_baselines(spark, data_dir):
    result = models.client_churn_risk(spark, data_dir)
    outcomes_sql = """
        SELECT customer_name, DATE '2024-07-01' - max(invoice_date) FILTER (invoice_date < '2024-07-01'),
               max(invoice_date) < '2024-07-01'
        FROM invoices WHERE customer_name IS NOT NULL AND invoice_date BETWEEN '2023-07-01' AND '2024-12-31'
        GROUP BY ALL HAVING min(invoice_date) < '2024-07-01'
    """
    assert_rows(result.drop("risk"), fetch_sql_rows(data_dir, outcomes_sql))
    clients = result.toPandas()
    assert clients.risk.between(0, 1).all()
    if len(clients) >= 100:
        churned = clients.churned
        assert (
            area_under_roc(clients.risk, churned)
            >= area_under_roc(clients.idle_days, churned) - 0.05
        )
        assert ((clients.risk - churned) ** 2).mean() < churned.var(ddof=0)


@pytest.mark.parametrize(
    ("model", "cutoff", "prediction"),
    [
        (billing.forecast_billing, billing.FORECAST_CUTOFF, "forecast"),
        (billing.churn_risk, billing.CHURN_CUTOFF, "risk"),
    ],
)
def test_predictions_ignore_rows_on_or_after_cutoff(
    spark, medium_dir, model, cutoff, prediction
):
    invoices, expenses = read_clean_feeds(spark, medium_dir, "invoices", "expenses")
    pre_cutoff_result = model(
        invoices.where(col("invoice_date") < cutoff),
        expenses.where(col("expense_date") < cutoff),
    )
    columns = ["customer_name", prediction]
    assert_rows(
        model(invoices, expenses).select(*columns), pre_cutoff_result.select(*columns)
    )


def test_models_predict_from_single_invoice(spark):
    invoices = create_df(
        spark,
        "customer_name string, amount double, invoice_date date",
        [("A", 90.0, date(2024, 6, 1))],
    )
    expenses = create_df(spark, "expenses", [])
    assert 0 < billing.forecast_billing(invoices, expenses).first().forecast < 90
    assert 0 < billing.churn_risk(invoices, expenses).first().risk < 1


def test_models_train_on_sparse_old_history(spark):
    rows = [
        ("Steady", 90.0, date(year, month, 1))
        for year in (2001, 2002, 2003)
        for month in range(1, 13)
    ]
    rows.append(("A", 90.0, date(2024, 6, 1)))
    invoices = create_df(
        spark, "customer_name string, amount double, invoice_date date", rows
    )
    expenses = create_df(spark, "expenses", [])
    for model in (billing.forecast_billing, billing.churn_risk):
        heuristic_row = model(invoices.where("customer_name = 'A'"), expenses).first()
        assert model(invoices, expenses).first()[-1] != pytest.approx(heuristic_row[-1])


KNOWN_HOURS_SQL = """
    SELECT * FROM accepted_entries WHERE project_name IS NOT NULL AND isfinite(hours) AND hours >= 0
"""
NAME_COLUMNS = ["employee_name", "project_name", "customer_name"]


def test_estimate_missing_hours(spark, data_dir):
    result = models.estimate_missing_hours(spark, data_dir)
    counts_sql = """
        SELECT employee_name, project_name, customer_name, count(*) FILTER (isfinite(hours)),
               count(*) FILTER (hours IS NULL OR isnan(hours)), coalesce(sum(hours) FILTER (isfinite(hours)), 0)
        FROM accepted_entries WHERE project_name IS NOT NULL AND (hours < 0 OR isinf(hours)) IS NOT TRUE GROUP BY ALL
    """
    assert_rows(
        result.drop("expected_hours", "completed_hours"),
        query_with_shared_subqueries(data_dir, counts_sql),
    )
    totals = result.toPandas()
    assert totals.expected_hours.between(0, INF, inclusive="left").all()
    assert np.allclose(
        totals.completed_hours,
        totals.known_hours + totals.missing_count * totals.expected_hours,
    )
    observed = pd.DataFrame(
        query_with_shared_subqueries(data_dir, KNOWN_HOURS_SQL),
        columns=[*NAME_COLUMNS, "hours"],
    ).merge(totals)
    employee_means = observed.groupby("employee_name").hours.transform("mean")
    assert (
        math.dist(observed.hours, observed.expected_hours)
        <= math.dist(observed.hours, employee_means) + 1e-9
    )


def test_imputed_hours_beat_employee_mean_on_holdout(spark, medium_dir):
    entries = read_clean(spark, medium_dir, "time_entries").dropna().where("hours >= 0")
    is_holdout = pmod(F.hash(*entries.columns), lit(5)) == 0
    imputed = impute_hours(entries.withColumn("hours", when(~is_holdout, col("hours"))))
    employee_means = (
        entries.where(~is_holdout)
        .groupBy("employee_name")
        .agg(avg("hours").alias("own_mean"))
    )
    holdout = (
        entries.where(is_holdout)
        .join(imputed, NAME_COLUMNS)
        .join(employee_means, "employee_name")
        .toPandas()
    )
    assert math.dist(holdout.hours, holdout.expected_hours) < math.dist(
        holdout.hours, holdout.own_mean
    )


def test_imputes_zero_when_no_valid_hours_exist(spark):
    entries = create_df(
        spark,
        "time_entries",
        [("Ann", "ROOF", "A", hours) for hours in (None, NAN, -1.0, INF)],
    )
    assert_rows(impute_hours(entries), [("Ann", "ROOF", "A", 0, 2, 0.0, 0.0, 0.0)])


def test_staffing_recommendations_exclude_known_pairs_and_beat_popularity_baseline(
    spark, data_dir
):
    edges_sql = "SELECT DISTINCT dst_name, src_name FROM attached_edges WHERE shape = 'Employee WORKED_FOR Customer'"
    known_pairs = {
        edge
        for edge in query_with_shared_subqueries(data_dir, edges_sql)
        if None not in edge
    }
    booked_pairs = set(
        fetch_sql_rows(
            data_dir, "SELECT customer_name, employee_name FROM time_entries"
        )
    )
    customer_counts = Counter(employee for _, employee in known_pairs)
    popularity_ranking = sorted(
        customer_counts, key=lambda employee: (-customer_counts[employee], employee)
    )
    recommendations = defaultdict(list)
    for row in (
        models.staffing_recommendations(spark, data_dir)
        .orderBy("suggestion_rank")
        .collect()
    ):
        recommendations[row.customer_name].append(row)

    customers = {customer for customer, _ in known_pairs}
    assert recommendations.keys() <= customers
    model_hits = baseline_hits = 0
    for customer in customers:
        rows, candidates = recommendations[customer], [
            e for e in popularity_ranking if (customer, e) not in known_pairs
        ]
        assert [row.suggestion_rank for row in rows] == list(
            range(1, min(len(candidates), 5) + 1)
        )
        assert len({row.employee_name for row in rows} & set(candidates)) == len(rows)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.employee_name))
        assert all(
            row.confirmed == ((customer, row.employee_name) in booked_pairs)
            for row in rows
        )
        model_hits += sum(row.confirmed for row in rows)
        baseline_hits += sum(
            (customer, employee) in booked_pairs for employee in candidates[:5]
        )
    assert len(customers) < 100 or model_hits >= 2 * baseline_hits


def test_node_embeddings_have_unit_norm_and_2d_projection(spark, awkward_dir):
    rows = models.graph_node_embeddings(spark, awkward_dir).collect()
    nodes_sql = f"SELECT node_id, node_label, node_name FROM stored_nodes WHERE node_label IN {EMBEDDED_LABELS}"
    assert_rows([row[:3] for row in rows], fetch_sql_rows(awkward_dir, nodes_sql))
    assert np.allclose(np.linalg.norm([row.embedding for row in rows], axis=1), 1)
    assert np.var([row.x for row in rows]) >= np.var([row.y for row in rows]) > 0


def test_embeddings_predict_holdout_edges(spark, medium_dir):
    graph = read_stored_graph(spark, medium_dir)
    is_holdout = (col("edge_type") == "WORKED_FOR") & (
        pmod(F.hash("src_id", "dst_id"), lit(10)) == 0
    )
    embeddings = embed_nodes(StoredGraph(graph.nodes, graph.edges.where(~is_holdout)))
    vectors = {row.node_id: np.array(row.embedding) for row in embeddings.collect()}
    holdout_edges = StoredGraph(graph.nodes, graph.edges.where(is_holdout)).links(
        "WORKED_FOR"
    )
    positive_pairs = sorted(
        holdout_edges.select("employee_id", "customer_id").collect()
    )
    customers = sorted(row.customer_id for row in graph.labelled("Customer").collect())
    rng = random.Random(1)
    negative_pairs = [
        (employee, rng.choice(customers)) for employee, _ in positive_pairs
    ]
    similarities = [
        vectors[employee] @ vectors[customer]
        for employee, customer in positive_pairs + negative_pairs
    ]
    assert (
        area_under_roc(
            similarities, [True] * len(positive_pairs) + [False] * len(negative_pairs)
        )
        > 0.9
    )
