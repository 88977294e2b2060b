"""Jobs that train and apply machine learning models on the feeds and the stored graph."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billweave.cleaning.feeds import read_clean, read_clean_feeds
from billweave.graph.store import read_stored_graph
from billweave.models import billing, clusters, embeddings, hours, staffing
from billweave.sources.feeds import read_feed
from billweave.sources.scratch import frees_scratch


@frees_scratch
def client_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster clients into segments by billing, expenses and hours.

    Clients in a segment have a similar size and cost, so they can be managed similarly. Returns one
    row per client, with its three totals and a ``segment`` index less than ``count``.
    """
    feeds = read_clean_feeds(spark, data_dir, "invoices", "expenses", "time_entries")
    return clusters.segment_clients(*feeds, count)


@frees_scratch
def project_service_regions(
    spark: SparkSession, data_dir: str, count: int = 12
) -> DataFrame:
    """Cluster project locations into service regions, each with a centroid.

    The centroid is where an office would be closest to the region's sites. Returns one row per
    distinct valid location, with a ``region`` index less than ``count``.
    """
    return clusters.cluster_service_regions(
        read_feed(spark, data_dir, "projects"), count
    )


@frees_scratch
def client_billing_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = billing.FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each active client's billing for the quarter after ``cutoff``.

    Returns one row per client billed in the preceding year. The ``forecast`` uses only rows dated
    before the cutoff; actual billing after it is included for comparison.
    """
    return billing.forecast_billing(
        *read_clean_feeds(spark, data_dir, "invoices", "expenses"), cutoff
    )


@frees_scratch
def client_churn_risk(
    spark: SparkSession, data_dir: str, cutoff: date = billing.CHURN_CUTOFF
) -> DataFrame:
    """Estimate each active client's risk of churn, defined as no billing in the six months after ``cutoff``.

    Returns one row per client billed in the preceding year. The ``risk`` uses only rows dated
    before the cutoff; the actual ``churned`` label is included for comparison.
    """
    return billing.churn_risk(
        *read_clean_feeds(spark, data_dir, "invoices", "expenses"), cutoff
    )


@frees_scratch
def estimate_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hours that would otherwise leave totals null or understated.

    Returns one row per employee, project and client. ``completed_hours`` is the total after filling
    each missing value with ``expected_hours``, which is estimated from the entries that have hours.
    """
    return hours.impute_hours(read_clean(spark, data_dir, "time_entries"))


@frees_scratch
def staffing_recommendations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Recommend employees who are likely to work for each stored client next.

    Returns up to ``count`` rows per client, predicted from the stored graph alone. The newer time
    entries are used only to mark recommendations as ``confirmed``.
    """
    recommendations = staffing.suggest_staff(read_stored_graph(spark, data_dir), count)
    return staffing.with_confirmation(
        recommendations, read_feed(spark, data_dir, "time_entries")
    )


@frees_scratch
def graph_node_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 64, seed: int = 1
) -> DataFrame:
    """Compute an embedding and 2D coordinates for every stored customer, project and employee.

    Nodes that share work get similar embeddings, which can be used for similarity search; ``x`` and
    ``y`` provide a layout for a graph that is too large for a graph browser.
    """
    return embeddings.embed_nodes(
        read_stored_graph(spark, data_dir), dimensions, seed=seed
    )
