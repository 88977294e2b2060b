"""Jobs that run data quality checks on the feeds."""

from pyspark.sql import DataFrame, SparkSession

from billweave.cleaning.feeds import read_clean, read_clean_feeds
from billweave.quality import hours, invoices, names, profile
from billweave.sources.csv_files import write_extract
from billweave.sources.feeds import read_feed, read_feeds
from billweave.sources.scratch import frees_scratch, materialize, resolve_output_folder


@frees_scratch
def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, null, distinct and invalid values in every column of the raw feeds.

    Returns one row per feed and column. Counts are exact, so daily changes are not approximation noise.
    """
    return profile.profile_feeds(read_feeds(spark, data_dir))


@frees_scratch
def conflicting_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's duplicate invoice numbers and how much they add to its total.

    Cleaning removes only exact duplicates, so an invoice resent with a different amount, date or
    format is counted twice. Returns one row per client and invoice number.
    """
    return invoices.find_conflicts(read_clean(spark, data_dir, "invoices"))


@frees_scratch
def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each client's invoice number sequence.

    Each client's invoices are numbered from 1, so a gap indicates invoices missing from the feed.
    """
    return invoices.find_number_gaps(read_clean(spark, data_dir, "invoices"))


@frees_scratch
def suspected_double_billing(
    spark: SparkSession, data_dir: str, within_days: int = invoices.DOUBLE_BILLING_DAYS
) -> DataFrame:
    """Flag invoices with the same client and amount but different numbers within ``within_days`` days.

    Returns one row per flagged invoice; ``earlier_number`` identifies the invoice it appears to duplicate.
    """
    return invoices.find_double_billing(
        read_clean(spark, data_dir, "invoices"), within_days
    )


@frees_scratch
def invoice_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each client's invoice amounts, such as those caused by a missing decimal point.

    A single invoice inflated 100x can distort a ranking. Amounts are compared with the median, which
    is robust to outliers. Only clients with at least five invoices are checked.
    """
    return invoices.find_amount_outliers(read_clean(spark, data_dir, "invoices"))


@frees_scratch
def unmatched_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours that the project join drops from the extracts, with the reason.

    Returns one row per project and client as booked, with a ``reason`` of missing_name,
    other_customer or unknown_project.
    """
    return hours.find_unmatched_entries(
        *read_clean_feeds(spark, data_dir, "time_entries", "projects")
    )


@frees_scratch
def hours_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each client's hours between the raw feed and the joined extract.

    The totals differ because duplicates are removed, unlisted projects are dropped, and projects
    with multiple locations fan out in the join. Returns one row per client.
    """
    entries = read_feed(spark, data_dir, "time_entries")
    return hours.reconcile_hours(entries, read_feed(spark, data_dir, "projects"))


@frees_scratch
def time_entry_review_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Write a reproducible random sample of each client's time entries as CSV.

    The full extract is too large to review manually. The sample has up to ``size`` entries per client
    and is deterministic for a given ``seed``. Overwrites the ``time_entry_review_sample`` folder.
    """
    sample = materialize(
        hours.sample_per_client(read_clean(spark, data_dir, "time_entries"), size, seed)
    )
    write_extract(
        sample, resolve_output_folder(spark, out_dir), "time_entry_review_sample"
    )
    return sample


@frees_scratch
def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List client names that differ only in case, whitespace or Unicode form.

    The name is the only join key across the four systems, so each variant counts as a separate client.
    Returns one row per variant, with the most frequent one as ``preferred_name``.
    """
    return names.find_name_variants(read_feeds(spark, data_dir).values())


@frees_scratch
def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every variant of a client's name, including typos, to one canonical name.

    Returns one row per name in any feed. Replacing names with their ``resolved_name`` prevents a
    client from being split across multiple totals and graph nodes.
    """
    return names.resolve_identities(read_feeds(spark, data_dir).values())
