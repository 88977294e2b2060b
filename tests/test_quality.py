"""Test name matching against brute-force results, and check the properties of per-client sampling."""

import itertools
import math
import re
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql.functions import col, expr, lit

from billweave.cleaning.feeds import clean
from billweave.functions.names import name_key
from billweave.plans import quality, reports, with_shared_subqueries
from billweave.quality.hours import sample_per_client
from billweave.sources.feeds import read_feed
from billweave.sources.schemas import FEEDS
from tests import brute_force
from tests.awkward import NAMES
from tests.support import assert_rows, create_df, fetch_sql_rows


def count_names(data_dir) -> Counter:
    names = fetch_sql_rows(
        data_dir,
        " UNION ALL ".join(f"SELECT customer_name FROM {feed}" for feed in FEEDS),
    )
    return Counter(name for (name,) in names if name is not None)


def normalize_name(name: str) -> str:
    return re.sub("[ \t\r\n]+", " ", unicodedata.normalize("NFKC", name).lower()).strip(
        " "
    )


def get_most_frequent_name(names, counts: Counter) -> str:
    return min(names, key=lambda name: (-counts[name], name))


def test_name_key_normalizes_case_and_unicode_across_scripts(spark):
    names = [
        "İSTANBUL I",
        "ΟΔΟΣ ΣΑΣ",
        "STRAẞE",
        "ﬁ ½ Ⅳ ㎏",
        "a\N{IDEOGRAPHIC SPACE}\t b\x0b",
        *NAMES[1:],
    ]
    keys = create_df(spark, "name string", [(name,) for name in [None, *names]]).select(
        "name", name_key("name")
    )
    assert keys.dtypes[1][1] == "string"
    assert_rows(keys, [(None, None), *[(name, normalize_name(name)) for name in names]])


def test_name_variants(spark, data_dir):
    counts = count_names(data_dir)
    variants_by_key = defaultdict(list)
    for name in counts:
        variants_by_key[normalize_name(name)].append(name)
    expected = [
        (name, key, counts[name], len(names), get_most_frequent_name(names, counts))
        for key, names in variants_by_key.items()
        for name in names
        if len(names) > 1
    ]
    assert_rows(quality.customer_name_variants(spark, data_dir), expected)


def test_identity_resolution_matches_brute_force(spark, data_dir):
    counts = count_names(data_dir)
    normalized = {name: normalize_name(name) for name in counts}
    pairs = itertools.combinations(counts, 2)
    adjacency = brute_force.build_adjacency(
        (a, b)
        for a, b in pairs
        if brute_force.within_one_edit(normalized[a], normalized[b])
    )
    identities = {name: brute_force.search(adjacency, name)[0] for name in counts}
    expected = [
        (name, get_most_frequent_name(names, counts), len(names))
        for name, names in identities.items()
    ]
    assert_rows(quality.resolve_customer_identities(spark, data_dir), expected)


def test_roi_per_identity_aggregates_all_name_variants(spark, data_dir):
    identity_by_name = {
        name: identity
        for name, identity, _ in quality.resolve_customer_identities(
            spark, data_dir
        ).collect()
    }

    def sum_by_identity(statement: str) -> dict:
        values_by_identity = defaultdict(list)
        for name, value in fetch_sql_rows(
            data_dir,
            with_shared_subqueries(f"{statement} WHERE customer_name IS NOT NULL"),
        ):
            values_by_identity[identity_by_name[name]] += (
                [] if value is None else [value]
            )
        return {
            identity: sum(values) if values else None
            for identity, values in values_by_identity.items()
        }

    billed = sum_by_identity("SELECT customer_name, amount FROM cleaned_invoices")
    hours_worked = sum_by_identity("SELECT customer_name, hours FROM cleaned_entries")
    expected = [
        (
            name,
            billed[name],
            hours,
            billed[name] / hours if hours and billed[name] is not None else None,
        )
        for name, hours in hours_worked.items()
        if name in billed
    ]
    assert_rows(reports.roi_per_identity(spark, data_dir), expected)


def test_samples_up_to_five_entries_per_client_regardless_of_input_order(
    spark, data_dir, tmp_path
):
    raw = read_feed(spark, data_dir, "time_entries")
    sample = quality.time_entry_review_sample(spark, data_dir, str(tmp_path))
    sizes_sql = """
        SELECT customer_name, count(*), least(count(*), 5) FROM (SELECT DISTINCT * FROM time_entries)
        WHERE customer_name IS NOT NULL GROUP BY ALL
    """
    assert_rows(
        sample.groupBy("customer_name", "customer_entries").count(),
        fetch_sql_rows(data_dir, sizes_sql),
    )
    assert sample.select(*raw.columns).exceptAll(raw.distinct()).isEmpty()
    assert_rows(sample_per_client(clean(raw.union(raw).repartition(7))), sample)
    assert not sample_per_client(clean(raw), seed=2).exceptAll(sample).isEmpty()
    extract = spark.read.csv(
        str(tmp_path / "time_entry_review_sample"),
        header=True,
        multiLine=True,
        escape='"',
    )
    assert (extract.columns, extract.count()) == (sample.columns, sample.count())


def test_sampling_is_uniform(spark):
    num_clients, entries_per_client = 4000, 20
    entries = spark.range(num_clients * entries_per_client).select(
        lit("Ann").alias("employee_name"),
        lit("ROOF").alias("project_name"),
        expr(f"string(id DIV {entries_per_client})").alias("customer_name"),
        (col("id") % entries_per_client).cast("double").alias("hours"),
    )
    sample_counts = [
        count
        for _, count in sample_per_client(entries).groupBy("hours").count().collect()
    ]
    prob = 5 / entries_per_client
    assert len(sample_counts) == entries_per_client
    assert all(
        abs(count - num_clients * prob) < 4 * math.sqrt(num_clients * prob * (1 - prob))
        for count in sample_counts
    )
