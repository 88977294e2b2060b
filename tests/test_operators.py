"""Test the generic operators against brute-force results, using large-input query plans and skewed keys."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when, xxhash64

from billweave.operators import similarity
from billweave.operators.components import connected_components
from billweave.operators.ids import IdRange, unused_ids
from billweave.operators.joins import join_skewed, replicate_rows, select_new_keys
from billweave.operators.kmeans import kmeans
from billweave.operators.nearest import find_nearest_other_owner
from billweave.operators.ordered import (
    exact_median,
    top_n_per_group,
    with_previous_row,
    with_running_sums,
)
from billweave.operators.pairs import join_in_tiles, pairs_in_groups
from billweave.operators.paths import shortest_paths
from billweave.operators.similarity import find_most_similar, find_similar_pairs
from billweave.operators.typos import build_single_edit_edges
from billweave.session import session_settings
from tests import brute_force
from tests.support import NAN, assert_rows, run_and_get_plan, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")

EDGE_LIST_SCHEMA = "node bigint, neighbour bigint"


@pytest.fixture
def groups():
    """Return sorted distinct integers by group. One group holds about half the values, and one has a null key."""
    rng = random.Random(1)
    sizes = {
        "hot": 300,
        None: 120,
        "single": 1,
        **{f"small {i}": rng.randrange(2, 12) for i in range(30)},
    }
    return {
        name: sorted(rng.sample(range(-1000, 1000), size))
        for name, size in sizes.items()
    }


def create_groups_df(spark, groups):
    return create_df(
        spark,
        "name string, value bigint",
        [(name, v) for name, values in groups.items() for v in values],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_skewed_splits_hot_key_in_aggregate_self_join(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    df = spark.range(0, 200_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )
    agg_df = df.groupBy("key").agg(F.min("value").alias("smallest"))
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with session_settings(spark, skew_settings):
        result = join_skewed(df, agg_df, "key", how).groupBy("key").max()
        assert "skew=true" in run_and_get_plan(result)
        assert_rows(result, df.join(agg_df, "key", how).groupBy("key").max())


def test_select_new_keys_uses_one_shuffle(spark):
    df = create_df(
        spark,
        "key double, note string",
        [(1.0, "a"), (1.0, "a"), (2.0, None), (NAN, "b"), (-0.0, "c")],
    )
    result = select_new_keys(
        df,
        create_df(spark, "key double", [(NAN,), (0.0,), (0.0,), (3.0,), (None,)]),
        ["key"],
    )
    assert run_and_get_plan(result).count("Exchange") == 1
    assert_rows(result, [(1.0, "a"), (2.0, None)])


def test_replicate_rows_numbers_replicas_across_partitions(spark):
    sizes = {"hot": [1003], "full block": [10], None: [1]}
    replicas = replicate_rows(
        create_groups_df(spark, sizes), col("value"), "copy", block=10
    )
    assert_rows(
        replicas,
        [(name, size, i + 1) for name, (size,) in sizes.items() for i in range(size)],
    )
    assert (
        replicas.filter("name = 'hot'").select(spark_partition_id()).distinct().count()
        == 8
    )


def test_top_n_per_group_limits_before_shuffle(spark, groups):
    result = top_n_per_group(
        create_groups_df(spark, groups), ["name"], ["value"], 2, "rank"
    )
    assert "row_number(), 2, Partial" in run_and_get_plan(result)
    assert_rows(
        result,
        [
            (name, v, i + 1)
            for name, values in groups.items()
            for i, v in enumerate(values[:2])
        ],
    )


def test_running_sums_continue_across_partitions(spark, groups):
    sums = {"rank": lit(1), "sum": col("value")}
    result = with_running_sums(
        create_groups_df(spark, groups), ["name"], [desc("value")], sums
    )
    expected = [
        (name, value, len(values) - i, sum(values[i:]), len(values), sum(values))
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]
    assert_rows(
        result.select("name", "value", "rank", "sum", "rank_total", "sum_total"),
        expected,
    )


def test_previous_row_is_found_across_partitions(spark, groups):
    result = with_previous_row(create_groups_df(spark, groups), ["name"], ["value"])
    expected = [
        (name, *pair)
        for name, values in groups.items()
        for pair in zip(values, [None, *values])
    ]
    assert_rows(result.select("name", "value", "previous.value"), expected)


def test_exact_median_with_many_duplicates(spark, groups):
    groups = {
        name: [value // 70 for value in values] for name, values in groups.items()
    }
    result = exact_median(
        create_groups_df(spark, groups | {"unknown": [None]}), ["name"], col("value")
    )
    assert_rows(
        result,
        [
            (name, float(statistics.median(values)), len(values))
            for name, values in groups.items()
        ],
    )


@pytest.mark.parametrize(
    "used", [[], [-5], [1, 7], [2**63 - 1], [-(2**63), -3, 2**62, 2**63 - 1]]
)
def test_new_ids_are_unique_unused_and_deterministic(spark, used):
    id_range = unused_ids(create_df(spark, "id bigint", [(value,) for value in used]))
    assert not any(id_range.first <= value <= id_range.last for value in used)
    assigned_rows = (
        id_range.assign(spark.range(2000), "new_id", ["id"])
        .filter(id_range.holds("new_id"))
        .collect()
    )
    assert len({row.new_id for row in assigned_rows}) == 2000
    assert_rows(
        id_range.assign(spark.range(2000).repartition(3), "new_id", ["id"]),
        assigned_rows,
    )


def test_exhausted_id_range_raises(spark):
    with pytest.raises(PySparkException, match="do not suffice"):
        IdRange(1, 10).assign(spark.range(11), "new_id", ["id"]).collect()


def test_tiling_yields_each_pair_once_and_spreads_large_group_across_partitions(
    spark, groups
):
    pairs = pairs_in_groups(
        create_groups_df(spark, groups), ["name"], "value", tile_side=20
    )
    expected = [
        (name, *pair)
        for name, values in groups.items()
        if name
        for pair in itertools.combinations(values, 2)
    ]
    assert_rows(pairs.select("name", "a.value", "b.value"), expected)
    max_partition_size = (
        pairs.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
    )
    assert max_partition_size.first()[0] < len(expected) / 4


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(i, i + 1) for i in range(200)]
        + [(i, 1000) for i in range(1001, 1200)]
        + [(-1, -1)]
    )
    edges += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    components = defaultdict(set)
    for node, component in connected_components(
        create_df(spark, EDGE_LIST_SCHEMA, edges)
    ).collect():
        components[component].add(node)
    adjacency = brute_force.build_adjacency(edges)
    assert set().union(*components.values()) == set(adjacency)
    assert all(
        nodes == set(brute_force.search(adjacency, component)[0])
        for component, nodes in components.items()
    )


def test_directed_shortest_paths_terminate_on_cycles(spark):
    edges = create_df(
        spark,
        EDGE_LIST_SCHEMA,
        [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 1), (5, 5), (6, 1)],
    )
    result = shortest_paths(
        edges, create_df(spark, "source bigint", [(1,), (9,)]), symmetric=False
    )
    paths_from_node_1 = [
        (1, 0, None, 1.0),
        (2, 1, 1, 1.0),
        (3, 1, 1, 1.0),
        (4, 2, 2, 2.0),
        (5, 3, 4, 2.0),
    ]
    assert_rows(
        result, [(1, *row) for row in paths_from_node_1] + [(9, 9, 0, None, 1.0)]
    )


def test_single_edit_edges_match_brute_force_connectivity(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("ab\N{ROCKET}", k=rng.randrange(4, 9))) for _ in range(250)
    ]
    texts += [
        "",
        "z",
        "q" * 2000,
        "q" * 1000 + "r" + "q" * 999,
        "q" * 1997,
        "wxyz",
        "xwyz",
    ]
    edges = build_single_edit_edges(
        create_df(spark, "node bigint, text string", enumerate(texts))
    ).collect()
    pairs = itertools.combinations(range(len(texts)), 2)
    expected = brute_force.build_adjacency(
        (i, j) for i, j in pairs if brute_force.within_one_edit(texts[i], texts[j])
    )
    actual = brute_force.build_adjacency(edges)
    assert all(neighbour in expected[node] for node, neighbour in edges)
    assert all(
        neighbours <= brute_force.search(actual, node)[0].keys()
        for node, neighbours in expected.items()
    )


@pytest.fixture
def sets():
    """Return mostly small item sets by owner, with many duplicate sets and a few high-frequency items."""
    rng = random.Random(4)
    items_by_owner = {
        f"owner {i:03d}": set(
            rng.sample(range(10, 130), rng.choice([0, 0, 1, 2, 3, 6]))
        )
        for i in range(150)
    }
    for item, frequency in enumerate([0.6, 0.3, 0.3, 0.1]):
        for items in rng.sample(
            list(items_by_owner.values()), int(frequency * len(items_by_owner))
        ):
            items.add(item)
    return {"holds all": set(range(130))} | {
        owner: items for owner, items in items_by_owner.items() if items
    }


def create_members_df(spark, sets):
    return create_groups_df(spark, sets).toDF("owner", "item")


@pytest.mark.parametrize("threshold", [0.5, 0.3])
def test_similar_pairs_match_exact_jaccard(spark, sets, threshold):
    pairs = itertools.combinations(sorted(sets), 2)
    scored = [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs]
    assert_rows(
        find_similar_pairs(create_members_df(spark, sets), threshold),
        [row for row in scored if row[2] >= threshold],
    )


@pytest.mark.parametrize("popular_above", [3, 10, 1000])
def test_most_similar_is_exact_for_any_popularity_threshold(spark, sets, popular_above):
    expected = []
    for a, items_a in sets.items():
        ranked = sorted(
            (-len(items_a & items_b) / len(items_a | items_b), b)
            for b, items_b in sets.items()
            if b != a
        )
        expected += [
            (a, b, len(items_a & sets[b]), -score, i + 1)
            for i, (score, b) in enumerate(ranked[:5])
            if score
        ]
    assert_rows(
        find_most_similar(create_members_df(spark, sets), 5, popular_above), expected
    )


def capture_candidate_pairs(spark, sets, popular_above):
    with patch.object(
        similarity, "_candidates", wraps=similarity._candidates
    ) as candidates_spy:
        assert (
            find_most_similar(create_members_df(spark, sets), 5, popular_above).count()
            == len(sets) * 5
        )
    return similarity._candidates(*candidates_spy.call_args.args)


def test_moderately_frequent_items_do_not_cause_candidate_explosion_on_hot_item(spark):
    sets = {f"owner {i:03d}": {-1, i // 5, 1000 + i % 60} for i in range(300)}
    assert capture_candidate_pairs(spark, sets, popular_above=4).count() == 6


def test_candidates_are_pruned_for_high_frequency_items(spark):
    rng = random.Random(1)
    sets = {f"owner {i:04d}": set(rng.sample(range(20), 7)) for i in range(2000)}
    unpruned_pair_count = 20 * (2000 * 7 / 20) ** 2
    assert (
        capture_candidate_pairs(spark, sets, popular_above=128).count()
        < unpruned_pair_count / 2
    )


def test_tiled_join_spreads_single_key_across_partitions(spark):
    left, right = (
        spark.range(300).selectExpr("0 AS item", f"id AS {side}") for side in "ab"
    )
    partition_counts = (
        join_in_tiles(left, right, ["item"], tile_side=30)
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == 300 * 300 > 4 * max(sizes)


def metres_between(site_a, site_b):
    points = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in (map(math.radians, site[1:]) for site in (site_a, site_b))
    ]
    return math.floor(2 * 6_371_000 * math.asin(min(math.dist(*points) / 2, 1)) + 0.5)


@pytest.mark.parametrize("crowd", [4, 1000])
def test_nearest_sites_are_exact_in_dense_areas_at_poles_and_across_antimeridian(
    spark, crowd
):
    rng = random.Random(5)
    clusters = [
        (48.0, 11.0, 0.4),
        (48.0, 11.0, 0.01),
        (48.1, 11.1, 0.00001),
        (-17.0, 180.0, 0.2),
        (89.8, 0.0, 0.2),
    ]
    sites = {
        (
            rng.choice(["big", "big", f"small {rng.randrange(20)}"]),
            lat + rng.uniform(-spread, spread),
        )
        + (
            (lon + rng.uniform(-spread, spread) * (900 if lat > 89 else 1) + 180) % 360
            - 180,
        )
        for lat, lon, spread in clusters * 70
    }
    sites |= {(f"tenant {i}", 5.0, 5.0) for i in range(20)} | {
        ("alone", -40.0, i / 1000) for i in range(10)
    }
    expected = []
    for site in sites:
        metres, other = min(
            (metres_between(site, other), other)
            for other in sites
            if other[0] != site[0]
        )
        expected.append(
            (*site, *other, metres)
            if metres <= 25_000
            else (*site, None, None, None, None)
        )
    sites_df = create_df(spark, "owner string, lat double, lon double", sites)
    assert_rows(find_nearest_other_owner(sites_df, 25_000, crowd), expected)


def test_nearest_sites_are_exact_between_two_dense_single_owner_clusters(spark):
    rng = random.Random(6)
    centres = {"east": (48.0, 11.05), "west": (48.0, 11.0)}
    sites = [
        (owner, rng.gauss(lat, 0.002), rng.gauss(lon, 0.002))
        for owner, (lat, lon) in [*centres.items()] * 150
    ]
    nearest = [
        min(
            (metres_between(site, other), other)
            for other in sites
            if other[0] != site[0]
        )
        for site in sites
    ]
    result = find_nearest_other_owner(
        create_df(spark, "owner string, lat double, lon double", sites),
        25_000,
        crowd=16,
    )
    assert_rows(
        result,
        [(*site, *other, metres) for site, (metres, other) in zip(sites, nearest)],
    )


@pytest.mark.parametrize(("rare_points", "clusters"), [(0, 1), (2, 3), (4, 5), (9, 5)])
def test_kmeans_avoids_empty_clusters_and_keeps_duplicate_points_together(
    spark, rare_points, clusters
):
    points = create_df(
        spark,
        "id bigint, x double",
        enumerate([0.1] * 500 + [2.0**i for i in range(rare_points)]),
    )
    clustering = kmeans(points, ["x"], 5, ["x", "id"])
    assignments = points.select("x", clustering.cluster).distinct().collect()
    assert len(assignments) == rare_points + 1
    assert len({cluster for _, cluster in assignments}) == clusters


def test_join_skewed_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="bigint"):
        join_skewed(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")
