"""Exact Jaccard similarity between sets, avoiding a full self-join on frequent items.

Both operators take ``members``: a materialized table of distinct, non-null (``owner``, ``item``) rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bit_xor,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from billweave.operators.joins import join_skewed, union_all
from billweave.operators.ordered import top_n_per_group, with_running_sums
from billweave.operators.pairs import join_in_tiles, pairs_in_groups, find_shared_items
from billweave.sources.scratch import discard, materialize, materialize_all

# An item with more owners than this is frequent. The threshold affects performance, never the result.
FREQUENT_ITEM_THRESHOLD = 128

# Floating-point tolerance for products that should be whole numbers.
_EPSILON = 1e-9

_QUERY_KEY = ["popular_a", "size_a"]
# Longest common prefix used to find initial matches. This also affects only performance.
_MAX_PREFIX_LENGTH = 8


def find_similar_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs ``owner_a`` < ``owner_b`` with a ``similarity`` of at least ``threshold``, which must be positive.

    Identical sets are deduplicated first. Two different sets can be similar only if they share
    one of their rarest items (the prefix filter of Xiao, Wang, Lin and Yu, "Efficient similarity
    joins for near duplicate detection", 2008), so only those candidates are compared in full.
    """
    fingerprints = members.groupBy("owner").agg(
        _set_fingerprint(col("item")).alias("contents")
    )
    set_ids = fingerprints.groupBy("contents").agg(F.min("owner").alias("set"))
    owners = materialize(
        join_skewed(fingerprints, set_ids, "contents").select("owner", "set")
    )
    sets = join_skewed(members, owners.filter("owner = set"), "owner").select(
        "set", "item"
    )

    similar_pairs = _find_similar_sets(sets, threshold)
    for side in "ab":
        similar_pairs = join_skewed(
            similar_pairs, _suffix_columns(owners, side), f"set_{side}"
        )
    identical_pairs = pairs_in_groups(owners, ["set"], "owner").selectExpr(
        "a.owner AS owner_a", "b.owner AS owner_b", "1D AS similarity"
    )
    owner_cols = ["owner_a", "owner_b"]
    return union_all([similar_pairs, identical_pairs]).select(
        least(*owner_cols).alias("owner_a"),
        greatest(*owner_cols).alias("owner_b"),
        "similarity",
    )


def _find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of different sets that meet the threshold, with the smaller set as ``set_a``."""
    item_counts = sets.groupBy("item").agg(F.count("*").alias("holders"))
    ranked_items = with_running_sums(
        join_skewed(sets, item_counts, "item"),
        ["set"],
        ["holders", "item"],
        {"place": lit(1)},
    )
    size = col("place_total")
    non_unique_items = materialize(
        ranked_items.filter(col("holders") > 1).select(
            "set", "item", size.alias("size"), (size - col("place") + 1).alias("rest")
        )
    )

    # Positional filter: from their first common item on, both sets need enough items left to meet the threshold.
    overlap_ratio = threshold / (1 + threshold)
    smaller_prefixes = non_unique_items.filter(
        col("rest") >= 2 * overlap_ratio * col("size") * (1 - _EPSILON)
    )
    larger_prefixes = non_unique_items.filter(
        col("rest") >= threshold * col("size") * (1 - _EPSILON)
    )
    size_a, size_b = col("size_a"), col("size_b")
    pair_cols = ["set_a", "size_a", "set_b", "size_b"]
    candidates = (
        join_in_tiles(
            _suffix_columns(smaller_prefixes, "a", keep="item"),
            _suffix_columns(larger_prefixes, "b", keep="item"),
            ["item"],
        )
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (col("set_a") < col("set_b")))
        )
        .filter(
            least("rest_a", "rest_b")
            >= overlap_ratio * (size_a + size_b) * (1 - _EPSILON)
        )
        .select(*pair_cols)
        .distinct()
    )
    items = non_unique_items.select("set", "item")
    return (
        find_shared_items(
            candidates,
            _suffix_columns(items, "a", keep="item"),
            _suffix_columns(items, "b", keep="item"),
            "item",
        )
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared"))
        .select("set_a", "set_b", _jaccard().alias("similarity"))
        .filter(col("similarity") >= threshold)
    )


def find_most_similar(
    members: DataFrame, count: int, popular_above: int = FREQUENT_ITEM_THRESHOLD
) -> DataFrame:
    """For each ``owner_a``, find the ``count`` most similar ``owner_b`` that share an item with it.

    Also returns ``shared``, ``similarity`` and ``rank``; ties go to the smallest owner.

    Owners are joined directly only on rare items. Pairs that share only frequent items are
    covered by ``_match_by_frequent_items``, so the result is exact.
    """
    rare_members, owners, has_frequent_items = _split_by_item_frequency(
        members, popular_above
    )
    matches = join_skewed(
        _suffix_columns(rare_members, "a", keep="item"),
        _suffix_columns(rare_members, "b", keep="item"),
        "item",
    )
    matches = matches.groupBy("owner_a", "owner_b").agg(F.count("*").alias("shared"))
    for side in "ba":
        matches = join_skewed(matches, _suffix_columns(owners, side), f"owner_{side}")
    pair_cols = ["owner_a", "size_a", "owner_b", "size_b"]
    matches = matches.select(
        *pair_cols, (col("shared") + _count_shared_frequent_items()).alias("shared")
    )
    if has_frequent_items:
        frequent_matches = _match_by_frequent_items(
            owners.filter(F.size("popular") > 0), count + 1
        )
        matches = (
            union_all([matches, frequent_matches])
            .groupBy(*pair_cols)
            .agg(F.max("shared").alias("shared"))
        )
    scored = matches.filter("owner_a != owner_b").select(
        "owner_a", "owner_b", "shared", _jaccard().alias("similarity")
    )
    return top_n_per_group(
        scored, ["owner_a"], [desc("similarity"), "owner_b"], count, "rank"
    )


def _split_by_item_frequency(
    members: DataFrame, cutoff: int
) -> tuple[DataFrame, DataFrame, bool]:
    """Split the items into rare and frequent at the frequency ``cutoff``.

    Returns the members with rare items; each owner's ``size`` and frequent items (``popular``), rarest
    first; and whether any item is frequent.

    Owners with the same frequent items are searched as one group. If moderately frequent items fragment
    the owners of a hot item, and joining on them directly is far cheaper, the cutoff is raised.
    """
    item_counts = members.groupBy("item").agg(F.count("*").alias("holders"))
    members = materialize(join_skewed(members, item_counts, "item"))
    while True:
        is_frequent = col("holders") > cutoff
        frequent_items = sort_array(
            collect_list(when(is_frequent, struct("holders", "item")))
        )["item"]
        owners = materialize(
            members.groupBy("owner").agg(
                F.count("*").alias("size"), frequent_items.alias("popular")
            )
        )
        next_cutoff = F.pow(2, floor(log2("holders")) + 1).alias("limit")
        lowest_bucket = (
            members.filter(is_frequent)
            .groupBy(next_cutoff)
            .agg(F.sum("holders").alias("pairs"))
        )
        lowest_bucket = lowest_bucket.orderBy("limit").first()
        groups_per_item = (
            owners.select("popular")
            .distinct()
            .select(explode("popular").alias("item"))
            .groupBy("item")
            .count()
        )
        if (
            not lowest_bucket
            or 16 * lowest_bucket.pairs
            > groups_per_item.agg(F.sum(F.pow("count", 2))).first()[0]
        ):
            return (
                members.filter(~is_frequent).select("owner", "item"),
                owners,
                bool(lowest_bucket),
            )
        discard(owners)
        cutoff = lowest_bucket.limit


def _match_by_frequent_items(owners: DataFrame, count: int) -> DataFrame:
    """Find each owner's top matches, counting only shared frequent items. May include self-matches.

    Among owners with the same frequent items, the smallest sets score highest, and all queries with the
    same frequent items and size have the same result. Shared rare items can only raise these scores,
    so an owner that ranks below these matches and shares no rare item cannot outrank them.
    """
    queries, targets = materialize_all(
        _suffix_columns(owners, "a").select(*_QUERY_KEY).distinct(),
        _suffix_columns(
            top_n_per_group(
                owners, ["popular"], ["size", "owner"], count, "place"
            ).drop("place"),
            "b",
        ),
    )
    candidates = _candidates(
        materialize(_with_similarity_lower_bound(queries, targets, count)), targets
    )
    matches = candidates.withColumn("shared", _count_shared_frequent_items()).filter(
        _jaccard() >= col("floor")
    )
    distinct_matches = matches.select(
        *_QUERY_KEY, "owner_b", "size_b", "shared"
    ).distinct()
    top_matches = top_n_per_group(
        distinct_matches, _QUERY_KEY, [_jaccard().desc(), "owner_b"], count, "place"
    )
    return join_skewed(_suffix_columns(owners, "a"), top_matches, _QUERY_KEY)


def _with_similarity_lower_bound(
    askers: DataFrame, offers: DataFrame, count: int
) -> DataFrame:
    """Add ``floor`` to each query in ``askers``: a similarity that ``count`` targets in ``offers`` are known to reach.

    The bound comes from a few targets that share a prefix or an item with the query.
    """

    def explode_blocking_keys(rows: DataFrame, items_col: str) -> DataFrame:
        prefixes = transform(
            F.slice(items_col, 1, _MAX_PREFIX_LENGTH),
            lambda _, i: F.slice(items_col, 1, i + 1),
        )
        return rows.withColumn(
            "hint",
            explode(array_union(prefixes, transform(items_col, lambda x: array(x)))),
        )

    smallest_targets = top_n_per_group(
        explode_blocking_keys(offers, "popular_b"),
        ["hint"],
        ["size_b", "owner_b"],
        2 * count,
        "place",
    )
    candidates = join_skewed(
        explode_blocking_keys(askers, "popular_a"), smallest_targets, "hint"
    ).withColumn("shared", _count_shared_frequent_items())
    scores = candidates.select(
        *_QUERY_KEY, "owner_b", _jaccard().alias("similarity")
    ).distinct()
    top_scores = top_n_per_group(
        scores, _QUERY_KEY, [desc("similarity")], count, "place"
    )
    return top_scores.groupBy(*_QUERY_KEY).agg(
        when(F.count("*") == count, F.min("similarity")).otherwise(0.0).alias("floor")
    )


def _candidates(askers: DataFrame, offers: DataFrame) -> DataFrame:
    """Generate the query-target pairs that could meet the query's similarity lower bound (``floor``).

    From their first common item on, the overlap of two sets is at most the smaller number of remaining items.
    This is checked once per group of targets with the same item, size and ``rest``, before generating any pairs.
    """

    def explode_items(rows: DataFrame, side: str) -> DataFrame:
        exploded = rows.select(
            "*", posexplode(f"popular_{side}").alias("place", "item")
        )
        return exploded.withColumn(
            f"rest_{side}", F.size(f"popular_{side}") - col("place")
        ).drop("place")

    join_keys = ["item", "size_b", "rest_b"]
    target_items = explode_items(offers, "b")
    probes = join_skewed(
        explode_items(askers, "a"), target_items.select(*join_keys).distinct(), "item"
    )
    viable_probes = probes.withColumn("shared", least("rest_a", "rest_b")).filter(
        _jaccard() >= col("floor")
    )
    return join_in_tiles(
        materialize(viable_probes.drop("shared", "rest_a")), target_items, join_keys
    )


def _count_shared_frequent_items() -> Column:
    return F.size(array_intersect("popular_a", "popular_b")).cast("bigint")


def _set_fingerprint(item: Column) -> Column:
    """Aggregate distinct items into an order-independent 128-bit fingerprint."""
    return struct(
        *[bit_xor(xxhash64(lit(half), item)).alias(half) for half in ("high", "low")]
    )


def _jaccard() -> Column:
    return col("shared") / (col("size_a") + col("size_b") - col("shared"))


def _suffix_columns(rows: DataFrame, suffix: str, keep: str | None = None) -> DataFrame:
    """Append ``_<suffix>`` to every column name except ``keep``, to mark one side of a pair."""
    return rows.toDF(
        *[name if name == keep else f"{name}_{suffix}" for name in rows.columns]
    )
