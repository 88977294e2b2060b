"""Multi-source shortest paths in an unweighted graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, some

from billweave.operators.joins import join_skewed, union_all
from billweave.sources.scratch import (
    discard,
    materialize,
    materialize_counted,
    union_scratch_tables,
)

_PATH_KEY = ["source", "node"]

# Buckets for a node's distance from either endpoint of a path: 1, 2, 3, or 4+ hops.
_REACHES = (1, 2, 3, 4)


def shortest_paths(edges: DataFrame, sources: DataFrame, symmetric: bool) -> DataFrame:
    """Find every ``node`` reachable from each ``source`` along the edges (``node``, ``neighbour``), at any depth.

    ``hops`` is the shortest distance, 0 for the source itself; ``via`` is the smallest predecessor;
    ``paths`` counts the shortest paths. Set ``symmetric`` if every edge has a reverse edge, so that
    the visited set only needs the last two BFS levels. The edges are read once per level, so pass a
    materialized table.
    """
    return union_scratch_tables(
        _breadth_first_search(edges, _init_frontier(sources), symmetric)
    )


def orient_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``descends`` to symmetric edges: whether the edge leads away from the nearest ``source`` in ``roots``."""
    super_source = roots.selectExpr("0 AS source", "source AS node")
    depths = union_scratch_tables(
        _breadth_first_search(edges, super_source, symmetric=True)
    ).select("node", "hops")
    for endpoint in ("node", "neighbour"):
        edges = join_skewed(
            edges, depths.toDF(endpoint, f"{endpoint}_depth"), endpoint, "left"
        )
    return edges.selectExpr(
        "node", "neighbour", "coalesce(node_depth < neighbour_depth, false) AS descends"
    )


def path_shares(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute a ``share`` per ``source`` and ``node`` that sums to the node's betweenness over all possible sources.

    This is the dependency from Brandes, "A faster algorithm for betweenness centrality" (2001),
    accumulated backwards from the deepest BFS level. ``edges`` must come from ``orient_edges``.
    Nearly all paths from a source pass through its neighbours and the nodes between it and a hub, which
    would give source sampling a high variance. Each path is therefore counted twice from one endpoint and
    not from the other. If it passes the node heading towards or away from a root, it is counted from the
    root-side endpoint, since most sources lie on that side. Otherwise it is counted from the endpoint
    further from the node (following Geisberger, Sanders and Schultes,
    "Better approximation of betweenness centrality", 2008).
    """
    levels = _breadth_first_search(
        edges,
        _init_frontier(sources),
        symmetric=True,
        descents="if(descends, paths, 0D)",
    )
    # The dependency is bucketed by the distance from the node to the target.
    bucket_cols = [f"part_{distance}" for distance in _REACHES]
    sum_cols = [*bucket_cols, "from_above", "from_below"]
    bfs_cols = ["hops", "paths", "descents"]
    zero_exprs = [f"0D AS {name}" for name in sum_cols]
    shifted_buckets = [
        "1",
        *bucket_cols[:-2],
        f"({bucket_cols[-2]} + {bucket_cols[-1]})",
    ]
    dependencies = [
        materialize(levels[-1].selectExpr(*_PATH_KEY, *bfs_cols, *zero_exprs))
    ]
    # Only nodes in the parent level have non-null paths; messages sent to other nodes are dropped.
    agg_exprs = [
        *[f"max({name}) AS {name}" for name in bfs_cols],
        *[f"max(paths) * sum({name}) AS {name}" for name in sum_cols],
    ]
    weighted_sum = " + ".join(
        f"(1 + sign(least(hops - 1, {_REACHES[-1]}) - {distance})) * {expr}"
        for distance, expr in zip(_REACHES, shifted_buckets)
    )
    # Messages travel against the path direction: on a descending edge, the paths leave the receiver towards a root.
    message_exprs = [
        *shifted_buckets,
        f"if(descends, {weighted_sum}, 2 * ({' + '.join(shifted_buckets)}))",
        f"if(descends, 0, {weighted_sum})",
    ]
    for parent_level in reversed(levels[1:-1]):
        messages = join_skewed(edges, dependencies[-1], "node").selectExpr(
            "source",
            "neighbour AS node",
            *[
                f"{expr} / paths AS {name}"
                for expr, name in zip(message_exprs, sum_cols)
            ],
        )
        receivers = parent_level.selectExpr(*_PATH_KEY, *bfs_cols, *zero_exprs)
        aggregated = (
            union_all([receivers, messages])
            .groupBy(*_PATH_KEY)
            .agg(*map(F.expr, agg_exprs))
        )
        dependencies.append(materialize(aggregated.filter("paths IS NOT NULL")))
    discard(*levels)
    share_expr = (
        "(descents * from_above + (paths - descents) * from_below) / paths AS share"
    )
    return union_scratch_tables(dependencies).selectExpr(*_PATH_KEY, share_expr)


def _init_frontier(sources: DataFrame) -> DataFrame:
    return sources.selectExpr("source", "source AS node")


def _breadth_first_search(
    edges: DataFrame, start_nodes: DataFrame, symmetric: bool, **extra_sums: str
) -> list[DataFrame]:
    """Run a BFS and return one scratch table per level. ``extra_sums`` are summed over a node's incoming edges."""
    initial_frontier = start_nodes.select(
        *_PATH_KEY,
        lit(0).alias("hops"),
        lit(None).cast(edges.schema["node"].dataType).alias("via"),
        lit(1.0).alias("paths"),
        *[lit(0.0).alias(name) for name in extra_sums],
    )
    levels = [materialize(initial_frontier)]
    agg_exprs = [
        F.min("hops").alias("hops"),
        F.min("via").alias("via"),
        *[F.sum(name).alias(name) for name in ("paths", *extra_sums)],
        some("visited").alias("visited"),
    ]
    extra_exprs = [f"{expr} AS {name}" for name, expr in extra_sums.items()]
    while True:
        visited = union_scratch_tables(levels[-2:] if symmetric else levels).selectExpr(
            "*", "true AS visited"
        )
        messages = join_skewed(edges, levels[-1], "node").selectExpr(
            "source",
            "neighbour AS node",
            "hops + 1 AS hops",
            "node AS via",
            "paths",
            *extra_exprs,
            "false AS visited",
        )
        reached = visited.unionByName(messages).groupBy(*_PATH_KEY).agg(*agg_exprs)
        frontier, frontier_size = materialize_counted(
            reached.filter("NOT visited").drop("visited")
        )
        if not frontier_size:
            discard(frontier)
            return levels
        levels.append(frontier)
