"""Connected components by iterative graph contraction.

In each iteration every node picks a leader from itself and its neighbours, and the graph is contracted
to the edges between distinct leaders. High-degree nodes are preferred, so a hub and its neighbours merge
in one iteration. Ties are broken randomly, so even a long chain shrinks by a constant factor per
iteration (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from billweave.operators.joins import join_skewed
from billweave.sources.scratch import discard, materialize, materialize_counted


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges, ordering each so that ``node`` < ``neighbour``."""
    endpoints = ["node", "neighbour"]
    return (
        edges.filter(col("node") != col("neighbour"))
        .select(
            least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
        )
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (``node``, ``neighbour``) in both directions."""
    reverse = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    return edges.select(inline(array(struct("node", "neighbour"), reverse)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``. Nodes with only self-loops are omitted."""
    edges, edge_count = materialize_counted(deduplicate_edges(edges))
    if not edge_count:
        return edges.toDF("node", "component")
    leader_mappings = []
    while edge_count:
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        previous_edges = edges
        edges, edge_count = materialize_counted(
            _contract_edges(edges, leader_mappings[-1])
        )
        discard(previous_edges)

    # Later mappings are smaller, so resolving leaders in reverse order is cheapest.
    components = leader_mappings[-1].toDF("node", "component")
    for leaders in reversed(leader_mappings[:-1]):
        resolved = join_skewed(
            leaders, components.toDF("leader", "component"), "leader", "left"
        )
        components = resolved.select(
            "node", coalesce("component", "leader").alias("component")
        )
    components = materialize(components)
    discard(edges, *leader_mappings)
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = symmetrize_edges(edges)
    # Pack floor(log2(degree)) into the top byte and a random tie-breaker into the remaining bits.
    degree_bits = shiftleft(floor(log2(count("*"))), 56)
    priority = degree_bits + shiftrightunsigned(xxhash64("node", lit(seed)), 8)
    candidates = (
        adjacency.groupBy("node")
        .agg(priority.alias("appeal"))
        .withColumn("leader", col("node"))
    )
    messages = join_skewed(adjacency, candidates, "node").selectExpr(
        "neighbour AS node", "appeal", "leader"
    )
    return (
        messages.unionByName(candidates)
        .groupBy("node")
        .agg(max_by("leader", "appeal").alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        joined = join_skewed(edges, leaders.toDF(endpoint, "leader"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return deduplicate_edges(edges)
