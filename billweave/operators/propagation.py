"""PageRank and label propagation using message passing.

Each step is one join and one aggregation with a map-side combine, so a hub's outgoing messages are
spread across tasks and its incoming messages are pre-aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from billweave.operators.components import symmetrize_edges, deduplicate_edges
from billweave.operators.joins import join_skewed
from billweave.sources.scratch import discard, materialize, materialize_counted

# The shuffled edges are reused for this many iterations before the scores are materialized.
CHECKPOINT_INTERVAL = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes``, treating the edges (``node``, ``neighbour``) as undirected.

    Both endpoints of every edge must be in ``nodes``. An isolated node distributes its score over all
    nodes. Isolated nodes all have the same score, so they are tracked as one scalar and excluded from the joins.
    """
    adjacency = materialize(symmetrize_edges(deduplicate_edges(edges)))
    checkpoint, connected_count = materialize_counted(
        adjacency.groupBy("node").agg(count("*").alias("degree"))
    )
    node_count = max(nodes.count(), 1)
    isolated_score = 1 / node_count
    scores = checkpoint.withColumn("score", lit(isolated_score))
    for iteration in range(1, iterations + 1):
        isolated_score = (
            1 - damping + damping * (node_count - connected_count) * isolated_score
        ) / node_count
        incoming_score = F.sum(col("score") / col("degree"))
        scores = (
            join_skewed(adjacency, scores, "node")
            .groupBy(col("neighbour").alias("node"))
            .agg(
                count("*").alias("degree"),
                (isolated_score + damping * incoming_score).alias("score"),
            )
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = materialize(scores)
            discard(checkpoint)
            checkpoint = scores
    discard(adjacency)
    return nodes.join(scores.drop("degree"), "node", "left").fillna(
        {"score": isolated_score}
    )


def propagate_labels(
    edges: DataFrame, seed_col: str, other_col: str, max_iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Run label propagation on a bipartite graph and return the ``label`` of the seed nodes and of the other nodes.

    ``edges`` is a materialized table with the two named columns and a ``weight``. Every seed starts
    with its own ID as its label. In each iteration, the other nodes and then the seeds adopt the label
    with the highest total weight among their neighbours; ties go to the smallest label. Stops early
    once the labels converge.
    """
    seed_labels = prev_labels = edges.select(
        seed_col, col(seed_col).alias("label")
    ).distinct()
    for _ in range(max_iterations):
        stale_labels = prev_labels
        prev_labels = seed_labels
        new_labels = _update_labels(
            edges,
            _update_labels(edges, prev_labels, seed_col, other_col),
            other_col,
            seed_col,
        )
        compared = new_labels.join(
            prev_labels.select(seed_col, col("label").alias("before")), seed_col
        )
        seed_labels, changed_count = materialize_counted(
            compared, col("label") != col("before")
        )
        discard(stale_labels)
        if not changed_count:
            break
    return seed_labels.select(seed_col, "label"), materialize(
        _update_labels(edges, prev_labels, seed_col, other_col)
    )


def _update_labels(
    edges: DataFrame, labels: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    return (
        join_skewed(edges, labels, src_col)
        .groupBy(dst_col, "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(dst_col)
        .agg(F.min(struct(-col("weight"), "label"))["label"].alias("label"))
    )
