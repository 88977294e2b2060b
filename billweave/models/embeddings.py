"""Node embeddings for customers, projects and employees. Nodes that share work get similar vectors."""

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    lit,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from billweave.graph.model import CUSTOMER, EMPLOYEE, PROJECT, StoredGraph
from billweave.operators.components import symmetrize_edges, deduplicate_edges
from billweave.operators.joins import join_skewed
from billweave.session import get_shuffle_partitions
from billweave.sources.scratch import discard, materialize, materialize_counted

EMBEDDED_LABELS = (CUSTOMER, PROJECT, EMPLOYEE)


def embed_nodes(
    graph: StoredGraph, dimensions: int = 64, iterations: int = 4, seed: int = 1
) -> DataFrame:
    """Return each node with a unit-length ``embedding``, and ``x`` and ``y`` coordinates for plotting.

    The dot product of two embeddings is their cosine similarity. Each node is initialised with a random
    vector, and each iteration sums it with its neighbours' vectors, down-weighting high-degree nodes
    (based on Chen et al., "Fast and accurate network embeddings via very sparse random projection",
    2019). The plot coordinates are the embeddings' first two principal components.
    """
    nodes = graph.nodes.filter(col("node_label").isin(*EMBEDDED_LABELS))
    neighbours = symmetrize_edges(
        deduplicate_edges(StoredGraph(nodes, graph.edges).neighbours())
    )
    edges = materialize(neighbours.union(nodes.select("node_id", "node_id")))

    random_vector = transform(
        lit(list(range(dimensions))),
        lambda dim: xxhash64("node", lit(seed), dim) / 2.0**63,
    )
    # Vectors are far larger than ids, so repartition explicitly to stop Spark sizing these tasks by the ids.
    degrees = (
        edges.groupBy("node")
        .count()
        .repartition(get_shuffle_partitions(edges.sparkSession))
    )
    scaled_vector = _scale_to_length("vector", length=1 / sqrt("count")).alias("vector")
    vectors, node_count = materialize_counted(
        degrees.withColumn("vector", random_vector).select("node", scaled_vector)
    )

    # Per-dimension sums allow map-side aggregation, so a high-degree node's neighbour vectors are not shuffled individually.
    vector_sum = array(
        *[expr(f"sum(vector[{dim}])") for dim in range(dimensions)]
    ).alias("vector")
    for _ in range(iterations):
        previous_vectors = vectors
        vectors = materialize(
            join_skewed(edges, vectors, "node")
            .groupBy(col("neighbour").alias("node"))
            .agg(count("*").alias("count"), vector_sum)
            .select("node", scaled_vector)
        )
        discard(previous_vectors)
    discard(edges)

    embeddings = vectors.select(
        col("node").alias("node_id"),
        _scale_to_length("vector", length=lit(1.0)).alias("embedding"),
    )
    projected = embeddings.withColumns(
        _project_to_2d(embeddings) if node_count > 2 else {"x": lit(0.0), "y": lit(0.0)}
    )
    return nodes.select("node_id", "node_label", "node_name").join(projected, "node_id")


def _project_to_2d(embeddings: DataFrame) -> dict[str, Column]:
    vectors = embeddings.select(array_to_vector("embedding").alias("features"))
    components = PCA(k=2, inputCol="features").fit(vectors).pc.toArray().T.tolist()
    products = [
        zip_with("embedding", lit(component), lambda a, b: a * b)
        for component in components
    ]
    return {
        name: aggregate(terms, lit(0.0), lambda acc, x: acc + x)
        for name, terms in zip("xy", products)
    }


def _scale_to_length(vector_column: str, length: Column) -> Column:
    """Scale a vector to the given L2 norm and cast it to float, which halves storage and shuffle size."""
    return aggregate(
        vector_column,
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_squares: transform(
            vector_column, lambda x: (x * length / sqrt(sum_squares)).cast("float")
        ),
    )
