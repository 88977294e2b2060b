"""Export the property graph as CSV files for a graph database's offline importer.

Bulk import is much faster than transactions when loading a large graph into an empty database.
The headers mark ids, labels and edge endpoints with ``:ID``, ``:LABEL``, ``:START_ID``, ``:END_ID``
and ``:TYPE``, and give each property's type after a colon. Every part file has a header row, and
values may span multiple lines; the importer must be configured for both.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from billweave.graph.model import CUSTOMER, EDGE_ENDPOINTS, NODE_KEYS, PropertyGraph
from billweave.session import run_concurrently
from billweave.sources.csv_files import write_extract

# Maps Spark type names to importer type names where they differ.
_IMPORT_TYPES = {"bigint": "long"}


def write_bulk_files(graph: PropertyGraph, folder: str) -> dict[str, DataFrame]:
    """Overwrite one CSV folder per label and edge type, and return the DataFrames read back from them."""
    tables = {label: _node_rows(label, nodes) for label, nodes in graph.nodes.items()}
    tables |= {
        edge_type: _edge_rows(edge_type, edges)
        for edge_type, edges in graph.edges.items()
    }
    write_tasks = {
        name: partial(write_extract, df, folder, name) for name, df in tables.items()
    }
    return run_concurrently(graph.nodes[CUSTOMER].sparkSession, write_tasks)


def _node_rows(label: str, nodes: DataFrame) -> DataFrame:
    return nodes.select(
        _import_id(label).alias(":ID"),
        lit(label).alias(":LABEL"),
        *_property_columns(nodes),
    )


def _edge_rows(edge_type: str, edges: DataFrame) -> DataFrame:
    src_label, dst_label = EDGE_ENDPOINTS[edge_type]
    return edges.select(
        _import_id(src_label).alias(":START_ID"),
        _import_id(dst_label).alias(":END_ID"),
        lit(edge_type).alias(":TYPE"),
        *_property_columns(edges.drop(*NODE_KEYS[src_label], *NODE_KEYS[dst_label])),
    )


def _import_id(label: str) -> Column:
    """Build a string id from the label and node key. Amounts keep full precision to avoid id collisions."""
    return concat_ws(
        "|", lit(label), *[col(name).cast("string") for name in NODE_KEYS[label]]
    )


def _property_columns(df: DataFrame) -> list[Column]:
    return [
        col(name).alias(f"{name}:{_IMPORT_TYPES.get(dtype, dtype)}")
        for name, dtype in df.dtypes
    ]
