"""The graph data model: node labels, edge types, natural keys and the two graph representations."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from billweave.functions.nulls import all_not_null
from billweave.operators.joins import join_skewed

CUSTOMER = "Customer"
PROJECT = "Project"
INVOICE = "Invoice"
EMPLOYEE = "Employee"
COMPANY = "Company"

OWNS = "OWNS"
HAS_INVOICE = "HAS_INVOICE"
WORKED_FOR = "WORKED_FOR"
WORKED_ON = "WORKED_ON"
BELONGS_TO = "BELONGS_TO"

# The labels and edge types derived from the feeds. Companies come from other applications.
MANAGED_LABELS = (CUSTOMER, PROJECT, INVOICE, EMPLOYEE)
MANAGED_EDGE_TYPES = (OWNS, HAS_INVOICE, WORKED_FOR, WORKED_ON)

# A wipe deletes every edge of these types. OWNS also links companies, so it is deleted only if it touches a customer.
ALWAYS_WIPED_EDGE_TYPES = (HAS_INVOICE, WORKED_FOR, WORKED_ON)

# Project and invoice keys do not include the customer, so several customers can share one of these nodes.
NODE_KEYS = {
    CUSTOMER: ["customer_name"],
    PROJECT: ["project_name"],
    INVOICE: ["invoice_number", "invoice_date", "invoice_amount"],
    EMPLOYEE: ["employee_name"],
    COMPANY: ["company_name"],
}

# The source and destination labels of each edge type that this library creates.
EDGE_ENDPOINTS = {
    OWNS: (CUSTOMER, PROJECT),
    HAS_INVOICE: (CUSTOMER, INVOICE),
    WORKED_FOR: (EMPLOYEE, CUSTOMER),
    WORKED_ON: (EMPLOYEE, PROJECT),
    BELONGS_TO: (CUSTOMER, COMPANY),
}

# Stored edges with equal values in these columns are parallel edges.
EDGE_KEY = ["src_id", "dst_id", "edge_type"]


def id_column(label: str) -> str:
    """Return the id column name for a node label, such as ``customer_id``."""
    return f"{label.lower()}_id"


def natural_key() -> Column:
    """Return a stored node's label and natural key as a struct, or null if any key column is null."""
    is_invoice = col("node_label") == INVOICE
    invoice_cols = [
        when(is_invoice, col(name)).alias(name) for name in NODE_KEYS[INVOICE]
    ]
    name = when(~is_invoice, col("node_name")).alias("node_name")
    is_complete = when(is_invoice, all_not_null(*NODE_KEYS[INVOICE])).otherwise(
        all_not_null("node_name")
    )
    return when(is_complete, struct("node_label", name, *invoice_cols))


def to_stored_nodes(label: str, nodes: DataFrame) -> DataFrame:
    """Convert nodes of one label to the store's columns, without assigning ids."""
    renamed = (
        nodes
        if label == INVOICE
        else nodes.withColumnRenamed(NODE_KEYS[label][0], "node_name")
    )
    return renamed.withColumn("node_label", lit(label))


@dataclass(frozen=True)
class PropertyGraph:
    """A graph derived from the feeds: one table per label and edge type, identified by natural keys."""

    nodes: dict[str, DataFrame] = field(default_factory=dict)
    edges: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, tables: dict[str, DataFrame]) -> "PropertyGraph":
        """Build a graph from named tables, which must include every managed label and edge type."""
        return cls(
            {name: tables[name] for name in MANAGED_LABELS},
            {name: tables[name] for name in MANAGED_EDGE_TYPES},
        )


@dataclass(frozen=True)
class StoredGraph:
    """A graph as stored: one node table and one edge table with ids. Natural keys may be duplicated or null."""

    nodes: DataFrame
    edges: DataFrame

    def labelled(self, label: str) -> DataFrame:
        """Return the nodes of one label with label-specific id and key columns, plus location for customers."""
        key_cols = (
            NODE_KEYS[label]
            if label == INVOICE
            else [col("node_name").alias(*NODE_KEYS[label])]
        )
        location_cols = ["lat", "lon"] if label == CUSTOMER else []
        nodes = self.nodes.filter(col("node_label") == label)
        return nodes.select(
            col("node_id").alias(id_column(label)), *key_cols, *location_cols
        )

    def typed(self, edge_type: str, to: str | None = None) -> DataFrame:
        """Return the edges of one type, including dangling edges, with endpoint ids named as in ``links``."""
        src_label = EDGE_ENDPOINTS[edge_type][0]
        dst_label = to or EDGE_ENDPOINTS[edge_type][1]
        return self.edges.filter(col("edge_type") == edge_type).withColumnsRenamed(
            {"src_id": id_column(src_label), "dst_id": id_column(dst_label)}
        )

    def links(self, edge_type: str, to: str | None = None) -> DataFrame:
        """Inner join the edges of one type to the ``labelled`` nodes of its source and destination labels.

        ``to`` overrides the edge type's default destination label.
        """
        src_label = EDGE_ENDPOINTS[edge_type][0]
        dst_label = to or EDGE_ENDPOINTS[edge_type][1]
        edges = self.typed(edge_type, to)
        for label in (dst_label, src_label):
            edges = join_skewed(edges, self.labelled(label), id_column(label))
        return edges

    def between_ids(self, edge_type: str, edges: DataFrame) -> DataFrame:
        """Resolve endpoint natural keys to node ids, producing one edge per pair of matching nodes."""
        for label, endpoint_col in zip(EDGE_ENDPOINTS[edge_type], ("src_id", "dst_id")):
            key_cols = NODE_KEYS[label]
            id_lookup = self.labelled(label).select(
                *key_cols, col(id_column(label)).alias(endpoint_col)
            )
            edges = join_skewed(edges, id_lookup, key_cols).drop(*key_cols)
        return edges.withColumn("edge_type", lit(edge_type))

    def edges_with_labels(self, how: str = "inner") -> DataFrame:
        """Return the edges with ``src_label`` and ``dst_label``. Use a left join to keep dangling edges."""
        edges = self.edges
        labels = self.nodes.select("node_id", "node_label")
        for endpoint in ("src", "dst"):
            edges = join_skewed(
                edges,
                labels.toDF(f"{endpoint}_id", f"{endpoint}_label"),
                f"{endpoint}_id",
                how,
            )
        return edges

    def neighbours(self) -> DataFrame:
        """Return the edges between existing nodes as (``node``, ``neighbour``) pairs."""
        return self.edges_with_labels().selectExpr(
            "src_id AS node", "dst_id AS neighbour"
        )

    def survivors(self) -> DataFrame:
        """Return the nodes with ``survivor_id``: the smallest id among nodes with the same label and key."""
        keyed_nodes = self.nodes.withColumn("key", natural_key())
        duplicate_groups = (
            keyed_nodes.filter(all_not_null("key"))
            .groupBy("key")
            .agg(F.min("node_id").alias("survivor_id"), count("*").alias("copies"))
            .filter(col("copies") > 1)
        )
        return join_skewed(keyed_nodes, duplicate_groups, "key", "left").select(
            *self.nodes.columns, coalesce("survivor_id", "node_id").alias("survivor_id")
        )
