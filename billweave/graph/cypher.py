"""Cypher statements for an external graph database, generated from the graph's labels and keys.

All statements are idempotent.
"""

from billweave.graph.model import (
    ALWAYS_WIPED_EDGE_TYPES,
    BELONGS_TO,
    COMPANY,
    CUSTOMER,
    EDGE_ENDPOINTS,
    HAS_INVOICE,
    NODE_KEYS,
    MANAGED_LABELS,
    OWNS,
    WORKED_FOR,
    WORKED_ON,
)

DELETIONS_PER_TRANSACTION = 10_000

# An interrupted load is completed before the next one starts, so edges only need to track recent load ids.
LOAD_HISTORY_SIZE = 16


def _node_pattern(variable: str, label: str) -> str:
    """Build the node pattern for the key in ``row``. JSON has no dates or NaN, so both arrive as strings."""
    conversions = {
        "invoice_date": "date(row.invoice_date)",
        "invoice_amount": "toFloat(row.invoice_amount)",
    }
    key = ", ".join(
        f"{name}: {conversions.get(name, f'row.{name}')}" for name in NODE_KEYS[label]
    )
    return f"({variable}:{label} {{{key}}})"


def _merge_edge_clause(edge_type: str) -> str:
    src, dst = EDGE_ENDPOINTS[edge_type]
    return f"MATCH {_node_pattern('a', src)} MATCH {_node_pattern('b', dst)} MERGE (a)-[edge:{edge_type}]->(b)"


_LOAD_CLAUSES = {
    **{label: f"MERGE {_node_pattern('a', label)}" for label in MANAGED_LABELS},
    CUSTOMER: f"MERGE {_node_pattern('a', CUSTOMER)} ON CREATE SET a.lat = toFloat(row.lat), a.lon = toFloat(row.lon)",
    **{
        edge_type: _merge_edge_clause(edge_type)
        for edge_type in (OWNS, HAS_INVOICE, WORKED_FOR)
    },
    # Each load has one total per edge, and each edge tracks the load ids already applied. Rewriting that
    # list first acquires the edge's write lock, so concurrent attempts cannot both apply the same load.
    WORKED_ON: (
        f"{_merge_edge_clause(WORKED_ON)} ON CREATE SET edge.hours = 0.0 "
        "SET edge.loads = coalesce(edge.loads, []) "
        "WITH edge, row WHERE NOT $load_id IN edge.loads "
        f"SET edge.hours = edge.hours + toFloat(row.hours), edge.loads = (edge.loads + $load_id)[-{LOAD_HISTORY_SIZE}..]"
    ),
    BELONGS_TO: f"MATCH {_node_pattern('a', CUSTOMER)}-[:{OWNS}]->(b:{COMPANY}) MERGE (a)-[:{BELONGS_TO}]->(b)",
}

# The statement for each load step, in the required execution order.
LOAD_STATEMENTS = {
    step: f"UNWIND $rows AS row {clauses}" for step, clauses in _LOAD_CLAUSES.items()
}

# Without these indexes, every MERGE would scan all nodes with its label.
CREATE_INDEX_STATEMENTS = [
    f"CREATE INDEX IF NOT EXISTS FOR (n:{label}) ON ({', '.join(f'n.{name}' for name in NODE_KEYS[label])})"
    for label in MANAGED_LABELS
]

# Returns at most one edge that a wipe would leave dangling.
BLOCKING_EDGE_QUERY = (
    f"MATCH (a:{'|'.join(MANAGED_LABELS)})-[edge]-(b) WHERE NOT type(edge) IN {list(ALWAYS_WIPED_EDGE_TYPES)} "
    f"AND NOT (type(edge) = '{OWNS}' AND (a:{CUSTOMER} OR b:{CUSTOMER})) "
    "RETURN type(edge) AS edge_type LIMIT 1"
)

# Delete edges before nodes, in small batches because a large graph would not fit in one transaction.
WIPE_STATEMENTS = [
    f"MATCH {pattern} CALL {{ WITH old DELETE old }} IN TRANSACTIONS OF {DELETIONS_PER_TRANSACTION} ROWS"
    for pattern in (
        f"()-[old:{'|'.join(ALWAYS_WIPED_EDGE_TYPES)}]->()",
        f"(:{CUSTOMER})-[old:{OWNS}]->()",
        f"()-[old:{OWNS}]->(:{CUSTOMER})",
        f"(old:{'|'.join(MANAGED_LABELS)})",
    )
]
