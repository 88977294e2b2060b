"""Schema definitions for all inputs."""

from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """A feed column: its title in CSV headers, its name in tables, and its Spark type."""

    title: str
    name: str
    type: str


@dataclass(frozen=True)
class Feed:
    """The definition of a feed exported by one of the four source systems."""

    name: str
    fields: tuple[Field, ...]

    @property
    def header(self) -> str:
        """The header line of the feed's CSV files."""
        return ",".join(field.title for field in self.fields)

    @property
    def columns(self) -> list[str]:
        """The table column names."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The DDL schema of the raw table."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def csv_schema(self) -> str:
        """The DDL schema with the CSV header titles as column names."""
        return ", ".join(f"`{field.title}` {field.type}" for field in self.fields)


_CUSTOMER = Field("Customer_Name", "customer_name", "string")
_PROJECT = Field("Project_Name", "project_name", "string")
_EMPLOYEE = Field("Employee_Name", "employee_name", "string")
_INVOICE_NUMBER = Field("Invoice_Number", "invoice_number", "bigint")
_AMOUNT = Field("Amount", "amount", "string")

PROJECTS = Feed(
    "projects",
    (_PROJECT, _CUSTOMER, Field("lat", "lat", "double"), Field("lon", "lon", "double")),
)
INVOICES = Feed(
    "invoices",
    (_CUSTOMER, _INVOICE_NUMBER, _AMOUNT, Field("Date", "invoice_date", "date")),
)
EXPENSES = Feed("expenses", (_CUSTOMER, _AMOUNT, Field("Date", "expense_date", "date")))
TIME_ENTRIES = Feed(
    "time_entries", (_EMPLOYEE, _PROJECT, _CUSTOMER, Field("Hours", "hours", "double"))
)

FEEDS = {feed.name: feed for feed in (PROJECTS, INVOICES, EXPENSES, TIME_ENTRIES)}

# Project names are not unique across customers, so projects need a composite key.
PROJECT_KEY = ("project_name", "customer_name")

EXPORT_FILES_SCHEMA = "file_id bigint, feed string, file_name string, received_at timestamp_ntz, csv_text string"
NODES_SCHEMA = (
    "node_id bigint, node_label string, node_name string, lat double, lon double, "
    "invoice_number bigint, invoice_date date, invoice_amount double"
)
EDGES_SCHEMA = (
    "edge_id bigint, src_id bigint, dst_id bigint, edge_type string, hours double"
)

TABLE_SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS.values()},
    "export_files": EXPORT_FILES_SCHEMA,
    "stored_nodes": NODES_SCHEMA,
    "stored_edges": EDGES_SCHEMA,
}
