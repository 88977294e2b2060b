"""Client billing analytics and a property graph for a services firm, on Apache Spark."""

__version__ = "0.1.0"
