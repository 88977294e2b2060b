"""Data quality checks for issues that remain after cleaning."""
