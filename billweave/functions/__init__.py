"""Shared column expressions for consistent handling of amounts, dates, names, locations and CSV text."""
