"""Validate and load CSV deliveries stored as one file per row."""
