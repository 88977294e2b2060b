"""Transform raw feeds into cleaned tables."""
