"""Client, billing and hours reports built from the cleaned feeds."""
