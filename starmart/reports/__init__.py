"""Reports on the star schema and the source tables."""
