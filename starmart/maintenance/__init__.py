"""Set-based inserts, updates and deletes on operational tables."""
