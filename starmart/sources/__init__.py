"""Readers for the source systems: dated Parquet snapshots and CSV directories."""
