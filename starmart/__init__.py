"""A dimensional sales warehouse on Spark: landing, staging, star schema, data quality checks and reports."""

__version__ = "0.2.0"
