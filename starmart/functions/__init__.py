"""Shared column expressions for strings, dates and monetary amounts."""
