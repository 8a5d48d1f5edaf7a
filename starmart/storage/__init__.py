"""Warehouse storage layer: table locations, and how job runs write, audit and commit their output."""
