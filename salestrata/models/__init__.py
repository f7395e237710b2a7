"""Lightweight models of the sales data, each fitted on aggregates computed in Spark."""
