"""Medallion pipeline for sales data on Spark: landing files, bronze, silver and two gold tables."""

__version__ = "0.1.0"
