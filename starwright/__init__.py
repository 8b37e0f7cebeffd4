"""Dimensional ETL on Spark: ingest raw files, model them as star schemas, load, validate and report."""

__version__ = "0.2.0"
