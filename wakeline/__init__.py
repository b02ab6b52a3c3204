"""Ingestion, quality checks and analytics for AIS vessel positions on Apache Spark."""

__version__ = "0.1.0"
