"""Warehouse, insurance-card, claims and audit jobs on Apache Spark."""

__version__ = "0.1.0"
