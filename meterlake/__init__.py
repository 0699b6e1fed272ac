"""Batch and streaming analytics for taxi meter records, built on PySpark."""

__version__ = "0.1.0"
