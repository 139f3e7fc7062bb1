"""Spark jobs that keep a linked-data store's logs, caches and notifications up to date."""

__version__ = "0.1.0"
