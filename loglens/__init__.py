"""Analytics for a web shop's access logs, as PySpark batch and streaming jobs."""

__version__ = "0.1.0"
