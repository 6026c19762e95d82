"""Verified table loads and data-quality monitoring on PySpark."""

__version__ = "0.1.0"
