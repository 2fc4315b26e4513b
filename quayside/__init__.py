"""Quayside: ingest trading partners' order files with Spark, then store, audit and analyse the orders."""

__version__ = "0.1.0"
