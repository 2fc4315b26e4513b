"""Exact and fuzzy matching of orders, recipients and files without all-pairs comparison."""
