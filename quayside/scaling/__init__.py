"""Utilities that keep jobs correct and partitions balanced on large clusters with skewed data."""
