"""Audits and summaries of files, lines and orders, all implemented as DataFrame transformations."""
