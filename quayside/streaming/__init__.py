"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a writer; the caller sets a trigger and starts it. No job sets a
watermark: resends and late files must be processed however late they arrive, so state must never expire.
"""
