"""Structured Streaming jobs that update tables incrementally as orders arrive.

Each job takes a streaming DataFrame and a location, and returns the started query. By default it processes the
available data and stops, to be rerun by a scheduler; with ``every="1 minute"`` it keeps running. Its result
matches the batch report on the same rows, regardless of how they are split into files or how often it restarts.
No job uses a watermark, because late orders must always be counted.
"""
