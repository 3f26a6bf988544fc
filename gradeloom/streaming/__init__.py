"""Structured Streaming jobs.

`streams` turns any streaming DataFrame into a stored result, and `jobs` runs those streams on the input
tables. Late data is always processed, so there are no watermarks. State is stored on disk in RocksDB
and contains keys and counts but no text.
"""
