"""Persisted tables that are updated incrementally instead of being fully rebuilt.

Each module defines one merge function that applies a batch of rows to its tables. :mod:`.loads`
runs the merges on new input files, and :mod:`tillroll.streaming` runs some of them on streams.
"""
